"""Keyed, format-preserving PII pseudonymization using DataFrame expressions.

The same value maps to the same pseudonym in every document, with no lookup table or shuffle. Card
numbers still pass the Luhn check, IBANs keep a valid checksum, and dates remain valid.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tallypoint.llm.feistel import feistel_permute
from tallypoint.llm.frames import bind_once, with_struct_fields
from tallypoint.llm.rewriting import RewriteRule, apply_rewrites

# The 73,049 days of the years 1900 to 2099, factored into two radices.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Every PII format contains one of these, so texts without a match skip the full search.
_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"

# Matches never start at a lowercase letter inside a word, and numeric ones have a bounded length.
_MATCH_START_PATTERN = "(?:(?<![A-Za-z0-9])|(?=[A-Z0-9]))"
_MAX_NUMBER_LENGTH = 64

# Date formats in priority order; the first that parses to a valid date is used.
_DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"),
    *("dd-MM-yyyy", "MM-dd-yyyy", "dd-MMM-yyyy"),
    *(
        "yyyy-M-d",
        "yyyy/M/d",
        "d.M.yyyy",
        "M/d/yyyy",
        "d/M/yyyy",
        "d-M-yyyy",
        "M-d-yyyy",
    ),
    *(
        "d MMMM yyyy",
        "d MMM yyyy",
        "MMMM d, yyyy",
        "MMM d, yyyy",
        "MMMM d yyyy",
        "MMM d yyyy",
    ),
)
_MONTHS = "January February March April May June July August September October November December"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class PiiFormat(NamedTuple):
    """Regex patterns for a kind of PII, and its keyed pseudonym function (null on invalid input)."""

    patterns: tuple[str, ...]
    pseudonym: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Pseudonymize PII in ``text``, and add ``n_pseudonyms`` and ``pseudonym_kinds`` in text order.

    ``kinds`` selects from ``PII_FORMATS`` and defaults to all. Valid values are replaced regardless
    of context. When valid matches overlap, as in a run of digit groups, the most likely one gets
    its full pseudonym and the others the non-overlapping part of theirs, so none is left exposed.

    Invalid matches, such as a number with a bad checksum or 30 February, are left unchanged, as are
    null and empty texts. Long texts are searched in full. Duplicate rows get identical results,
    and the two new columns overwrite those of the same names.

    Anyone who knows ``key`` or can read the query plan, which contains its digest, can reverse the
    pseudonymization.
    """
    if not key:
        raise ValueError("a secret key is required")
    selected_kinds = set(PII_FORMATS if kinds is None else kinds)
    if not selected_kinds or not selected_kinds <= PII_FORMATS.keys():
        raise ValueError(f"kinds must be some of {list(PII_FORMATS)}, got {kinds!r}")

    def build_rule(kind: str) -> RewriteRule:
        pii_format = PII_FORMATS[kind]
        derived_key = lit(hashlib.sha256(f"{kind}:{key}".encode()).hexdigest())
        return RewriteRule(
            pii_format.patterns, lambda value: pii_format.pseudonym(value, derived_key)
        )

    def build_result(text: Column, matched_kinds: Column) -> Column:
        count = F.size(matched_kinds).cast("bigint")
        return struct(
            text.alias("text"),
            count.alias("n_pseudonyms"),
            matched_kinds.alias("pseudonym_kinds"),
        )

    text = col("text").cast("string")
    rules = {kind: build_rule(kind) for kind in PII_FORMATS if kind in selected_kinds}
    pseudonymized = bind_once(
        apply_rewrites(text, rules, _MATCH_START_PATTERN, _MAX_NUMBER_LENGTH),
        lambda rewritten: build_result(rewritten["text"], rewritten["kinds"]),
    )
    unchanged = build_result(text, array().cast("array<string>"))
    return with_struct_fields(
        docs, when(text.rlike(_PREFILTER_PATTERN), pseudonymized).otherwise(unchanged)
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th item of ``replacements``."""
    parts = zip_with(
        split(text, pattern), replacements, lambda gap, repl: concat_ws("", gap, repl)
    )
    return array_join(parts, "")


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return _extract_matches(value, pattern).cast("array<bigint>")


def _permute_digits(digits: Column, key: Column, radix: int = 10) -> Column:
    return feistel_permute(digits, array_repeat(lit(radix), F.size(digits)), key)


def _luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(payload), weight_digit)
    return pmod(-aggregate(terms, lit(0).cast("bigint"), lambda acc, x: acc + x), 10)


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""

    def replace_digits(digits: Column) -> Column:
        size = F.size(digits)
        payload = concat(
            F.slice(digits, 1, 1), _permute_digits(F.slice(digits, 2, size - 2), key)
        )
        new_digits = bind_once(
            payload, lambda payload: array_append(payload, _luhn_digit(payload))
        )
        is_valid = _luhn_digit(F.slice(digits, 1, size - 1)) == digits[size - 1]
        return when(is_valid, _replace_matches(value, "[0-9]", new_digits))

    return bind_once(_extract_numbers(value), replace_digits)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def with_checksum(account: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

        chars = _extract_matches(concat(account, country, lit("00")), "[0-9A-Z]")
        checksum = 98 - aggregate(chars, lit(0), update_remainder)
        return format_string("%s%02d%s", country, checksum, account)

    new_account = _replace_matches(
        account,
        "[0-9]",
        _permute_digits(_extract_numbers(account), concat(key, country)),
    )
    return when(with_checksum(account) == value, bind_once(new_account, with_checksum))


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""

    def replace_digits(digits: Column) -> Column:
        size = F.size(digits)
        prefix_length = greatest(size - 10, value.startswith("+").cast("int"))
        permuted = _permute_digits(F.slice(digits, prefix_length + 1, size), key)
        return _replace_matches(
            value, "[0-9]", concat(F.slice(digits, 1, prefix_length), permuted)
        )

    return bind_once(_extract_numbers(value), replace_digits)


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Map an SSN to a valid SSN: no field is zero, and the area is neither 666 nor above 899."""

    def permute_fields(fields: Column) -> Column:
        area = fields[0]
        ranks = array(area - 1 - (area > 666).cast("int"), fields[1] - 1, fields[2] - 1)
        pseudonym = bind_once(
            feistel_permute(ranks, lit([898, 99, 9999]), key), format_ssn
        )
        return when((array_min(fields) > 0) & (area != 666) & (area < 900), pseudonym)

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    return bind_once(_extract_numbers(value, "[0-9]+"), permute_fields)


def _pseudonymize_ipv4(value: Column, key: Column) -> Column:
    octets = _extract_numbers(value, "[0-9]+")
    pseudonym = _replace_matches(value, "[0-9]+", _permute_digits(octets, key, 256))
    return when(array_max(octets) < 256, pseudonym)


def _pseudonymize_date(value: Column, key: Column) -> Column:
    """Pseudonymize a date, mapping it to the same new date regardless of format."""
    min_date, (low_radix, high_radix) = lit(_MIN_DATE).cast("date"), _DAY_RADICES

    def permute_date(parsed_dates: Column) -> Column:
        days = datediff(get(array_compact(parsed_dates), 0), min_date)
        permuted = feistel_permute(
            array(days % low_radix, floor(days / low_radix)),
            lit([low_radix, high_radix]),
            key,
        )
        new_date = bind_once(
            permuted,
            lambda digits: date_add(
                min_date, (digits[0] + low_radix * digits[1]).cast("int")
            ),
        )
        return when(
            days.between(0, low_radix * high_radix - 1),
            bind_once(new_date, lambda date: format_date(date, parsed_dates)),
        )

    def format_date(date: Column, parsed_dates: Column) -> Column:
        return coalesce(
            *(
                when(parsed_dates[index].isNotNull(), date_format(date, layout))
                for index, layout in enumerate(_DATE_LAYOUTS)
            )
        )

    def parse_date(layout: str) -> Column:
        return when(
            value.rlike(rf"\A{_date_pattern(layout)}\z"), try_to_date(value, layout)
        )

    return bind_once(array(*map(parse_date, _DATE_LAYOUTS)), permute_date)


def _date_pattern(layout: str) -> str:
    def field_to_regex(match: re.Match) -> str:
        if match[0].startswith("MMM"):
            names = (
                name if match[0] == "MMMM" else name[:3] for name in _MONTHS.split()
            )
            return f"(?i:{'|'.join(names)})"
        return "[0-9]{1,2}" if len(match[0]) == 1 else f"[0-9]{{{len(match[0])}}}"

    return re.sub("y+|M+|d+", field_to_regex, layout.replace(".", "[.]"))


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    return _permute_characters(value, r"[\p{L}\p{N}](?=.*\.)", key)


def _pseudonymize_password(value: Column, key: Column) -> Column:
    """Pseudonymize a password, preserving the field name before the equals sign or colon."""
    prefix, secret = (
        regexp_extract(value, f"(?s)({_PASSWORD_PREFIX})(.*)", group)
        for group in (1, 2)
    )
    return concat(
        prefix,
        bind_once(
            secret, lambda secret: _permute_characters(secret, r"[\p{L}\p{N}]", key)
        ),
    )


def _pseudonymize_access_key(value: Column, key: Column) -> Column:
    """Pseudonymize an access key, preserving the prefix that identifies its type."""
    return _permute_characters(value, "(?<=.{4})[A-Za-z0-9]", key)


def _permute_characters(value: Column, pattern: str, key: Column) -> Column:
    """Permute the matches of ``pattern``: letters to a-z in the same case, and digits to digits."""
    # Non-ASCII letters share ranks with other letters, so mix them into the key as a tweak.
    tweaked_key = concat(key, regexp_replace(lower(value), r"\p{ASCII}", "."))

    def replace_chars(chars: Column) -> Column:
        radices = transform(chars, lambda char: when(is_digit(char), 10).otherwise(26))
        ranks = zip_with(
            chars, radices, lambda char, radix: F.ascii(lower(char)) % radix
        )
        return _replace_matches(
            value,
            pattern,
            zip_with(chars, feistel_permute(ranks, radices, tweaked_key), rank_to_char),
        )

    def is_digit(char: Column) -> Column:
        return char.between("0", "9")

    def rank_to_char(original: Column, rank: Column) -> Column:
        alphabet = when(is_digit(original), string.digits).when(
            original == lower(original), string.ascii_lowercase
        )
        return substring(
            alphabet.otherwise(string.ascii_uppercase), (rank + 1).cast("int"), 1
        )

    return bind_once(_extract_matches(value, pattern), replace_chars)


def _pseudonymize_hex_secret(value: Column, key: Column) -> Column:
    nibbles = transform(split(value, ""), lambda char: conv(char, 16, 10))
    pseudonym = array_join(
        transform(_permute_digits(nibbles, key, 16), lambda digit: F.hex(digit)), ""
    )
    return when(value == lower(value), lower(pseudonym)).otherwise(pseudonym)


def _at_word_start(pattern: str) -> tuple[str]:
    return (f"(?<![A-Za-z0-9])(?:{pattern})",)


_PASSWORD_PREFIX = r"(?i:password|passwd|pwd)[\"']? ?[=:] ?[\"']?"
_SEPARATOR = r"[ \xA0-]"

# Card number patterns in priority order for overlapping matches: standard formats of the major
# networks, other 16-digit numbers, then longer and shorter grouped numbers.
_CARD_LAYOUTS = (
    rf"[2-6]\d{{12,18}}|[3-6]\d{{3}}(?:{_SEPARATOR}?\d{{4}}){{3}}|3\d{{3}}{_SEPARATOR}\d{{6}}{_SEPARATOR}\d{{4,5}}",
    rf"[0-27-9]\d{{3}}(?:{_SEPARATOR}?\d{{4}}){{3}}",
    rf"[2-6]\d{{3}}(?:{_SEPARATOR}\d{{4}}){{3}}{_SEPARATOR}\d{{1,3}}",
    rf"[2-6]\d{{3}}(?:(?:{_SEPARATOR}\d{{4}}){{2}}{_SEPARATOR}\d{{1,3}}|(?:{_SEPARATOR}\d{{3}}){{3}})",
)
_IBAN_LAYOUTS = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?:{_SEPARATOR}?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Supported PII formats by kind. When matches overlap, the kind listed first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        _at_word_start(
            r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}"
        ),
        _pseudonymize_email,
    ),
    "password": PiiFormat(
        _at_word_start(_PASSWORD_PREFIX + r"[^\s\"'=&;,]{5,127}[\p{L}\p{N}]"),
        _pseudonymize_password,
    ),
    "access_key": PiiFormat(
        _at_word_start(r"A[KS]IA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}"),
        _pseudonymize_access_key,
    ),
    "hex_secret": PiiFormat(
        _at_word_start(r"(?=[a-fA-F]{0,127}\d)[0-9a-fA-F]{32,128}(?!\d)"),
        _pseudonymize_hex_secret,
    ),
    "iban": PiiFormat((rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_LAYOUTS})",), _pseudonymize_iban),
    "card": PiiFormat(
        tuple(rf"(?<!\d)(?:{layout})(?!\d)" for layout in _CARD_LAYOUTS),
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(_at_word_start(r"\d{3}-\d\d-\d{4}(?!\d)"), _pseudonymize_ssn),
    "date": PiiFormat(
        _at_word_start(
            rf"(?=\d|[A-Za-z]{{3,9}}+ \d)(?:{'|'.join(map(_date_pattern, _DATE_LAYOUTS))})(?!\d)"
        ),
        _pseudonymize_date,
    ),
    "ipv4": PiiFormat(
        _at_word_start(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"), _pseudonymize_ipv4
    ),
    "phone": PiiFormat(
        _at_word_start(
            r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+[1-9](?:\)?[ .-]?\(?\d){7,14})(?!\d)"
        ),
        _pseudonymize_phone,
    ),
}
