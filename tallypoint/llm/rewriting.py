"""Replacing matches that may overlap, as a column expression.

A search for one match after the other misses whatever begins inside an earlier match, even one
that is then rejected. Here every pattern is tried at every place where any of them begins. Each
byte of a replaced match goes to the preferred one among those that cover it, so the preferred match
is replaced whole and no part of the others is left. The work is near linear in a text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    log2,
    nvl,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallypoint.llm.frames import bind_once


class RewriteRule(NamedTuple):
    """Patterns by preference, and what replaces a match of one: null where it is to stay.

    A pattern may look one character behind.
    """

    patterns: tuple[str, ...]
    replacement: Callable[[Column], Column]


def apply_rewrites(
    text: Column, rewrites: Mapping[str, RewriteRule], guard: str, reach: int
) -> Column:
    """A struct of the new ``text`` and, in text order, the ``kinds`` of what was replaced.

    Earlier ``rewrites`` are preferred, then earlier patterns, then earlier places. ``guard`` is a
    cheap assertion that holds wherever a pattern begins. No match may begin with a space, or end
    over ``reach`` characters after that of the first pattern that fits at the same place.
    """
    any_pattern = "|".join(
        pattern for rule in rewrites.values() for pattern in rule.patterns
    )
    begins = rf"{guard}(?=((?:{any_pattern})(?s:.{{0,{reach + 1}}})))"
    padded = concat(lit(" "), text)

    def rewrite(chunks: Column) -> Column:
        def claims(starts: Column) -> Column:
            def at_place(ahead: Column, place: Column) -> Column:
                context = concat(right(chunks[place], lit(1)), ahead)
                return bind_once(
                    context,
                    lambda context: _candidate_matches_per_byte(
                        context, starts[place], rewrites
                    ),
                )

            return flatten(
                transform(regexp_extract_all(padded, lit(begins), 1), at_place)
            )

        starts = _prefix_sums(transform(chunks, lambda chunk: octet_length(chunk)))
        granted = bind_once(sort_array(bind_once(starts, claims)), _first_per_byte)
        raw = array_join(chunks, "").cast("binary")
        kinds = list(rewrites)
        return bind_once(
            granted,
            lambda won: bind_once(raw, lambda raw: _assemble_text(raw, won, kinds)),
        )

    return bind_once(split(padded, begins), rewrite)


def _candidate_matches_per_byte(
    context: Column, start: Column, rewrites: Mapping[str, RewriteRule]
) -> Column:
    """A claim on each byte of the replaceable matches after the first character of ``context``."""

    def of_kind(kind: int, rule: RewriteRule) -> Column:
        def of_match(match: Column, choice: Column) -> Column:
            last = octet_length(match) - 1

            def of_byte(new: Column, byte: Column) -> Column:
                piece = substr(
                    new, byte + 1, when(byte < last, 1).otherwise(length(new))
                )
                fields = {"at": start + byte, "kind": lit(kind), "choice": choice}
                fields |= {"start": start, "piece": piece}
                return struct(*(value.alias(name) for name, value in fields.items()))

            def of_replacement(new: Column) -> Column:
                every_byte = transform(
                    sequence(lit(0), last), lambda at: of_byte(new, at)
                )
                return when(new.isNotNull(), every_byte)

            return when(match != "", bind_once(rule.replacement(match), of_replacement))

        matches = (
            regexp_extract(context, rf"\A(?s:.)({own})", 1) for own in rule.patterns
        )
        return transform(array(*matches), of_match)

    by_match = concat(
        *(of_kind(kind, rule) for kind, rule in enumerate(rewrites.values()))
    )
    return flatten(F.filter(by_match, lambda claims: claims.isNotNull()))


def _first_per_byte(claims: Column) -> Column:
    return F.filter(
        claims, lambda claim, no: ~claim["at"].eqNullSafe(get(claims, no - 1)["at"])
    )


def _assemble_text(raw: Column, granted: Column, kinds: list[str]) -> Column:
    """``raw`` begins with the one byte of padding, which counts as replaced by nothing."""

    def gap_before(number: Column, end: Column) -> Column:
        start = coalesce(get(granted, number - 1)["at"], lit(0)) + 1
        return substr(raw, start + 1, end - start).cast("string")

    pieces = transform(
        granted, lambda won, no: concat(gap_before(no, won["at"]), won["piece"])
    )
    text = concat(array_join(pieces, ""), gap_before(size(granted), length(raw)))
    matches = transform(
        granted, lambda won: won["start"].cast("long") * len(kinds) + won["kind"]
    )
    names = transform(
        array_distinct(matches),
        lambda match: lit(kinds)[(match % len(kinds)).cast("int")],
    )
    return struct(text.alias("text"), names.alias("kinds"))


def _prefix_sums(numbers: Column) -> Column:
    """In a logarithmic number of passes (Hillis and Steele, 1986), as arrays cannot be extended."""

    def one_pass(sums: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(
            sums, lambda own, no: own + nvl(get(sums, no - distance), lit(0))
        )

    def passes(numbers: Column) -> Column:
        powers = sequence(lit(0), log2(size(numbers)).cast("int"))
        return aggregate(powers, numbers, one_pass)

    return bind_once(numbers.cast("array<int>"), passes)
