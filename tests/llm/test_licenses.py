import random
import re
import textwrap
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallypoint.llm.license_templates import LICENSE_TEMPLATES, Template
from tallypoint.llm.licenses import join_license_labels, scan_licenses
from tallypoint.llm.queries import LICENSE_PHRASE_PLACES_SQL, license_findings
from tallypoint.llm.tables import read_table
from tallypoint.llm.token_automata import TokenAutomaton
from tallypoint.llm.words import TokenizedTexts, normalize_alphanumeric
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_alphanumeric_words,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_rows, get_test_data_dir

# The copyright holders in this file are made up for the tests.
ISC_TEXT = """Copyright (c) 2031 Ünal Example & Partners

Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHORS DISCLAIM ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL EXAMPLE
OR ITS PARTNERS BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE"""

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "released under the terms of the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "Available under GPLv2, or licensed under the MIT licence": "gpl-2,mit",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3",
    "Photo: CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "https://creativecommons.org/licenses/by/4.0/": "cc-by",
    "(c) Example. ALL RIGHTS RESERVED.": "all-rights-reserved",
    "She studied at MIT, lost her license, and sent a cc by mail. No rights reserved.": "",
}


def find_match_spans(automaton, texts):
    matches = automaton.matches(
        TokenizedTexts.of(normalize_alphanumeric(pa.array(texts)))
    )
    return sorted(zip(*(field.tolist() for field in matches)))


def random_template(rng, depth=0):
    """Return random markup over the words a, b and c, and the equivalent character-level regex."""
    markup, pattern = "", ""
    for kind in rng.choices(
        ["word", "optional", "free", "choice"], [4, 2, 1, 1], k=3 - depth
    ):
        if kind == "optional":
            inner = random_template(rng, depth + 1)
            fragment = f"<<beginOptional>>{inner[0]}<<endOptional>>", f"(?:{inner[1]})?"
        elif kind == "free":
            fragment = rng.choice(
                [('<<var;match=".+">>', ".{1,3}"), ("<<var;match=.*>>", ".{0,3}")]
            )
        elif kind == "choice":
            fragment = "<<var;name=x;match=a|B c;original=a>>", "(?:a|bc)"
        else:
            fragment = f" {(word := rng.choice('abc'))}, ", word
        markup = markup + fragment[0]
        pattern = pattern + fragment[1]
    return markup, pattern


def random_pattern(rng, depth=0):
    """Return a random regex over a, b and whitespace, with no unbounded quantifiers."""

    def random_atom():
        if depth < 1 and rng.random() < 0.4:
            return f"{rng.choice(['(', '(?:'])}{random_pattern(rng, depth + 1)})"
        return rng.choice(["a", "b", "[ab]", " ", r"\s"])

    def random_branch():
        return "".join(random_atom() + rng.choice(["", "", "?"]) for _ in range(2))

    return "|".join(random_branch() for _ in range(rng.randint(1, 2)))


def get_full_matches(markup, texts):
    words = TokenizedTexts.of(normalize_alphanumeric(pa.array(texts)))
    matches = TokenAutomaton([markup]).matches(words)
    offsets = words.codes.offsets
    spans = set(zip(matches.start, matches.end))
    return [
        text for text, *span in zip(texts, offsets, offsets[1:]) if tuple(span) in spans
    ]


def render_template(markup, with_optional):
    innermost_optional = (
        r"(?s)<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>"
    )
    while "<<beginOptional>>" in markup:
        markup = re.sub(innermost_optional, r" \1 " if with_optional else " ", markup)
    with_holder = markup.replace("<<var;name=holder;match=.+>>", " Example Works ")
    return re.sub(r"<<var;match=([^|>]*).*?>>", r" \1 ", with_holder)


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton([template.markup for template in LICENSE_TEMPLATES])


@pytest.mark.parametrize("seed", range(5))
def test_automaton_matches_equivalent_regex(seed):
    rng = random.Random(seed)
    templates = [random_template(rng) for _ in range(25)]
    templates = [
        (markup, pattern) for markup, pattern in templates if not re.match(pattern, "")
    ]
    texts = ["".join(rng.choices("abcz", k=size)) for size in range(14)]
    expected = []
    offset = 0
    for text in texts:
        all_spans = [
            (a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)
        ]
        for i, (_, pattern) in enumerate(templates):
            matched_spans = [
                (a, b) for a, b in all_spans if re.fullmatch(pattern, text[a:b])
            ]
            for a, b in matched_spans:
                if sum(start <= a and b <= end for start, end in matched_spans) == 1:
                    expected.append((i, offset + a, offset + b))
        offset += len(text)
    compiled = TokenAutomaton([markup for markup, _ in templates], max_replaced_words=3)
    assert find_match_spans(compiled, list(map(" ".join, texts))) == sorted(expected)


@pytest.mark.parametrize("seed", range(3))
def test_replaceable_region_accepts_tokenized_regex_matches(seed):
    rng = random.Random(seed)
    strings = [
        "".join(letters) for size in range(5) for letters in product("ab ", repeat=size)
    ]
    wrapped = {string: " ".join(["x", *string.split(), "y"]) for string in strings}
    for pattern in (random_pattern(rng) for _ in range(40)):
        expected = {
            text for string, text in wrapped.items() if re.fullmatch(pattern, string)
        }
        markup = f'x <<var;match="{pattern}">> y'
        assert (
            set(get_full_matches(markup, list(wrapped.values()))) == expected
        ), pattern


@pytest.mark.parametrize(
    "pattern, fitting, others",
    [
        (
            r"EXPRESS(ED)?\s+OR",
            ["express or", "Expressed\nor"],
            ["express ed or", "expressor"],
        ),
        (
            r"holders?( and .+)?",
            ["holder", "holders and all heirs"],
            ["holder and", "and heirs"],
        ),
        (r"v\d\.[0-1]|\(c\); ok", ["v2.1", "(C) ok"], ["v2.2", "c"]),
        (r".{0,5}", ["", "iv.", "1 a b"], ["and not for any profit"]),
    ],
)
def test_replaceable_region_patterns(pattern, fitting, others):
    texts = [f"x {text} y" for text in fitting + others]
    markup = f'x <<var;name="a";match="{pattern}";original="b">> y'
    assert get_full_matches(markup, texts) == texts[: len(fitting)]


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "?", "(?=a)", "[^a]", r"\w", "a{2}", r"\d" * 4]
)
def test_rejects_patterns_that_cannot_be_expanded(pattern):
    with pytest.raises(ValueError):
        TokenAutomaton([f"a <<var;match={pattern}>>"])


@pytest.mark.parametrize("with_optional", [False, True])
def test_each_template_fully_matches_its_rendered_text(automaton, with_optional):
    for i, template in enumerate(LICENSE_TEMPLATES):
        text = render_template(template.markup, with_optional)
        assert (i, 0, len(split_alphanumeric_words(text))) in find_match_spans(
            automaton, [text]
        ), template


def test_modified_required_text_does_not_match(automaton):
    def get_full_text_labels(text):
        matched_templates = (
            LICENSE_TEMPLATES[i] for i, *_ in find_match_spans(automaton, [text])
        )
        return [
            template.label for template in matched_templates if template.form == "text"
        ]

    assert get_full_text_labels(
        textwrap.indent(textwrap.fill(ISC_TEXT.lower(), 30), " * ")
    ) == ["isc"]
    # Deliberately corrupted license texts.
    for old, new in (
        ("any purpose", "any peaceful purpose"),
        ("with or without", "with"),
        ("modify", "admire"),
        ("ITS PARTNERS", generate_prose(30, "a clause in place of a name")),
    ):
        assert get_full_text_labels(ISC_TEXT.replace(old, new)) == []
    for template in LICENSE_TEMPLATES[:4]:
        assert get_full_text_labels(render_template(template.markup, True)) == [
            template.label
        ]


def test_notices_get_only_expected_labels(spark):
    scanned_df = scan_licenses(make_documents_df(spark, list(NOTICES)))
    assert (
        dict(scanned_df.select("text", join_license_labels(col("licenses"))).collect())
        == NOTICES
    )


def test_match_offsets_locate_license_in_long_document(spark):
    prefix = f"😀 é\n{generate_prose(60_000, 'before')}\n"
    texts = [f"{prefix}{ISC_TEXT}. After.", ISC_TEXT, ISC_TEXT[:300], ISC_TEXT[300:]]
    long_doc, license_doc, *halves = scan_licenses(
        make_documents_df(spark, texts).coalesce(1)
    ).collect()
    (match,) = long_doc.licenses
    assert (match.label, match.form) == ("isc", "text")
    assert long_doc.text[match.start : match.end] == ISC_TEXT
    assert (match.first_word, match.n_words) == (60_002, license_doc.n_words)
    assert (long_doc.license_share, license_doc.license_share) == (
        match.n_words / long_doc.n_words,
        1,
    )
    assert [half.licenses for half in halves] == [[], []]


def test_overlapping_matches_are_sorted_and_not_double_counted(spark):
    templates = [Template(markup, "phrase", markup) for markup in ("b c", "a b c", "a")]
    row = scan_licenses(make_documents_df(spark, ["a b c d"]), templates).first()
    assert [match.label for match in row.licenses] == ["a b c", "a", "b c"]
    assert row.license_share == 0.75


def test_scan_finds_no_licenses_in_edge_case_rows_and_avoids_shuffle(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, "mine", len(split_alphanumeric_words(text)), 0.0, [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        scanned_df.select("doc_id", "row", "n_words", "license_share", "licenses"),
        expected,
    )
    assert (
        "Exchange" not in get_executed_plan(scanned_df)
        and get_executed_plan(scanned_df).count("ArrowEvalPython") == 1
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    assert (
        scan_licenses(make_documents_df(spark, [ISC_TEXT]), []).first().licenses == []
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
    ]
    + ["a <<other>>", "a <<var;match=[0-9]+>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_query_matches_reference_sql_and_adds_labels(spark, tmp_path):
    texts = [
        "CC-BY-NC cc_by nc\nunder the MIT license",
        "Apache License, Version 2.0",
        "cc by nc",
    ]
    rows = [*enumerate([*texts, "cc by nc", "cc by", "nc"]), *EDGE_CASE_ROWS[:7]]
    write_table(
        spark, tmp_path, "documents", [(*row, None, None, None) for row in rows]
    )
    for data_dir in (str(tmp_path), get_test_data_dir("sf0.01")):
        findings_df = license_findings(spark, data_dir)
        assert_rows(
            findings_df.drop("labels", "score"),
            run_corpus_sql(LICENSE_PHRASE_PLACES_SQL, data_dir),
        )
    for row in findings_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).collect():
        labels = set(row.labels.split(","))
        text = " ".join(split_alphanumeric_words(row.text))
        assert set(row.base_labels.split(",")) - {""} <= labels and 0 <= row.score <= 1
        assert ("gpl-3" in labels) == (
            "under the gnu general public license version 3" in text
        )
        assert ("all-rights-reserved" in labels) == ("all rights reserved" in text)
