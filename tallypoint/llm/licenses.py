"""Detect license texts, headers and notices in documents by exact template matching."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array

from tallypoint import limits
from tallypoint.llm.frames import (
    apply_text_udf,
    to_struct_array,
    broadcast_with_code,
    with_struct_fields,
)
from tallypoint.llm.license_templates import LICENSE_TEMPLATES, Template
from tallypoint.llm.token_automata import Matches, TokenAutomaton
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    normalize_alphanumeric,
    sizes_to_offsets,
)

_RESULT_SCHEMA = (
    "struct<n_words: bigint, license_share: double, licenses: array<struct<label: string,"
    " form: string, first_word: bigint, n_words: bigint, start: bigint, end: bigint>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    max_wildcard_words: int = 24,
) -> DataFrame:
    """Add ``n_words``, the matched ``licenses`` and ``license_share``, the fraction of words matched.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    Any substitution, insertion or deletion among the required words prevents a match. Each match
    has its template's ``label`` and ``form``, a 0-based ``first_word``, ``n_words``, and the code
    point offsets ``start`` and ``end`` (exclusive). Optional text is matched greedily.

    Matches are sorted by first word, then by the order of ``templates``, and may overlap. Null or
    empty texts have no matches and a share of 0, and long texts are not truncated. Duplicate rows
    get identical results. Existing columns with the same names are replaced. No shuffle is needed.
    """
    automaton = TokenAutomaton(
        [template.markup for template in templates], max_wildcard_words
    )
    if automaton.size > limits.MAX_TASK_VALUES.of(docs):
        raise ValueError(
            f"the compiled templates exceed {limits.MAX_TASK_VALUES.setting}"
        )
    broadcast_automaton = broadcast_with_code(docs.sparkSession, automaton)
    labels = pa.array([template.label for template in templates], pa.string())
    forms = pa.array([template.form for template in templates], pa.string())

    def scan(texts: pa.Array) -> pa.Array:
        normalized = normalize_alphanumeric(texts)
        words = TokenizedTexts.of(normalized)
        matches = broadcast_automaton.value.matches(words)
        n_words = words.codes.sizes
        match_rows = (
            np.searchsorted(words.codes.offsets, matches.start, side="right") - 1
        )
        offsets = sizes_to_offsets(np.bincount(match_rows, minlength=len(texts)))
        first_words = matches.start - words.codes.offsets[match_rows]
        lengths = matches.end - matches.start
        starts, ends = _code_point_spans(
            normalized, RaggedArray(first_words, offsets), RaggedArray(lengths, offsets)
        )
        match_structs = to_struct_array(
            label=labels.take(matches.template),
            form=forms.take(matches.template),
            first_word=first_words,
            n_words=lengths,
            start=starts,
            end=ends,
        )
        n_covered_words = np.bincount(
            match_rows, _count_newly_covered_words(matches), len(texts)
        )
        return to_struct_array(
            n_words=n_words,
            license_share=n_covered_words / np.maximum(n_words, 1),
            licenses=pa.ListArray.from_arrays(offsets, match_structs),
        )

    return with_struct_fields(docs, apply_text_udf(scan, _RESULT_SCHEMA))


def join_license_labels(licenses: Column) -> Column:
    """Return the distinct license labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(licenses["label"])), ",")


def _count_newly_covered_words(matches: Matches) -> np.ndarray:
    """Count the words in each match that are not covered by an earlier match."""
    running_max_end = np.maximum.accumulate(np.concatenate([[0], matches.end]))
    return np.maximum(matches.end - np.maximum(matches.start, running_max_end[:-1]), 0)


def _code_point_spans(
    normalized: pa.Array, first_words: RaggedArray, lengths: RaggedArray
) -> np.ndarray:
    spans = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(first_words.sizes):
        in_word = np.frombuffer(
            normalized[row].as_py().encode("utf-32-le"), "<u4"
        ) != ord(" ")
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        first_word = first_words.run(row)
        spans.append(
            word_boundaries[
                np.stack([2 * first_word, 2 * (first_word + lengths.run(row)) - 1])
            ]
        )
    return np.concatenate(spans, axis=1)
