"""Learn a table of toxic words and stems from labelled texts, with no limit on its size.

Each row has a ``term`` and a ``tiers`` bitmask: four bits, ordered like the learned fields of
``Lexicon``, for each held-out fold and then for ``ALL_FOLDS``. A text's features depend only on
the terms it contains, so a table too large to broadcast is looked up page by page, and the matched
terms are attached to each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    octet_length,
    pmod,
    xxhash64,
)

from tallypoint import limits
from tallypoint.llm.frames import (
    preaggregate_counts,
    apply_text_udf,
    to_struct_array,
    slice_text_batches,
)
from tallypoint.llm.toxicity_features import Lexicon, stem_words
from tallypoint.llm.words import TokenizedTexts, sizes_to_offsets

FOLDS = ALL_FOLDS = 5

# Thresholds over the texts containing a term: (minimum toxic count, minimum toxic fraction).
_SURE, _LIKELY = (4, 0.75), (2, 0.5)

_TIERS = tuple(product((False, True), (_SURE, _LIKELY)))
_TERMS_SCHEMA = "array<struct<term: string, tiers: bigint>>"


def learn_terms(examples: DataFrame) -> DataFrame:
    """Compute ``term, tiers`` rows from the ``text``, ``toxic`` and ``fold`` of labelled examples."""
    cell_counts = [
        F.sum(col("n") * (col("cell") == cell).cast("int")) for cell in range(2 * FOLDS)
    ]
    candidate_terms = (
        examples.mapInArrow(
            lambda batches: preaggregate_counts(_count_texts_per_term(batches)),
            "is_stem boolean, term string, cell bigint, n bigint",
        )
        .groupBy("is_stem", "term")
        .agg(
            array(*cell_counts).alias("cells"),
            expr("sum(n * (cell % 2)) AS in_toxic"),
            F.sum("n").alias("in_all"),
        )
        .filter(f"in_toxic >= {_LIKELY[0]} AND 3 * in_toxic >= in_all")
    )
    bit_exprs = []
    for bit, (held_out_fold, (is_stem, (min_count, min_fraction))) in enumerate(
        product(range(FOLDS + 1), _TIERS)
    ):
        held_out_clean, held_out_toxic = (
            f"zeroifnull(get(cells, {2 * held_out_fold + label}))" for label in (0, 1)
        )
        threshold = f"greatest({min_count}, {min_fraction}D * (in_all - {held_out_clean} - {held_out_toxic}))"
        bit_exprs.append(
            f"if(is_stem = {is_stem} AND in_toxic - {held_out_toxic} >= {threshold}, {1 << bit}L, 0L)"
        )
    tiers = expr(f"bit_or({' + '.join(bit_exprs)}) AS tiers")
    return candidate_terms.groupBy("term").agg(tiers).filter("tiers > 0")


def term_broadcast_size() -> Column:
    """Estimate the size of a term row, in the units of ``limits.MAX_BROADCAST_VALUES``."""
    return 10 + octet_length("term") / 8


def collect_terms(terms: DataFrame) -> pa.StructArray:
    """Collect ``terms`` to the driver, sorted by term. The caller must check the size first."""
    table = terms.toArrow().sort_by("term")
    return to_struct_array(
        term=table["term"].combine_chunks(), tiers=table["tiers"].combine_chunks()
    )


def extend_lexicon(
    lexicon: Lexicon, terms: pa.StructArray, held_out_fold: int = ALL_FOLDS
) -> Lexicon:
    """Return ``lexicon`` plus the ``terms`` that qualify when ``held_out_fold`` is excluded."""
    term_strings, tiers = terms.flatten()
    tiers = tiers.to_numpy() >> len(_TIERS) * held_out_fold
    learned_terms = (
        term_strings.filter(tiers >> bit & 1 == 1).unique()
        for bit in range(len(_TIERS))
    )
    fields = (
        existing + tuple(new.to_pylist())
        for existing, new in zip(lexicon[1:], learned_terms, strict=True)
    )
    return Lexicon(lexicon.insults, *fields)


def with_matched_terms(
    docs: DataFrame,
    terms: DataFrame,
    output_col: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``output_col``: the rows of the materialized ``terms`` matching a word or stem in ``text``.

    Each page of terms takes one pass, whose result is passed to ``checkpoint``. No shuffle is needed.
    """
    docs = docs.withColumn(output_col, array().cast(_TERMS_SCHEMA))
    for page in _paginate_terms(terms):
        broadcast_page = docs.sparkSession.sparkContext.broadcast(page)
        docs = checkpoint(
            docs.withColumn(
                output_col, concat(output_col, _match_terms(broadcast_page))
            )
        )
        broadcast_page.destroy()
    return docs


def _paginate_terms(terms: DataFrame) -> Iterator[pa.StructArray]:
    """Hash-partition ``terms`` until each page fits the broadcast limit or has a single term."""
    exceeds_limit = (
        F.sum(term_broadcast_size()) > limits.MAX_BROADCAST_VALUES.of(terms)
    ) & (count("*") > 1)
    term_hash, n_pages = xxhash64("term"), 2
    while (
        terms.groupBy(pmod(term_hash, n_pages))
        .agg(exceeds_limit.alias("is_over"))
        .filter("is_over")
        .head()
    ):
        n_pages *= 2
    pages = (
        collect_terms(terms.filter(pmod(term_hash, n_pages) == index))
        for index in range(n_pages)
    )
    return filter(len, pages)


def _match_terms(broadcast_page: Broadcast) -> Column:
    def look_up_terms(texts: pa.Array) -> pa.Array:
        page_terms = broadcast_page.value.field("term")
        match_keys = []
        for terms in _extract_words_and_stems(texts):
            term_indices = terms.positions_in(page_terms)[terms.codes.values]
            match_keys.append(
                (terms.codes.owners * len(page_terms) + term_indices)[term_indices >= 0]
            )
        text_indices, term_indices = np.divmod(
            np.unique(np.concatenate(match_keys)), len(page_terms)
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, broadcast_page.value.take(term_indices)
        )

    return apply_text_udf(look_up_terms, _TERMS_SCHEMA)


def _extract_words_and_stems(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    words = TokenizedTexts.of(texts).normalized()
    return words, words.respelled(stem_words(words.vocabulary))


def _count_texts_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem per ``cell`` (``2 * fold + toxic``)."""
    for batch in slice_text_batches(batches):
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for is_stem, terms in zip(
            (False, True), _extract_words_and_stems(batch["text"])
        ):
            distinct_codes = terms.codes.distinct()
            pair_keys = (
                distinct_codes.values.astype(np.int64) * 2 * FOLDS
                + cells[distinct_codes.owners]
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            yield pa.record_batch(
                {
                    "is_stem": pa.repeat(is_stem, len(pair_keys)),
                    "term": terms.vocabulary.take(pair_keys // (2 * FOLDS)),
                    "cell": pair_keys % (2 * FOLDS),
                    "n": counts,
                }
            )
