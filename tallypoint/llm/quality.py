"""Text quality filtering using basic counts and histogram distances to language references."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallypoint import limits
from tallypoint.arguments import require_integer
from tallypoint.llm.frames import (
    RollingCheckpoint,
    Workspace,
    broadcast_if_small,
    preaggregate_counts,
    to_struct_array,
    unique_column_name,
    materialize,
    slice_text_batches,
    with_struct_fields,
)
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    hashes_of,
    sizes_to_offsets,
    hash_shingles,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "pause",
    "mark",
    "symbol",
    "other",
)
_LETTER, _CAPITAL, _DIGIT, _SPACE, _PAUSE, _MARK, _SYMBOL, _OTHER = range(
    len(CHARACTER_CLASSES)
)
_PROSE_CLASSES = [_LETTER, _CAPITAL, _SPACE, _PAUSE]

_RESULT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, base_failed: boolean, kept: boolean, char_distance: double,"
    " word_distance: double, nearest_lang: string, remoteness: double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    Histograms of short texts are noisy, so each distance check is skipped below its minimum length.
    Otherwise its threshold is widened using ``noise_margin`` times the expected sampling noise.

    A text matches a language other than its label only if it uses that language's common words at
    no less than ``min_common_word_use`` times their expected rate.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    min_chars_to_judge: int = 50
    min_words_to_judge: int = 30
    noise_margin: float = 1.5
    min_common_word_use: float = 0.4


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and words for one language.

    ``word_shares`` has one bin per common word and a final bin for all other words. The reference
    applies to texts with a different ``lang`` only if ``is_established`` is true.
    """

    lang: str | None
    char_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray
    is_established: bool = True

    @classmethod
    def from_counts(cls, counts: Row) -> LanguageReference:
        char_shares = np.array(counts.chars) / sum(counts.chars)
        word_shares = (
            np.array([*counts.uses, counts.n_words - sum(counts.uses)]) / counts.n_words
        )
        words = tuple(counts.words)
        return cls(counts.lang, char_shares, words, word_shares, counts.is_established)


class References(list[LanguageReference]):
    """In-memory references sent to every task, with any overflow in the ``further`` DataFrame."""

    def __init__(
        self, in_memory: Iterable[LanguageReference], further: DataFrame | None = None
    ):
        super().__init__(in_memory)
        self.further = further


def fit_references(
    docs: DataFrame,
    common_words: int = 16,
    min_language_words: int = 1000,
    min_prose_share: float = 0.95,
    min_established_texts: int = 50,
    min_established_share: float = 0.12,
) -> References:
    """Fit a reference per ``lang`` from prose character and word counts, in one pass over ``docs``.

    To keep junk from skewing the references, a text counts as prose only if letters, spaces,
    periods and commas make up at least ``min_prose_share`` of it.

    Every language with at least ``min_language_words`` words of prose gets a reference, regardless
    of its share of the corpus; smaller samples give unreliable histograms. Texts with a null
    ``lang`` also get a reference. Each text contributes only to the reference for its own label.

    A reference is established if it is based on at least ``min_established_texts`` distinct texts
    and its common words make up at least ``min_established_share`` of their words. This prevents
    rare or gibberish-filled labels from affecting other texts. References that do not fit within
    ``limits.MAX_BROADCAST_VALUES`` remain in a DataFrame.
    """
    require_integer("common_words", common_words, 1)
    require_integer("min_language_words", min_language_words, 1)
    require_integer("min_established_texts", min_established_texts, 1)
    values_per_reference = len(CHARACTER_CLASSES) + 2 * (common_words + 1)
    page_size = max(1, limits.MAX_BROADCAST_VALUES.of(docs) // values_per_reference)
    with Workspace() as workspace:
        counts = workspace.store(
            _count_prose_terms(docs, min_prose_share, min_established_texts)
        )
        eligible_counts = _filter_large_languages(counts, min_language_words)
        common_share = expr("aggregate(uses, 0L, (sum, n) -> sum + n) / n_words")
        is_established = col("n_texts") >= min_established_texts
        is_established &= common_share >= min_established_share
        top_terms = _top_term_counts(
            eligible_counts, common_words, min_established_texts
        )
        references_df = workspace.store(
            top_terms.withColumn("is_established", is_established)
        )
        in_memory = next(_paginate_references(references_df, page_size), [])
        if len(in_memory) < page_size:
            return References(in_memory)
        return References(
            in_memory,
            materialize(_filter_after_language(references_df, in_memory[-1].lang)),
        )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, distances and the ``kept`` flag to every row.

    ``base_failed`` flags texts with too few words, or too many words in repeated n-grams. Any other
    text is kept if both its histograms are close to the reference for its own ``lang`` or to an
    established reference, so wrong or missing labels are tolerated. The word distance check is
    skipped if its ``lang`` has no reference. Distances are reported for ``nearest_lang``; ties go
    to the first reference.

    No shuffle is needed unless there are overflow references in ``further``. These require a join
    on ``lang`` and extra passes, but produce the same results.

    Null texts are treated as empty and fail, and long texts are not truncated. Duplicate rows get
    identical results. If no reference applies, only the base rules are checked and distances are
    null. Result columns overwrite existing columns with the same names.
    """
    verdict_col = unique_column_name(docs, "verdict")
    scored_df = _with_verdict(docs, verdict_col, references, rules)
    return with_struct_fields(
        scored_df, col(verdict_col).dropFields("remoteness")
    ).drop(verdict_col)


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    verdict_col = unique_column_name(docs, "verdict")
    return (
        _with_verdict(docs, verdict_col, references, rules)
        .filter(col(verdict_col)["kept"])
        .drop(verdict_col)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's distance from the ``reference`` distribution, or 1 for all-zero rows."""
    totals = counts.sum(axis=1, keepdims=True)
    shares = counts / np.maximum(totals, 1)
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    by_category = defaultdict(lambda: _OTHER, Lu=_CAPITAL, Lt=_CAPITAL, Nd=_DIGIT)
    by_category |= dict.fromkeys(["Ll", "Lm", "Lo", "Mn", "Mc"], _LETTER)
    by_category |= dict.fromkeys(["Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po"], _MARK)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_lookup = np.fromiter(map(by_category.__getitem__, categories), np.uint8)
    for class_id, chars in (
        (_SPACE, " \t\n\v\f\r"),
        (_PAUSE, ".,。，、"),
        (_SYMBOL, "#*$%&|<>"),
    ):
        class_lookup[list(map(ord, chars))] = class_id
    return class_lookup


def _language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _count_prose_terms(
    docs: DataFrame, min_prose_share: float, min_texts: int
) -> DataFrame:
    """Count terms in prose texts, grouped by ``lang``, ``kind`` and ``term``.

    Rows of kind ``total`` count a character class or all words, and ``word`` rows count one word.
    ``text`` rows hold text hashes, limited to those needed to check for ``min_texts`` distinct texts.
    """
    class_lookup = character_classes()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            langs = batch["lang"].dictionary_encode(null_encoding="encode")
            texts = batch["text"].fill_null("")
            char_counts = _class_counts(texts, class_lookup)
            is_prose = char_counts[:, _PROSE_CLASSES].sum(
                axis=1
            ) >= min_prose_share * char_counts.sum(axis=1)
            for lang_index, lang in enumerate(langs.dictionary):
                mask = is_prose & (langs.indices.to_numpy() == lang_index)
                prose = texts.filter(mask)
                words = TokenizedTexts.of(prose).normalized()
                totals = np.append(
                    char_counts[mask].sum(axis=0), len(words.codes.values)
                )
                hashes = hashes_of(
                    prose.filter(words.codes.sizes > 0).unique()[:min_texts]
                )
                for kind, terms, n in (
                    ("total", pa.array([*CHARACTER_CLASSES, "words"]), totals),
                    ("word", words.vocabulary, words.counts()),
                    (
                        "text",
                        pa.array(hashes).cast(pa.string()),
                        np.ones(len(hashes), np.int64),
                    ),
                ):
                    columns = [
                        pa.repeat(lang, len(n)),
                        pa.repeat(kind, len(n)),
                        terms,
                        n,
                    ]
                    yield pa.record_batch(columns, ["lang", "kind", "term", "n"])

    return (
        docs.select(_language_column(docs).alias("lang"), col("text").cast("string"))
        .mapInArrow(
            lambda batches: preaggregate_counts(count_terms(batches)),
            "lang string, kind string, term string, n bigint",
        )
        .filter("n > 0")
        .groupBy("lang", "kind", "term")
        .agg(F.sum("n").alias("n"))
    )


def _filter_large_languages(counts: DataFrame, min_words: int) -> DataFrame:
    """Keep the counts whose ``lang`` is null or has at least ``min_words`` words."""
    word_totals = counts.filter("kind = 'total' AND term = 'words'")
    large_langs = word_totals.filter(
        isnull("lang") | (col("n") >= min_words)
    ).selectExpr("lang AS large")
    return counts.join(
        broadcast_if_small(large_langs), expr("lang <=> large"), "left_semi"
    )


def _top_term_counts(counts: DataFrame, common_words: int, min_texts: int) -> DataFrame:
    """Return totals, most frequent words and a capped ``n_texts`` for each language with words."""
    by_frequency = Window.partitionBy("lang", "kind").orderBy(desc("n"), "term")
    kind = col("kind")
    rank = col("place")
    totals = col("totals")
    total_entry = when(kind == "total", struct("term", "n"))
    word_entry = when(
        (kind == "word") & (rank <= common_words), struct("place", "term", "n")
    )
    return (
        counts.withColumn("place", row_number().over(by_frequency))
        .filter(rank <= max(common_words, min_texts, len(CHARACTER_CLASSES) + 1))
        .groupBy("lang")
        .agg(
            map_from_entries(collect_list(total_entry)).alias("totals"),
            sort_array(collect_list(word_entry)).alias("common"),
            count_if(kind == "text").alias("n_texts"),
        )
        .select(
            "lang",
            "n_texts",
            totals["words"].alias("n_words"),
            array(*(zeroifnull(totals[name]) for name in CHARACTER_CLASSES)).alias(
                "chars"
            ),
            col("common.term").alias("words"),
            col("common.n").alias("uses"),
        )
        .filter("n_words > 0")
    )


def _paginate_references(
    df: DataFrame, page_size: int
) -> Iterator[list[LanguageReference]]:
    """Yield the references in ``df`` in pages of ``page_size``, ordered by ``lang``."""
    while rows := df.orderBy("lang").limit(page_size).collect():
        yield list(map(LanguageReference.from_counts, rows))
        df = _filter_after_language(df, rows[-1].lang)


def _filter_after_language(df: DataFrame, lang: str | None) -> DataFrame:
    return df.filter(col("lang").isNotNull() if lang is None else col("lang") > lang)


def _with_verdict(
    docs: DataFrame,
    verdict_col: str,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> DataFrame:
    """Add the struct column ``verdict_col`` with the verdict from the nearest reference."""
    lang = _language_column(docs)
    known_langs = {reference.lang for reference in references}
    overflow_df = references.further if isinstance(references, References) else None
    if overflow_df is None:
        return docs.withColumn(
            verdict_col,
            _verdict(list(references), lang, known_langs, lit(False), rules),
        )
    join_key = unique_column_name(docs, "language")
    candidate_col = unique_column_name(docs, "other")
    overflow_langs = broadcast_if_small(overflow_df.select(col("lang").alias(join_key)))
    scored_df = docs.join(overflow_langs, lang == col(join_key), "left")
    is_overflow = col(join_key).isNotNull()
    scored_df = scored_df.withColumn(
        verdict_col, _verdict(list(references), lang, known_langs, is_overflow, rules)
    )
    is_nearer = col(candidate_col)["remoteness"] < col(verdict_col)["remoteness"]
    best_verdict = when(is_nearer, col(candidate_col)).otherwise(col(verdict_col))
    checkpoint = RollingCheckpoint()
    for page in _paginate_references(overflow_df, len(references)):
        candidate_df = checkpoint.store(scored_df).withColumn(
            candidate_col, _verdict(page, lang, known_langs, is_overflow, rules)
        )
        scored_df = candidate_df.withColumn(verdict_col, best_verdict).drop(
            candidate_col
        )
    return checkpoint.store(scored_df.drop(join_key))


def _verdict(
    references: list[LanguageReference],
    lang: Column,
    known_langs: set[str | None],
    is_overflow: Column,
    rules: QualityRules,
) -> Column:
    """Build the quality verdict struct column.

    Word distance is checked only if ``lang`` is null or in ``known_langs``, or ``is_overflow`` is true.
    """
    class_lookup, known_langs = character_classes(), known_langs | {None}

    def evaluate_batch(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].fill_null("")
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        skip_word_check = np.array([name not in known_langs for name in langs], bool)
        skip_word_check &= ~batch["is_further"].to_numpy(zero_copy_only=False)
        words = TokenizedTexts.of(texts)
        char_counts = _class_counts(texts, class_lookup)
        n_words = words.codes.sizes
        n_repeated = _count_repeated_words(words, rules.repeat_window)
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        normalized_words = words.normalized()
        is_near, nearest = _nearest_reference(
            char_counts, normalized_words, langs, skip_word_check, references, rules
        )
        return to_struct_array(
            n_words=n_words,
            word_chars=pc.utf8_length(texts).to_numpy() - char_counts[:, _SPACE],
            n_symbols=char_counts[:, _SYMBOL],
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeated,
            base_failed=base_failed,
            kept=is_near & ~base_failed,
            **nearest,
        )

    def evaluate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(batch), ["text", "lang", "is_further"])
            for batch in batches
        )
        yield from map(evaluate_batch, slice_text_batches(record_batches))

    return arrow_udf(evaluate_batches, _RESULT_SCHEMA)(
        col("text").cast("string"), lang, is_overflow
    )


def _nearest_reference(
    char_counts: np.ndarray,
    words: TokenizedTexts,
    langs: np.ndarray,
    skip_word_check: np.ndarray,
    references: list[LanguageReference],
    rules: QualityRules,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return whether each text meets any reference's thresholds, and its best match's distances.

    Only the text's own reference and established references are considered. The word distance
    threshold is ignored where ``skip_word_check`` is true.
    """
    n_texts = len(char_counts)
    best_scores = np.full(n_texts, np.inf)
    is_near = np.zeros(n_texts, bool)
    nearest_langs = np.full(n_texts, None)
    distances = np.zeros((2, n_texts))
    for reference, word_counts in zip(references, _word_histograms(words, references)):
        is_same_lang = langs == reference.lang
        is_applicable = is_same_lang | reference.is_established
        if not is_applicable.any():
            continue
        char_distance = jensen_shannon_distance(char_counts, reference.char_shares)
        word_distance = jensen_shannon_distance(word_counts, reference.word_shares)
        char_limit = _limit(
            char_counts, rules.max_char_distance, rules.min_chars_to_judge, rules
        )
        word_limit = _limit(
            word_counts, rules.max_word_distance, rules.min_words_to_judge, rules
        )
        expected_common_count = word_counts.sum(axis=1) * (
            1 - reference.word_shares[-1]
        )
        uses_common_words = (
            word_counts[:, :-1].sum(axis=1)
            >= rules.min_common_word_use * expected_common_count
        )
        passes_word_check = (word_distance <= word_limit) & (
            is_same_lang | uses_common_words | np.isinf(word_limit)
        )
        within_limits = (
            is_applicable
            & (char_distance <= char_limit)
            & (skip_word_check | passes_word_check)
        )
        scores = char_distance + word_distance + 2 * ~within_limits
        is_better = is_applicable & (scores < best_scores)
        best_scores[is_better], nearest_langs[is_better] = (
            scores[is_better],
            reference.lang,
        )
        distances[:, is_better] = char_distance[is_better], word_distance[is_better]
        is_near |= within_limits
    has_no_reference = np.isinf(best_scores)
    return is_near | has_no_reference, {
        "char_distance": pa.array(distances[0], mask=has_no_reference),
        "word_distance": pa.array(distances[1], mask=has_no_reference),
        "nearest_lang": pa.array(nearest_langs, pa.string()),
        "remoteness": pa.array(best_scores),
    }


def _word_histograms(
    words: TokenizedTexts, references: list[LanguageReference]
) -> Iterator[np.ndarray]:
    """For each reference, yield per-text counts of its common words plus a bin for all others.

    The texts are scanned once, regardless of the number of references.
    """
    sizes = words.codes.sizes
    common_words = [word for reference in references for word in reference.common_words]
    common_words = pa.array(common_words, pa.string()).dictionary_encode()
    vocab_indices = words.positions_in(common_words.dictionary)[words.codes.values]
    pair_keys, pair_counts = np.unique(
        (vocab_indices * len(sizes) + words.codes.owners)[vocab_indices >= 0],
        return_counts=True,
    )
    word_ids, text_ids = np.divmod(pair_keys, len(sizes))
    inverted_index = RaggedArray(
        np.arange(len(pair_counts)),
        np.searchsorted(word_ids, np.arange(len(common_words.dictionary) + 1)),
    )
    offsets = sizes_to_offsets(
        [len(reference.common_words) for reference in references]
    ).tolist()
    for start, end in pairwise(offsets):
        entries = inverted_index.take(common_words.indices[start:end].to_numpy())
        counts = np.zeros((len(sizes), end - start + 1), np.int64)
        counts[text_ids[entries.values], entries.owners] = pair_counts[entries.values]
        counts[:, -1] = sizes - counts.sum(axis=1)
        yield counts


def _limit(
    counts: np.ndarray, max_distance: float, min_length: int, rules: QualityRules
) -> np.ndarray:
    """Return each row's noise-adjusted distance threshold, or infinity below ``min_length``.

    A sample of size ``n`` over ``k`` bins has an expected divergence of ``(k - 1) / (8 n ln 2)``.
    """
    lengths = counts.sum(axis=1)
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(lengths, 1)
    )
    thresholds = np.sqrt(max_distance**2 + rules.noise_margin**2 * expected_divergence)
    return np.where(lengths >= min_length, thresholds, np.inf)


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _class_counts(texts: pa.Array, class_lookup: np.ndarray) -> np.ndarray:
    """Count the characters in each text by class.

    A run of digits counts once, so a single long number does not cause a short text to be rejected.
    """
    counts = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        class_ids = class_lookup.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        counts[row] = np.bincount(class_ids, minlength=len(CHARACTER_CLASSES))
        if counts[row, _DIGIT]:
            counts[row, _DIGIT] -= np.count_nonzero(
                (class_ids[1:] == _DIGIT) & (class_ids[:-1] == _DIGIT)
            )
    return counts


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten().dictionary_encode()
    codes = RaggedArray(
        lines.indices.to_numpy(),
        sizes_to_offsets(split_texts.value_lengths().to_numpy()),
    )
    normalized_lines = pc.if_else(
        pc.ascii_is_space(lines.dictionary), "", lines.dictionary
    )
    non_blank_codes = (
        TokenizedTexts(codes, lines.dictionary).respelled(normalized_lines).codes
    )
    return non_blank_codes.sizes - non_blank_codes.distinct().sizes


def _count_repeated_words(words: TokenizedTexts, width: int) -> np.ndarray:
    """Count the words in each text covered by ``width``-word shingles that repeat within it."""
    shingles = hash_shingles(words.hashed(), width)
    n_repeated = np.zeros(len(shingles.sizes), np.int64)
    for row in np.flatnonzero(shingles.distinct().sizes < shingles.sizes):
        _, inverse, counts = np.unique(
            shingles.run(row), return_inverse=True, return_counts=True
        )
        starts = np.flatnonzero(counts[inverse] > 1)
        n_repeated[row] = width + np.minimum(np.diff(starts), width).sum()
    return n_repeated
