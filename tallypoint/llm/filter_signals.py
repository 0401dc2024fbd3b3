"""Compute the signals used by common heuristic filters in a single pass over the text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    split,
)

from tallypoint.functions.evaluation import with_pushdown_barrier
from tallypoint.llm.filter_audit import flag_duplicates
from tallypoint.llm.frames import fingerprint, materialize


def compute_filter_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, n_words, n_distinct, n_chars, n_capitals, has_symbol, is_copy`` rows.

    Words are split on ASCII whitespace and are case-sensitive. Capitals are A-Z and symbols are
    ``#$%&*|``. ``is_copy`` flags text that also appears under a smaller ID. Null text is treated as
    empty, long text is not truncated, and duplicate rows get identical results. Other columns are
    ignored. The text itself is never shuffled.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    signals = docs.select(
        "doc_id",
        "lang",
        length(text).cast("bigint").alias("n_chars"),
        regexp_count(text, lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        text.rlike("[#$%&*|]").alias("has_symbol"),
        fingerprint(text).alias("identity"),
        with_pushdown_barrier(words).alias("words"),
    )
    sizes = {"n_words": F.size("words"), "n_distinct": F.size(array_distinct("words"))}
    with_counts = signals.withColumns(
        {name: size.cast("bigint") for name, size in sizes.items()}
    )
    return flag_duplicates(
        materialize(with_counts.drop("words")), "identity", "is_copy"
    ).drop("identity")


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add or replace ``is_good`` and ``is_toxic``, true if any label for the ``doc_id`` is 1."""
    flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    joined = df.drop("is_good", "is_toxic").join(flags, "doc_id", "left")
    return joined.fillna(False, ["is_good", "is_toxic"])
