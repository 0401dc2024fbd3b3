"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
whatever their names. Every stage processes long texts without truncation and returns an empty
table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallypoint.llm.decontamination import drop_contaminated
from tallypoint.llm.frames import RollingCheckpoint, Workspace
from tallypoint.llm.line_dedup import drop_repeated_lines
from tallypoint.llm.near_duplicates import drop_near_duplicates
from tallypoint.llm.packing import tokenize_and_chunk, pack_pieces
from tallypoint.llm.quality import fit_references, drop_low_quality
from tallypoint.llm.queries import PACKING_TOKENIZER
from tallypoint.llm.subwords import get_tokenizer_path
from tallypoint.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, are repetitive or match no language in the corpus.

    Null and empty texts are dropped. A text with a null or incorrect ``lang`` can pass by matching
    any established language; nulls in other columns are ignored. Duplicate rows are kept or
    dropped together.
    """
    return drop_low_quality(docs, fit_references(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 2, drop emptied documents, and update ``n_chars``.

    The first occurrence by ``doc_id`` and position is kept. Null ids sort last, and texts sharing
    an id are ordered by hash. Null and empty texts are unchanged, and duplicate rows get the same
    cleaned text.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per connected component of near-duplicates (similarity 0.8, 5-word shingles).

    The row with the smallest id is kept, with null ids last and ties broken by text hash. Duplicate
    rows are reduced to one. Null and empty texts match nothing and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of an item in the ``benchmark`` table.

    Items shorter than five words must match in full. Null and empty texts are kept, and null and
    empty items match nothing. Duplicate rows are kept or dropped together, and ids are ignored.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence.

    Only texts longer than 2048 tokens are split. A null or empty text yields just the end token.
    Duplicate rows and rows without an id are all packed, and other columns are dropped.
    """
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory.

    Each checkpoint is deleted as soon as the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        with Workspace.adopting_results():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
