"""Train a self-attention language model on a corpus and use it to score documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallypoint.arguments import require_integer
from tallypoint.llm.attention import Architecture, AttentionModel
from tallypoint.llm.frames import (
    SLICE_BYTES,
    Workspace,
    apply_text_udf,
    to_struct_array,
    broadcast_with_code,
    materialize,
    slice_text_batches,
)
from tallypoint.llm.subwords import RankEncoder, append_end_token
from tallypoint.llm.unigrams import LOOKUP_FIELDS, UnigramModel, tokenize_lowercase
from tallypoint.llm.words import RaggedArray, sizes_to_offsets

_ID_TYPE = np.uint16
_VALUES_PER_CHUNK = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for data-parallel training with parameter averaging.

    Each of the ``epochs`` processes every text once, in ``rounds`` over disjoint shards. In each
    round, every task trains on its part of the shard and the resulting parameters are averaged.
    Averaging needs a common starting point, so a single task first trains on ``warm_up_tokens``.
    """

    epochs: int = 1
    rounds: int = 4
    batch_tokens: int = 5100
    learning_rate: float = 0.25
    warm_up_tokens: int = 2_000_000
    warm_up_batch_tokens: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        require_integer("epochs", self.epochs, 0)
        require_integer("rounds", self.rounds, 1)


def score_documents(
    docs: DataFrame,
    tokenizer_path: str,
    held_out: Column,
    architecture: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
    ``score`` is the log10 probability of the ``n_subwords`` token ids under the attention model.
    ``base_score`` is that of the ``n_tokens`` words under a unigram model with add-0.1 smoothing.
    ``tokenizer_path`` points to a byte-level rank file with fewer than 65,536 ids.

    Null or empty texts contain only the end token, and long texts are not truncated. Duplicate rows
    are all used for training and get the same score. Without training data, the distribution over
    ids is roughly uniform. Other columns are ignored. ``score`` depends slightly on the input
    partitioning; the other outputs do not.
    """
    encoder = RankEncoder(tokenizer_path)
    if encoder.size > np.iinfo(_ID_TYPE).max:
        raise ValueError(f"the tokenizer has {encoder.size} ids, which is too many")
    texts_df = docs.select(
        "doc_id",
        col("text").cast("string"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    with Workspace() as workspace:
        unigrams = UnigramModel(texts_df.filter("NOT held_out"), workspace)
        # Each shard consists of whole files, so a round can skip the files of other shards.
        shard_id = spark_partition_id() % config.rounds
        encoded = _encode_texts(texts_df, encoder, unigrams).withColumn(
            "share", shard_id
        )
        encoded = workspace.store(encoded, compression="none")
        train_df = encoded.filter("NOT held_out")
        model = fit_attention_model(train_df, encoder.size + 1, architecture, config)
        scored_df = encoded.select(
            "row",
            "doc_id",
            "held_out",
            "n_subwords",
            log10_probability(model).alias("score"),
        )
        baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
        joined_df = scored_df.join(unigrams.scores(encoded), "row")
        return materialize(
            joined_df.select(
                "doc_id", "held_out", *baseline_cols, "score", "n_subwords"
            )
        )


def fit_attention_model(
    encoded: DataFrame,
    vocabulary_size: int,
    architecture: Architecture,
    config: TrainingConfig,
) -> AttentionModel:
    """Train on the ``ids`` column of packed uint16 token ids, where the highest id ends each text.

    An optional ``share`` column assigns each text to a 0-based round. By default, texts are sharded
    by partition rather than content, so that duplicates are not concentrated in one round.
    """
    if "share" not in encoded.columns:
        encoded = encoded.withColumn("share", spark_partition_id() % config.rounds)

    def count_tokens(slices: Iterator[RaggedArray]) -> np.ndarray:
        partial_counts = (
            np.bincount(sequences.values, minlength=vocabulary_size)
            for sequences in slices
        )
        return sum(partial_counts, np.zeros(vocabulary_size))

    token_counts = _sum_over_tasks(encoded, count_tokens, vocabulary_size)
    model = AttentionModel(token_counts, architecture, config.seed)
    fraction = min(1.0, config.warm_up_tokens / max(token_counts.sum(), 1))
    warm_up_df = encoded.sample(fraction, config.seed).repartition(1)
    _train(model, warm_up_df, config.warm_up_batch_tokens, config.learning_rate, 0)
    for round_index in range(config.epochs * config.rounds):
        shard_df = encoded.filter(col("share") == round_index % config.rounds)
        _train(
            model,
            shard_df,
            config.batch_tokens,
            config.learning_rate,
            config.seed + round_index,
        )
    return model


def log10_probability(model: AttentionModel) -> Column:
    """Return the log10 probability of each sequence in the ``ids`` column under ``model``."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in _iter_id_slices(
            pa.record_batch({"ids": ids}) for ids in batches
        ):
            yield pa.array(model.log10_probabilities(sequences))

    return arrow_udf(score, "double")("ids")


def _encode_texts(
    texts_df: DataFrame, encoder: RankEncoder, unigrams: UnigramModel
) -> DataFrame:
    """Tokenize each text and look up its words in a single pass shared by both models."""
    encoder.remember(unigrams.frequent.words)
    broadcast_lookups = broadcast_with_code(
        texts_df.sparkSession, (encoder, unigrams.frequent)
    )

    def encode(texts: pa.Array) -> pa.Array:
        subword_encoder, frequent_words = broadcast_lookups.value
        words = tokenize_lowercase(texts)
        positions = subword_encoder.positions(words)
        ids = append_end_token(
            subword_encoder.encode_words(words, positions), subword_encoder.size
        )
        packed = RaggedArray(ids.values.astype(_ID_TYPE), ids.offsets).to_binary()
        return to_struct_array(
            ids=packed, n_subwords=ids.sizes, **frequent_words.look_up(words, positions)
        )

    schema = f"struct<ids: binary, n_subwords: bigint, {LOOKUP_FIELDS}>"
    encoded = texts_df.withColumn(
        "encoded", apply_text_udf(encode, schema, 2 * SLICE_BYTES)
    )
    row_id = monotonically_increasing_id().alias("row")
    return encoded.select(row_id, "doc_id", "held_out", "encoded.*")


def _iter_id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[RaggedArray]:
    renamed_batches = (batch.rename_columns(["text"]) for batch in batches)
    for batch_slice in slice_text_batches(renamed_batches, SLICE_BYTES // 2):
        values = np.frombuffer(b"".join(batch_slice["text"].to_pylist()), _ID_TYPE)
        sizes = pc.binary_length(batch_slice["text"]).to_numpy() // values.itemsize
        yield RaggedArray(values, sizes_to_offsets(sizes))


def _train(
    model: AttentionModel, encoded: DataFrame, tokens: int, rate: float, seed: int
) -> None:
    """Run one training pass, then average the parameters across tasks, weighted by token count."""

    def train_partition(slices: Iterator[RaggedArray]) -> np.ndarray:
        rng = np.random.default_rng(seed)
        batches = (
            batch
            for sequences in slices
            for batch in model.batches(sequences, tokens, rng)
        )
        tokens_seen = model.train(batches, rate)
        return tokens_seen * np.concatenate([model.parameters, model.squares, [1.0]])

    weighted_sums = _sum_over_tasks(
        encoded, train_partition, 2 * len(model.parameters) + 1
    )
    if weighted_sums[-1]:
        model.parameters, model.squares = np.split(
            (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32), 2
        )


def _sum_over_tasks(
    encoded: DataFrame,
    partition_fn: Callable[[Iterator[RaggedArray]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one float64 vector per task on the executors, so the driver collects only the total."""

    def split_into_chunks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, size, _VALUES_PER_CHUNK):
            if (chunk := vector[start : start + _VALUES_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "chunk": [chunk.tobytes()]})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                total[start : start + _VALUES_PER_CHUNK] += np.frombuffer(
                    chunk.as_buffer()
                )
        return total

    schema = "start bigint, chunk binary"
    sums_df = (
        encoded.select("ids")
        .mapInArrow(
            lambda batches: split_into_chunks(partition_fn(_iter_id_slices(batches))),
            schema,
        )
        .repartitionById(
            -(-size // _VALUES_PER_CHUNK), expr(f"int(start / {_VALUES_PER_CHUNK})")
        )
        .mapInArrow(lambda batches: split_into_chunks(sum_chunks(batches)), schema)
    )
    return sum_chunks(sums_df.toArrow().to_batches())
