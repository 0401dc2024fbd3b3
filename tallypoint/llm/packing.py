"""Pack documents into fixed-length token sequences, splitting only those that exceed the length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallypoint.arguments import require_integer
from tallypoint.functions.evaluation import map_in_bursts
from tallypoint.llm.bin_evolution import Island
from tallypoint.llm.frames import (
    SMALL_SLICE_BYTES,
    Workspace,
    release_freed_memory,
    broadcast_with_code,
    unique_column_name,
    materialize,
    slice_text_batches,
)
from tallypoint.llm.subwords import JsonEncoder, append_end_token
from tallypoint.llm.words import RaggedArray, sizes_to_offsets, concat_ranges
from tallypoint.settings import session_defaults

_POPULATION_SCHEMA = (
    "shard bigint, island int, sizes binary, packing binary, cost array<bigint>"
)
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, is_emptiest boolean"
)

# Keep tokenizer input batches small: each is held twice in JVM off-heap memory and once in Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2MB"}


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``population`` is per island, ``children`` per island per epoch."""

    pieces_per_shard: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 80
    migration: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("pieces_per_shard", "islands", "epochs", "population"):
            require_integer(name, getattr(self, name), 1)
        require_integer("children", self.children, 0)
        require_integer("seed", self.seed, 0)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length`` and ``ids``, the token ids as little-endian uint32.
    A null or empty text yields only ``end_id``. Every row is processed, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    require_integer("capacity", capacity, 1)
    encoder = broadcast_with_code(docs.sparkSession, JsonEncoder(tokenizer_path))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = append_end_token(encoder.value.encode(batch["text"]), end_id)
        piece_counts = -(-token_ids.sizes // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_ids.sizes[doc_indices] - piece_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": RaggedArray(
                    token_ids.values.astype("<u4", copy=False),
                    sizes_to_offsets(lengths),
                ).to_binary(),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        return map_in_bursts(
            chunk_batch, slice_text_batches(batches, SMALL_SLICE_BYTES)
        )

    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``length`` 1 to ``capacity``.

    A full-length piece is its own sequence. The rest are hash-partitioned into shards of bounded
    size, each packed by an island-model genetic algorithm that migrates the best packings around a
    ring after every epoch. The least-filled sequences of all shards are then pooled and repacked,
    so sharding has a negligible effect on packing efficiency.

    The search uses only lengths; other columns are shuffled once, to join with the placements.
    Duplicate rows are placed separately. The two output columns overwrite those of the same names.
    """
    require_integer("capacity", capacity, 1)
    row_id_col = unique_column_name(pieces, "row")
    validated_length = when(
        col("length").between(1, capacity), col("length")
    ).otherwise(raise_error(f"every length must lie between 1 and {capacity}"))
    with_row_ids = pieces.withColumns(
        {"length": validated_length, row_id_col: monotonically_increasing_id()}
    )
    with session_defaults(pieces.sparkSession, _SMALL_BATCH_CONF):
        with_row_ids = materialize(with_row_ids)
    lengths = with_row_ids.select(
        col(row_id_col).alias("row"), col("length").cast("bigint")
    )
    full_pieces = lengths.filter(col("length") == capacity)
    placement_dfs = [
        full_pieces.selectExpr("row", "row AS sequence_id", "0L AS offset")
    ]
    with Workspace() as workspace:
        pending = lengths.filter(col("length") < capacity)
        n_shards = math.ceil(pending.count() / evolution.pieces_per_shard)
        while n_shards:
            packed = workspace.store(
                _pack_shards(pending, n_shards, capacity, evolution)
            )
            pending = packed.filter("is_emptiest").select("row", "length")
            next_n_shards = (
                math.ceil(pending.count() / evolution.pieces_per_shard)
                if n_shards > 1
                else 1
            )
            n_shards = next_n_shards if next_n_shards < n_shards else 0
            finalized = packed.filter("NOT is_emptiest") if n_shards else packed
            placement_dfs.append(finalized.select("row", "sequence_id", "offset"))
        placements = materialize(
            reduce(DataFrame.unionByName, placement_dfs).withColumnRenamed(
                "row", row_id_col
            )
        )
    return (
        with_row_ids.drop("sequence_id", "offset")
        .join(placements, row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            expr(
                "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_shards(
    pieces: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    by_shard = pieces.groupBy(pmod(xxhash64("row"), n_shards).alias("shard")).agg(
        sort_array(collect_list(struct("row", "length"))).alias("pieces")
    )
    individuals = by_shard.select(
        "shard",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("pieces.length").alias("sizes"),
    )
    # Islands are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them.
    n_tasks = min(
        n_shards * evolution.islands,
        2 * pieces.sparkSession.sparkContext.defaultParallelism,
    )
    for epoch in range(evolution.epochs):
        islands = individuals.repartition(
            max(n_tasks, n_shards // 64), "shard", "island"
        )
        individuals = islands.groupBy("shard", "island").applyInArrow(
            _make_epoch_function(epoch, capacity, evolution), _POPULATION_SCHEMA
        )
    best = individuals.groupBy("shard").agg(
        F.min(struct("cost", "packing")).alias("best")
    )
    return (
        by_shard.join(best, "shard")
        .select("pieces", "best.packing")
        .mapInArrow(_place_pieces, _PLACEMENT_SCHEMA)
    )


def _make_epoch_function(epoch: int, capacity: int, evolution: EvolutionConfig):
    def evolve_island(individuals: pa.Table) -> pa.Table:
        shard_id = individuals["shard"][0].as_py()
        island_id = individuals["island"][0].as_py()
        sizes = individuals["sizes"][0]
        sizes = _unpack_integers(sizes) if epoch else sizes.values.to_numpy()
        rng = np.random.default_rng([evolution.seed, shard_id, island_id, epoch])
        island = Island(sizes, capacity, rng)
        if epoch:
            population = [
                _unpack_integers(packing)
                for packing in individuals["packing"].unique().sort()
            ]
            population = sorted(population, key=island.cost)[: evolution.population]
        else:
            population = island.founders(evolution.population)
        elite, *others = island.evolve(population, evolution.children)
        if epoch + 1 == evolution.epochs or island.is_optimal(elite):
            others = []
        packings = [elite, elite, *others]
        migration_target = (
            (island_id + 1) % evolution.islands if evolution.migration else island_id
        )
        target_islands = [migration_target] + [island_id] * (len(packings) - 1)
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "sizes": [sizes.astype(np.int32).tobytes()] * len(packings),
                "packing": [packing.astype(np.int32).tobytes() for packing in packings],
                "cost": [island.cost(packing) for packing in packings],
            }
        )

    return evolve_island


def _place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each shard's bins to placements. A sequence's id is the row id of its first piece."""
    for batch in batches:
        for pieces, packing in zip(batch["pieces"], batch["packing"]):
            order = np.argsort(_unpack_integers(packing), kind="stable")
            bins = _unpack_integers(packing)[order]
            row_ids, lengths = (
                column.to_numpy()[order] for column in pieces.values.flatten()
            )
            first_indices = sizes_to_offsets(np.bincount(bins))[bins]
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "row": row_ids,
                    "length": lengths,
                    "sequence_id": row_ids[first_indices],
                    "offset": offsets[:-1] - offsets[first_indices],
                    "is_emptiest": bins == np.bincount(bins, lengths).argmin(),
                }
            )


def _unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int32).astype(np.int64)
