import math
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallypoint.llm.bin_evolution import Island, bin_count_lower_bound
from tallypoint.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tallypoint.llm.queries import PACKING_TOKENIZER, packed_pieces
from tallypoint.llm.subwords import get_tokenizer_path
from tallypoint.llm.tables import read_table
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.support import assert_rows, get_test_data_dir


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_lengths_df(spark, lengths):
    return rows_to_df(spark, [(int(n),) for n in lengths], "length bigint").coalesce(2)


def brute_force_min_bins(sizes, capacity, loads=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not sizes:
        return len(loads)
    size, *rest = sizes
    candidates = {
        (*loads[:i], load + size, *loads[i + 1 :]) for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [(1, "a " * 63), (2, "a " * 64)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, get_tokenizer_path(PACKING_TOKENIZER), 64), 64
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_chunks(rows, 64))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(packed_df, 64) == len(sequences)
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_evolution_improves_on_initial_population():
    sizes = np.random.default_rng(1).integers(250, 500, 300)
    island = Island(sizes, 1000, np.random.default_rng(0))
    population = island.founders(6)
    best = island.evolve(population, 400)[0]
    assert np.bincount(best, sizes).max() <= 1000
    assert (
        bin_count_lower_bound(sizes, 1000)
        <= island.cost(best)[0]
        < min(map(island.cost, population))[0]
    )


def test_crossover_inherits_full_bins_from_donor():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    island = Island(sizes, 10, np.random.default_rng(0))
    recipient = island.best_fit(np.full(6, -1))
    donor = np.array([0, 1, 0, 1, 1, 0])
    assert island.cost(recipient)[0] == 3
    assert np.bincount(island.crossover(recipient, donor), sizes).tolist() == [10, 10]


def test_lower_bound_accounts_for_unusable_capacity():
    assert bin_count_lower_bound(np.array([7, 7, 7, 4, 4]), 10) == 4
    assert bin_count_lower_bound(np.array([5, 5, 5, 5]), 10) == 2


def test_lower_bound_and_evolved_result_closely_bracket_optimum_on_small_inputs():
    rng, counts = np.random.default_rng(0), []
    for _ in range(300):
        sizes = rng.integers(5, rng.choice([16, 22, 31]), 8)
        island = Island(sizes, 30, rng)
        population = island.founders(6)
        bin_counts = (
            island.cost(solution)[0]
            for solution in (island.evolve(population, 80)[0], population[0])
        )
        counts.append(
            [
                bin_count_lower_bound(sizes, 30),
                brute_force_min_bins(sizes.tolist(), 30),
                *bin_counts,
            ]
        )
    lower_bound, optimum, evolved, best_fit = np.transpose(counts)
    assert (np.diff(counts) >= 0).all() and (lower_bound == optimum).mean() > 0.9
    assert 3 * (evolved - optimum).sum() < (best_fit - optimum).sum()


def test_crossover_and_migration_each_reduce_sequence_count(spark):
    chunks_df = make_lengths_df(
        spark, np.random.default_rng(1).integers(250, 500, 1500)
    )
    base_config = EvolutionConfig(islands=4, epochs=6)
    with_both, without_migration, without_crossover = (
        count_gapless_sequences(pack_pieces(chunks_df, 1000, config), 1000)
        for config in (
            base_config,
            replace(base_config, migration=False),
            replace(base_config, children=0),
        )
    )
    assert with_both < without_migration < without_crossover


def test_small_shards_add_at_most_two_sequences(spark):
    lengths = np.random.default_rng(0).integers(1, 50, 1200)
    chunks_df = make_lengths_df(spark, lengths).withColumns(
        {"row": lit("mine"), "offset": lit(-1)}
    )
    packed_df = pack_pieces(
        chunks_df, 100, EvolutionConfig(pieces_per_shard=100, epochs=2)
    )
    assert_rows(
        packed_df.select("length", "row"), [(length, "mine") for length in lengths]
    )
    assert count_gapless_sequences(packed_df, 100) <= math.ceil(lengths.sum() / 100) + 2


def test_island_model_beats_best_fit_decreasing(spark):
    lengths = np.random.default_rng(3).integers(20, 101, 250)
    island = Island(lengths, 150, np.random.default_rng(0))
    n_sequences = count_gapless_sequences(
        pack_pieces(make_lengths_df(spark, lengths), 150), 150
    )
    assert n_sequences < island.cost(island.founders(1)[0])[0]


def test_packing_handles_empty_input_and_rejects_invalid_length(spark):
    empty_df = tokenize_and_chunk(
        make_documents_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(empty_df).count() == 0
    with pytest.raises(Exception, match="between 1 and 10"):
        pack_pieces(make_lengths_df(spark, [11]), 10)


def test_query_uses_minimum_number_of_sequences(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks(rows, 2048)
    ]
    packed_df = packed_pieces(spark, data_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df, 2048) == math.ceil(
        sum(chunk[3] for chunk in expected) / 2048
    )
