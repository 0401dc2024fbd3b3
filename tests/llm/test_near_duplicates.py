import random
from itertools import combinations

import numpy as np
import pytest

from tallypoint import limits
from tallypoint.llm import near_duplicates as operator
from tallypoint.llm.components import connected_components, min_reachable_nodes
from tallypoint.llm.frames import Workspace
from tallypoint.llm.near_duplicates import (
    drop_near_duplicates,
    meetings_in_reach,
    near_duplicate_classes,
)
from tallypoint.llm.odd_sketches import OddSketcher
from tallypoint.llm.queries import near_duplicates
from tallypoint.llm.tables import read_table
from tallypoint.llm.words import RaggedArray
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    get_executed_plan,
    generate_prose,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, setting, get_test_data_dir


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            union = components[left] | components[right]
            for node in union:
                components[node] = union
    return components


def brute_force_duplicate_groups(rows, width, threshold_pct):
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_lowercase_words(text) for _, text in rows)
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    )
    for (doc_id, _), shingles, component in zip(
        rows, sets, find_connected_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_odd_sketches_estimate_high_similarities_accurately():
    values = np.random.default_rng(0).integers(2**64, size=1300, dtype=np.uint64)
    shifts = [0, 10, 50, 100, 300]
    sets = RaggedArray(
        np.concatenate([values[n : n + 1000] for n in shifts]), 1000 * np.arange(6)
    )
    sketcher = OddSketcher(0.8)
    estimates = sketcher.similarities(sketcher.sketches(sketcher.minhashes(sets)))[0]
    for shift, estimate in zip(shifts, estimates):
        jaccard = (1000 - shift) / (1000 + shift)
        assert abs(estimate - jaccard) <= 0.2 * (1 - jaccard) ** 0.5


@pytest.mark.parametrize("common, own", [(17, 3), (170, 30)])
def test_pairs_at_threshold_pass_lsh_and_sketch_filters(common, own):
    n_pairs, sketcher = 1500, OddSketcher(0.85)
    supersets = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, common + own), dtype=np.uint64
    )
    first, second = (
        sketcher.minhashes(
            RaggedArray(sets.ravel(), sets.shape[1] * np.arange(n_pairs + 1))
        )
        for sets in (supersets, supersets[:, :common])
    )
    assert (first == second).mean() == pytest.approx(0.85, abs=0.003)
    assert (sketcher.bands(first) == sketcher.bands(second)).any(axis=1).all()
    sketches = np.stack([sketcher.sketches(first), sketcher.sketches(second)], axis=1)
    assert (
        min(sketcher.similarities(pair)[0, 1] for pair in sketches)
        >= sketcher.lowest_estimate
    )


def test_sketch_filter_has_configured_false_negative_rate_and_rejects_dissimilar_pairs():
    supersets = np.random.default_rng(2).integers(
        2**64, size=(3000, 200), dtype=np.uint64
    )

    def compute_pass_rate(sketcher, n_shared):
        first, second = (
            sketcher.sketches(
                sketcher.minhashes(
                    RaggedArray(sets.ravel(), sets.shape[1] * np.arange(3001))
                )
            )
            for sets in (supersets, supersets[:, :n_shared])
        )
        estimates = [
            sketcher.similarities(pair)[0, 1]
            for pair in np.stack([first, second], axis=1)
        ]
        return np.mean(np.array(estimates) >= sketcher.lowest_estimate)

    assert compute_pass_rate(OddSketcher(0.85, miss_chance=0.1), 170) == pytest.approx(
        0.9, abs=0.03
    )
    assert compute_pass_rate(OddSketcher(0.85), 120) < 0.005


def test_graph_contraction_preserves_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    edges += [tuple(rng.sample(range(140, 200), 2)) for _ in range(30)]
    expected = find_connected_components(200, edges)
    assert min_reachable_nodes(200, *np.array(edges).T).tolist() == list(
        map(min, expected)
    )
    with setting(spark, limits.MAX_TASK_VALUES.setting, "30"), Workspace() as workspace:
        edges_df = rows_to_df(spark, edges, "node bigint, other bigint")
        actual = dict(connected_components(edges_df, workspace).collect())
    assert actual.keys() == {node for edge in edges for node in edge}
    for node, component in actual.items():
        assert {other for other in actual if actual[other] == component} == expected[
            node
        ]


def test_large_cluster_near_threshold_matches_brute_force(spark):
    base = generate_prose(100, "base")
    texts = [perturb_text(base, 1 + seed % 4, seed) for seed in range(150)] + [
        base.upper()
    ] * 40
    texts += [" ".join(text.split()[: -1 - i % 9]) for i, text in enumerate(texts[:60])]
    texts += [texts[3]]
    for seed in range(12):
        texts.append(perturb_text(texts[-1], 2, f"chain {seed}"))
    letters = "a b c d e f g h i j k l m n o p q r s t u v".split()
    texts += [" ".join(letters[:size]) for size in (22, 19, 16)]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS + [(2000, "One"), (None, "one")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "10"):
        clusters_df = near_duplicate_classes(docs, 3, 85, block_rows=16)
    assert_rows(clusters_df, brute_force_duplicate_groups(rows, 3, 85))


@pytest.mark.parametrize("width, percent, limit", [(3, 85, "4000000"), (5, 80, "4000")])
def test_clusters_with_shared_boilerplate_match_brute_force(
    spark, width, percent, limit
):
    rng = random.Random(width)
    boilerplate = generate_prose(125, "boilerplate")
    texts = [
        f"{boilerplate} {generate_prose(rng.choice([5, 10, 15, 25, 75]), i)}"
        for i in range(200)
    ]
    texts += [perturb_text(text, rng.randint(1, 6), text) for text in texts[:150]]
    texts += [" ".join(text.split()[: -rng.randint(1, 40)]) for text in texts[100:200]]
    for cluster in range(2):
        base = f"{boilerplate} {generate_prose(75, f'family {cluster}')}"
        texts += [
            perturb_text(base, 1 + seed % 4, f"{cluster} {seed}") for seed in range(40)
        ]
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        clusters_df = near_duplicate_classes(
            make_documents_df(spark, texts), width, percent, block_rows=12
        )
    assert_rows(
        clusters_df,
        brute_force_duplicate_groups(list(enumerate(texts)), width, percent),
    )


def test_comparison_count_scales_linearly_with_shared_boilerplate(spark, monkeypatch):
    original_connect = operator.connect_within_groups
    boilerplate = generate_prose(125, "boilerplate")
    pair_counters = []

    def connect_spy(members, compare, *args):
        counter = pair_counters[-1]

        def compare_spy(payloads):
            counter.add(len(payloads) * (len(payloads) - 1) // 2)
            return compare(payloads)

        return original_connect(members, compare_spy, *args)

    monkeypatch.setattr(operator, "connect_within_groups", connect_spy)
    for size in (1500, 3000):
        pair_counters.append(spark.sparkContext.accumulator(0))
        texts = [f"{boilerplate} {generate_prose(75, i)}" for i in range(size)]
        docs = make_documents_df(
            spark, texts + [perturb_text(text, 2, text) for text in texts]
        )
        clusters_df = near_duplicate_classes(docs, 3, 85, block_rows=32).select(
            "doc_id", "component_id"
        )
        assert_rows(clusters_df, [(i, i % size) for i in range(2 * size)])
        assert size <= pair_counters[-1].value < 20 * size
    assert pair_counters[1].value < 2.2 * pair_counters[0].value


def test_shared_shingle_count_limits_candidate_sizes_for_outliers(spark):
    base = list(range(100))
    sets = [
        base,
        base[:90],
        base[:90] + list(range(200, 210)),
        base[:70] + list(range(300, 330)),
    ]
    rows = [
        (7, i, i, np.array(shingles, np.uint64).tobytes(), i > 1)
        for i, shingles in enumerate(sets)
    ]
    schema = (
        "group bigint, node bigint, component bigint, payload binary, is_stray boolean"
    )
    with Workspace() as workspace:
        candidates = meetings_in_reach(
            rows_to_df(spark, rows, schema), 85, workspace
        ).collect()
    (probe,) = (row for row in candidates if row.is_visitor)
    assert probe.node == 2 and {
        row.node for row in candidates if row.group == probe.group
    } == {1, 2}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(300, 1)
    other = generate_prose(300, 2)
    rows = [
        (5, text),
        (3, perturb_text(text, 1, 1)),
        (3, perturb_text(text, 1, 2)),
        (8, other),
        (8, other),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + [(10, ""), (11, ""), (12, None)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 8, 10, 11, 12]


def test_deduplication_avoids_text_shuffle_when_rows_are_distinct(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [generate_prose(50, i % 3) for i in range(5)])
    )
    assert_rows(deduped_df.select("doc_id"), [(0,), (1,), (2,)])
    assert "hashpartitioning" not in get_executed_plan(deduped_df)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_rows(
        near_duplicates(spark, data_dir), brute_force_duplicate_groups(rows, 3, 85)
    )
