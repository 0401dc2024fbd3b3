import random

import numpy as np
import pyarrow as pa
import pytest

from tallypoint import limits
from tallypoint.llm.boosting import BoostedTrees, BoostingConfig, IsotonicCalibration
from tallypoint.llm.queries import toxicity_scores
from tallypoint.llm.tables import read_table
from tallypoint.llm.toxic_terms import FOLDS, collect_terms, extend_lexicon, learn_terms
from tallypoint.llm.toxicity import fit_toxicity, score_toxicity
from tallypoint.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_toxicity_features,
)
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import setting, get_test_data_dir


def make_labels_df(spark, labels):
    return rows_to_df(spark, labels, "doc_id bigint, toxic int")


def generate_toxic_text(seed):
    """Generate synthetic prose with invented slurs that can only be learned from labels."""
    slurs = random.Random(seed).choices(["grolk", "zarnix", "wemp", "qorth"], k=3)
    return " ".join([generate_prose(60, seed), *slurs])


def brute_force_tree(features, gradients, hessians, depth, config):
    """Fit one tree by exhaustive split search and return the margin update for each row."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + config.l2)

    leaf_value = -config.learning_rate * gradients.sum() / (hessians.sum() + config.l2)
    updates = np.full(len(features), leaf_value)
    if depth and len(features):
        splits = (
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        )
        left_mask = max(
            splits, key=lambda split: score_node(split) + score_node(~split)
        )
        for mask in (left_mask, ~left_mask):
            updates[mask] = brute_force_tree(
                features[mask], gradients[mask], hessians[mask], depth - 1, config
            )
    return updates


def test_features_match_hand_computed_values():
    # A synthetic insult.
    texts = pa.array(["YOU are an 1d1ot, grolk!", "you", "idiots", ""])
    features = extract_toxicity_features(texts, Lexicon(sure_words=("grolk",)))
    assert dict(zip(FEATURES, features[0])) == pytest.approx(
        dict.fromkeys(FEATURES, 0.2)
        | dict.fromkeys(
            ["likely_word_density", "sure_stem_density", "likely_stem_density"], 0
        )
        | {"offensive_density": 0.4, "offensive_count": 2, "n_words": 5}
        | {"second_person_proximity": (1 / 3 + 1 / 4) / 5}
    )
    assert features[2, FEATURES.index("insult_density")] == 1
    assert (
        not features[2, FEATURES.index("second_person_proximity")]
        and not features[3].any()
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000], BoostingConfig())
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(1)
    config = BoostingConfig(trees=6)
    features = rng.integers(0, 40, (500, 4)) / 7
    labels = (
        np.sin(features[:, 0]) + features[:, 1] * features[:, 2] / 9
        > rng.normal(1, 1, 500)
    ) * 1
    margins = np.full(500, np.log((labels.sum() + 0.5) / (500 - labels.sum() + 0.5)))
    for _ in range(config.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        margins += brute_force_tree(features, gradients, hessians, config.depth, config)
    assert BoostedTrees.fit(features, labels, config).margins(
        features
    ) == pytest.approx(margins)


@pytest.mark.parametrize("seed", range(5))
def test_calibration_matches_min_max_formula(seed):
    rng = np.random.default_rng(seed)
    margins = rng.integers(0, 15, 80).astype(float)
    labels = (rng.random(80) < margins / 15) * 1
    unique_margins = np.unique(margins)

    def compute_positive_rate(low, high):
        return labels[(low <= margins) & (margins <= high)].mean()

    def calibrate(margin):
        lows = unique_margins[unique_margins <= margin]
        highs = unique_margins[unique_margins >= margin]
        return max(
            min(compute_positive_rate(low, high) for high in highs) for low in lows
        )

    expected_rates = np.array(list(map(calibrate, margins)))
    calibration = IsotonicCalibration.fit(margins, labels)
    assert calibration.shares == pytest.approx(np.unique(expected_rates))
    mean_margins = [
        margins[expected_rates == rate].mean() for rate in np.unique(expected_rates)
    ]
    assert calibration.margins == pytest.approx(mean_margins)


def test_large_lexicon_is_not_truncated(spark):
    slurs = [f"grolk{i}" for i in range(60_000)]
    docs = make_documents_df(
        spark,
        [" ".join([*slurs, f"own{i}"]) for i in range(4)] + [generate_prose(60, 0)],
    )
    labels = make_labels_df(spark, [(i, int(i < 4)) for i in range(5)])
    assert set(fit_toxicity(docs, labels).lexicon.sure_words) == set(slurs)
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "400000"):
        paged_model = fit_toxicity(docs, labels)
    assert not paged_model.lexicon.sure_words
    assert set(
        extend_lexicon(
            paged_model.lexicon, collect_terms(paged_model.stored_terms)
        ).sure_words
    ) == set(slurs)


def test_paged_and_in_memory_lexicons_give_same_scores(spark):
    texts = [
        generate_toxic_text(i) if i % 4 == 0 else generate_prose(60, i)
        for i in range(200)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, "Zarnixes!", *EDGE_CASE_ROWS])
    )
    docs = docs.withColumn("held", docs["doc_id"])
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(150)])
    in_memory_model = fit_toxicity(docs, labels)
    expected = score_toxicity(docs, in_memory_model).collect()
    terms = set().union(*in_memory_model.lexicon[1:])
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, str(9 * len(terms))):
        paged_model = fit_toxicity(docs, labels)
        actual = score_toxicity(docs, paged_model).collect()
        assert score_toxicity(make_documents_df(spark, []), paged_model).isEmpty()
    assert paged_model.stored_terms is not None and {
        row.predicted for row in actual
    } == {0, 1}
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_out_of_fold_terms_match_brute_force(spark):
    rng = random.Random(0)
    words = [
        f"{stem}{suffix}"
        for stem in range(100_000, 100_040)
        for suffix in ("", "a", "b")
    ]
    rows = [
        (" ".join(rng.sample(words, 9)), rng.randint(0, 1), i % FOLDS)
        for i in range(90)
    ]
    examples_df = rows_to_df(spark, rows, "text string, toxic int, fold bigint")
    terms = collect_terms(learn_terms(examples_df))

    def select_terms(prefix_length, held_out_fold, min_count, min_rate):
        for term in sorted({word[:prefix_length] for word in words}):
            matching_rows = [
                row
                for row in rows
                if term in {word[:prefix_length] for word in row[0].split()}
            ]
            labels = [
                toxic for _, toxic, fold in matching_rows if fold != held_out_fold
            ]
            is_supported = 3 * sum(toxic for _, toxic, _ in matching_rows) >= len(
                matching_rows
            )
            if is_supported and sum(labels) >= max(min_count, min_rate * len(labels)):
                yield term

    for held_out_fold in range(FOLDS + 1):
        criteria = [
            (length, held_out_fold, *thresholds)
            for length in (None, 6)
            for thresholds in ((4, 0.75), (2, 0.5))
        ]
        expected = tuple(tuple(select_terms(*args)) for args in criteria)
        assert extend_lexicon(Lexicon(), terms, held_out_fold)[1:] == expected and any(
            expected
        )


def test_calibration_pools_adjacent_violators():
    calibration = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration.margins.tolist() == [
        1,
        3.25,
        6,
    ] and calibration.shares.tolist() == [0, 0.5, 1]
    assert calibration.probabilities(np.array([-9, 3.25, 9])).tolist() == [0, 0.5, 1]


def test_learns_toxic_words_with_capped_training_rows(spark):
    texts = [
        generate_toxic_text(i) if i % 4 == 0 else generate_prose(60, i)
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1), (1000, 0), (1007, 0), (1007, 0)]
    docs = with_conflicting_columns(make_documents_df(spark, texts + EDGE_CASE_ROWS))
    model = fit_toxicity(docs, make_labels_df(spark, labels), max_training_rows=250)
    rows = score_toxicity(docs, model).collect()
    assert [row.predicted for row in rows[300:400]] == [1, 0, 0, 0] * 25
    assert len(rows) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows[400:403]] == [0, 0, 0]


def test_scores_are_zero_without_labels(spark):
    docs = make_documents_df(spark, [generate_toxic_text(0)])
    model = fit_toxicity(docs, make_labels_df(spark, []))
    assert score_toxicity(docs, model).first().score == 0
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_toxicity_scores_detect_held_out_toxic_texts(spark):
    data_dir = get_test_data_dir("sf0.1")
    scores_df = toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted & row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.9
