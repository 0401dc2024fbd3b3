import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallypoint import limits
from tallypoint.llm import language_model
from tallypoint.llm.attention import Architecture, AttentionModel, embedding_rows
from tallypoint.llm.frames import in_fold
from tallypoint.llm.language_model import (
    TrainingConfig,
    fit_attention_model,
    score_documents,
)
from tallypoint.llm.queries import SCORING_TOKENIZER, language_model_scores
from tallypoint.llm.subwords import get_tokenizer_path
from tallypoint.llm.tables import read_table
from tallypoint.llm.two_level_softmax import TwoLevelSoftmax
from tallypoint.llm.words import RaggedArray, sizes_to_offsets
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, setting, get_test_data_dir

ARCHITECTURE = Architecture(width=8, window=8, overlap=3, embeddings=6, neurons=5)
COUNTS = np.array([30, 9, 47, 2, 12, 41, 5, 20, 1])


def runs(*sequences):
    return RaggedArray(
        np.concatenate(sequences).astype(np.uint16),
        sizes_to_offsets(list(map(len, sequences))),
    )


def make_random_model():
    rng = np.random.default_rng(0)
    model = AttentionModel(COUNTS, ARCHITECTURE)
    model.parameters += rng.normal(0, 0.3, len(model.parameters)).astype(np.float32)
    return model


def fit_model(spark, sequences, vocabulary_size):
    rows = [
        (np.append(ids, vocabulary_size - 1).astype(np.uint16).tobytes(),)
        for ids in sequences
    ]
    encoded_df = rows_to_df(spark, rows, "ids binary").coalesce(1)
    return fit_attention_model(
        encoded_df, vocabulary_size, Architecture(), TrainingConfig()
    )


def naive_log10_probability(model, ids):
    """Sum log10 probabilities token by token, conditioning each on its context window only."""

    def softmax(logits):
        exp_logits = 2 ** (np.array(logits, float) - max(logits))
        return exp_logits / exp_logits.sum()

    weights = model.weights()
    rows = embedding_rows(COUNTS, ARCHITECTURE)
    row_counts = np.bincount(rows, COUNTS + 0.1)
    sqrt_freqs = np.sqrt(row_counts / row_counts.sum())
    classes = [int(sqrt_freqs[:row].sum()) for row in range(len(sqrt_freqs))]
    class_weights, row_weights = np.split(weights.output, [classes[-1] + 1])
    padded = [len(COUNTS) - 1] * (ARCHITECTURE.overlap + 1) + list(ids)
    total = 0
    for pos, target in enumerate(ids):
        context = padded[
            pos - pos % ARCHITECTURE.stride : pos + ARCHITECTURE.overlap + 1
        ]
        vectors = [
            weights.embedding[rows[token]].astype(float) for token in reversed(context)
        ]
        query = vectors[0] @ weights.query
        logits = (query @ key + bias for key, bias in zip(vectors, weights.lag_bias))
        attention = softmax([10 * math.tanh(logit / 10) for logit in logits])
        attended = (
            vectors[0] + sum(map(np.multiply, attention, vectors)) @ weights.value
        )
        attended[-1] = 1
        hidden = np.append(np.maximum(attended @ weights.expand, 0), attended)
        row = rows[target]
        class_rows = [
            i for i, class_id in enumerate(classes) if class_id == classes[row]
        ]
        probability = softmax(class_weights @ hidden)[classes[row]]
        probability *= softmax(row_weights[class_rows] @ hidden)[class_rows.index(row)]
        total += math.log10(probability * (COUNTS[target] + 0.1) / row_counts[row])
    return total


def expected_baseline_rows(rows):
    docs = [[*split_lowercase_words(text), None] for _, text in rows]
    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, held_out in zip(docs, holdout_mask)
        if not held_out
        for token in tokens
    )
    total = sum(counts.values())
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for (doc_id, _), tokens, held_out in zip(rows, docs, holdout_mask):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_windows_use_each_token_as_target_once():
    sequences = runs(*(np.arange(size) % 8 for size in (1, 4, 5, 6, 23)))
    windows = make_random_model().windows(sequences)
    assert (
        windows.ids[:, ARCHITECTURE.overlap + 1 :][windows.is_real].tolist()
        == sequences.values.tolist()
    )


@pytest.mark.parametrize("length", [1, 4, 5, 12])
def test_next_token_probabilities_sum_to_one(length):
    prefix = list(np.random.default_rng(length).integers(8, size=length))
    scores = make_random_model().log10_probabilities(
        runs(prefix, *([*prefix, token] for token in range(9)))
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("shift", [0, 500], ids=["usual logits", "overflowing logits"])
def test_batched_scoring_matches_naive_forward_pass(shift):
    model = make_random_model()
    rng = np.random.default_rng(2)
    model.weights().lag_bias[:] += shift
    model.weights().output[:, -1] -= shift
    sequences = [rng.integers(9, size=size) for size in (1, 5, 6, 40, 2500)]
    expected = [naive_log10_probability(model, ids) for ids in sequences]
    assert model.log10_probabilities(runs(*sequences)) == pytest.approx(
        expected, rel=1e-4
    )


def test_blockwise_softmax_limits_peak_memory():
    softmax = TwoLevelSoftmax(np.ones(128 * 128))
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(len(softmax.unigram_logits), 4)).astype(np.float32)
    hidden = rng.normal(size=(50_000, 4)).astype(np.float32)
    targets = rng.integers(300, size=len(hidden))
    tracemalloc.start()
    log_probs = softmax.log_chances(weights, hidden, targets)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(hidden) * 128 * hidden.itemsize / 4
    sample_log_probs = softmax.log_chances(weights, hidden[::997], targets[::997])
    assert log_probs[::997] == pytest.approx(sample_log_probs, rel=1e-5)


def test_gradient_matches_finite_differences():
    model = make_random_model()
    sequences = runs(np.random.default_rng(1).integers(9, size=17), [3, 8])
    gradient = model.gradient(model.windows(sequences))
    initial_params = model.parameters.astype(np.float64)

    def loss(delta):
        model.parameters = initial_params + delta
        return -model.log10_probabilities(sequences).sum() / math.log10(2)

    expected = [
        (loss(step) - loss(-step)) / 2e-5 for step in 1e-5 * np.eye(len(initial_params))
    ]
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_attention_learns_context_beyond_previous_token():
    rng = np.random.default_rng(0)
    architecture = Architecture(embeddings=5)
    sequences = runs(*(np.tile(rng.integers(4, size=2), 30) for _ in range(400)))
    counts = np.bincount(sequences.values, minlength=5)
    assert sorted(embedding_rows(counts, architecture)) == list(range(5))
    model = AttentionModel(counts, architecture)
    batches = model.batches(sequences, 96, rng)
    assert model.train(batches, TrainingConfig.learning_rate) == len(sequences.values)
    bits_per_token = (
        -model.log10_probabilities(sequences).sum()
        / len(sequences.values)
        / math.log10(2)
    )
    assert bits_per_token < 0.5


def test_distinguishes_rare_subwords_as_context_and_targets(spark):
    frequent = [np.arange(1100)] * 60
    model = fit_model(spark, frequent + [[2000, 2001], [2002, 2003]] * 50, 3000)
    sequences = runs([2000, 2001], [2002, 2001], [2002, 2003], [2000, 2003])
    seen, unseen = model.log10_probabilities(sequences).reshape(2, 2).T
    assert (seen > unseen + 0.5).all()


def test_multi_round_training_uses_each_document_once_and_beats_single_round(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    sequences = [
        np.append(rng.integers(1, 3, 300).cumsum() % 50, 50) for _ in range(400)
    ]
    rows = [(ids.astype(np.uint16).tobytes(), i) for i, ids in enumerate(sequences)]
    encoded_df = rows_to_df(spark, rows, "ids binary, no int").repartitionById(
        8, col("no") % 8
    )
    original_train = language_model._train
    doc_ids_by_round = []
    scores = []

    def train_spy(model, round_df, *args):
        doc_ids_by_round.append([row.no for row in round_df.collect()])
        original_train(model, round_df, *args)

    monkeypatch.setattr(language_model, "_train", train_spy)
    for rounds in (1, 4):
        sharded_df = encoded_df.withColumn("share", col("no") % rounds)
        config = TrainingConfig(rounds=rounds, warm_up_tokens=0)
        model = fit_attention_model(sharded_df, 51, Architecture(), config)
        assert sorted(sum(doc_ids_by_round[-rounds:], [])) == list(range(400))
        scores.append(model.log10_probabilities(runs(*sequences[:20])).mean() / 301)
    assert scores[1] > scores[0] + 0.1


def test_scores_edge_case_rows_with_low_broadcast_limit(spark):
    fluent = generate_prose(300, "fluent")
    rows = [(i, generate_prose(300, i)) for i in range(60)] + [
        (60, fluent),
        (61, fluent[::-1]),
    ]
    rows += EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "30"):
        scored_df = score_documents(
            docs, get_tokenizer_path(SCORING_TOKENIZER), in_fold("doc_id", 10)
        )
    assert_rows(scored_df.drop("score", "n_subwords"), expected_baseline_rows(rows))
    mean_scores = {
        row.doc_id: row.score / row.n_subwords for row in scored_df.collect()
    }
    assert (
        all(-20 < score < 0 for score in mean_scores.values())
        and mean_scores[60] > mean_scores[61] + 0.5
    )


def test_handles_empty_training_set(spark):
    path = get_tokenizer_path(SCORING_TOKENIZER)
    assert score_documents(make_documents_df(spark, []), path, lit(False)).count() == 0
    row = score_documents(make_documents_df(spark, ["a b"]), path, lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(50_257), abs=0.5)


def test_query_returns_exact_counts_and_low_held_out_cross_entropy(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    scored_df = language_model_scores(spark, data_dir)
    assert_rows(scored_df.drop("score", "n_subwords"), expected_baseline_rows(rows))
    bits_per_token = F.sum("score") / F.sum("n_subwords") / -math.log10(2)
    assert scored_df.filter("held_out").agg(bits_per_token).first()[0] < 7.5


def compute_gain_and_win_rate(scored_df):
    """Return the held-out per-word score gain and document win rate over the unigram baseline."""
    metrics = "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    return scored_df.filter("held_out").selectExpr(*metrics).first()


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    gain, win_rate = compute_gain_and_win_rate(
        language_model_scores(spark, get_test_data_dir("sf0.1"))
    )
    assert gain > 0.1 and win_rate > 0.5


def test_wider_model_beats_unigram_baseline_on_over_75_percent_of_documents(spark):
    docs = read_table(spark, get_test_data_dir("sf0.1"), "documents")
    architecture = Architecture(16, neurons=16)
    scored_df = score_documents(
        docs, get_tokenizer_path(SCORING_TOKENIZER), in_fold("doc_id", 10), architecture
    )
    gain, win_rate = compute_gain_and_win_rate(scored_df)
    assert gain > 0.1 and win_rate > 0.75
