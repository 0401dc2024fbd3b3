import math
import random
import re
from collections import Counter
from string import ascii_lowercase, punctuation

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tallypoint import limits
from tallypoint.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    drop_low_quality,
)
from tallypoint.llm.queries import quality_verdicts
from tallypoint.llm.tables import read_table
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, setting, get_test_data_dir

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def generate_foreign_prose(num_words, seed, shift):
    """Simulate another language by Caesar-shifting the lowercase letters of generated prose."""
    shifted = ascii_lowercase[shift:] + ascii_lowercase[:shift]
    return generate_prose(num_words, seed).translate(
        str.maketrans(ascii_lowercase, shifted)
    )


def generate_gibberish(num_words, seed):
    """Generate random text with prose-like characters but no common words."""
    rng = random.Random(seed)
    return re.sub(
        r"\w+",
        lambda _: "".join(rng.choices(ascii_lowercase, k=5)),
        generate_prose(num_words, seed),
    )


def compute_histograms(text, common_words):
    """Return character class counts, word counts and the common words used for an ASCII text."""
    char_classes = [
        "[a-z]",
        "[A-Z]",
        "[0-9]+",
        r"\s",
        "[.,]",
        "[!?:;]",
        "[#*$%&|<>]",
        "[+=]",
    ]
    word_counts = Counter(
        filter(None, (word.lower().strip(punctuation) for word in split_words(text)))
    )
    common_words = (
        common_words
        or sorted(word_counts, key=lambda word: (-word_counts[word], word))[:16]
    )
    common_counts = [word_counts[word] for word in common_words]
    char_counts = [len(re.findall(pattern, text)) for pattern in char_classes]
    return (
        char_counts,
        [*common_counts, word_counts.total() - sum(common_counts)],
        common_words,
    )


def distance(counts, ref_counts):
    pairs = [(a / sum(counts), b / sum(ref_counts)) for a, b in zip(counts, ref_counts)]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


def brute_force_verdict(lang, text, corpora):
    """Return ``kept``, both distances and the nearest language.

    Assumes that every language in ``corpora`` is established.
    """
    candidates = []
    for ref_lang, (ref_char_counts, ref_word_counts, common_words) in corpora.items():
        char_counts, word_counts, _ = compute_histograms(text, common_words)
        char_distance = distance(char_counts, ref_char_counts)
        word_distance = distance(word_counts, ref_word_counts)
        noise = [
            2.25 * (len(counts) - 1) / (8 * math.log(2) * sum(counts))
            for counts in (char_counts, word_counts)
        ]
        uses_common_words = sum(word_counts[:-1]) / sum(word_counts) >= 0.4 * sum(
            ref_word_counts[:-1]
        ) / sum(ref_word_counts)
        words_match = word_distance**2 <= 0.25**2 + noise[1] and (
            ref_lang == lang or uses_common_words
        )
        is_match = char_distance**2 <= 0.17**2 + noise[0] and (
            words_match or sum(word_counts) < 30
        )
        candidates.append(
            (
                not is_match,
                char_distance + word_distance,
                char_distance,
                word_distance,
                ref_lang,
            )
        )
    is_outlier, _, *nearest = min(candidates)
    return not is_outlier and not expected_base_metrics(text)[-1], *nearest


def make_multilingual_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return rows_to_df(
        spark, rows_with_ids, "doc_id bigint, lang string, text string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        make_documents_df(spark, [generate_prose(300, seed) for seed in range(30)])
    )


def test_base_metrics_match_brute_force(spark, references):
    rng, fragments = random.Random(1), ["a ", "b ", "\n", " \n", "#é\t", "\r"]
    random_texts = ["".join(rng.choices(fragments, k=n)) for n in range(90)]
    boundary_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(num_unique)))
        for num_unique in (39, 40)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, random_texts + boundary_texts + EDGE_CASE_ROWS)
    )
    rows = evaluate_quality(docs, references).collect()
    assert len(rows) == 92 + len(EDGE_CASE_ROWS)
    assert [row.base_failed for row in rows[90:92]] == [True, False]
    for row in rows:
        assert [row[name] for name in BASE_COLUMNS] == expected_base_metrics(row.text)
        assert row.record == "mine" and not (row.base_failed and row.kept)


def test_drops_outlier_texts_unless_too_short_to_evaluate(spark, references):
    clean_text = generate_prose(200, "clean")
    rare_words = [word for word in clean_text.lower().split() if len(word) > 5]
    # Deliberately corrupted variants of synthetic prose.
    expected = {
        clean_text: True,
        "!! ".join(clean_text.upper().split()): False,
        "### ".join(clean_text.split()): False,
        " ".join(rare_words): False,
        " ".join(rare_words[:20]): True,
        " ".join(map(str, range(1000, 1200))): False,
        f"{generate_prose(12, 'order')} {10**19}": True,
    }
    docs = with_conflicting_columns(make_documents_df(spark, list(expected)))
    assert {
        row.text: row.kept for row in evaluate_quality(docs, references).collect()
    } == expected
    assert (
        drop_low_quality(docs, references).collect()
        == docs.filter("doc_id IN (0, 4, 6)").collect()
    )


def test_references_aggregate_prose_by_language_label(spark):
    rows = [
        ("en", "The cat, the dog."),
        ("en", "the ## ## ##"),
        ("xx", "zo zo"),
        (None, "zo ka"),
    ]
    docs = spark.createDataFrame(rows + [("en", None)], "lang string, text string")
    unlabeled, english = fit_references(docs, common_words=2, min_language_words=3)
    assert (english.lang, english.common_words) == ("en", ("the", "cat"))
    assert english.word_shares.tolist() == [0.5, 0.25, 0.25]
    assert (17 * english.char_shares).round().tolist() == [11, 1, 0, 3, 2, 0, 0, 0]
    assert (unlabeled.lang, unlabeled.word_shares.tolist()) == (None, [0.5, 0.5, 0])


def test_distances_and_verdicts_match_brute_force(spark):
    shifts, rng = {"en": 0, "xx": 7}, random.Random(3)
    clean_rows = [
        (lang, generate_foreign_prose(80, seed, shifts[lang]))
        for lang in shifts
        for seed in range(50)
    ]
    corpora = {
        lang: compute_histograms(
            "".join(f"{text} " for doc_lang, text in clean_rows if doc_lang == lang),
            None,
        )
        for lang in shifts
    }
    rows = []
    for seed in range(120):
        # Synthetic prose, deliberately corrupted at a random rate.
        words = generate_foreign_prose(
            rng.choice([20, 40, 150, 600]), seed, rng.choice([0, 7])
        ).split()
        noise_words = rng.choice(
            [["###", "1984!", "A+B"], generate_gibberish(999, seed).split()]
        )
        noise_rate = rng.random()
        text = " ".join(
            rng.choice(noise_words) if rng.random() < noise_rate else word
            for word in words
        )
        rows.append((rng.choice(["en", "xx", None]), text))
    references = fit_references(
        make_multilingual_df(spark, [(lang, f"{text} ") for lang, text in clean_rows])
    )
    expected = [
        (doc_id, *brute_force_verdict(*row, corpora)) for doc_id, row in enumerate(rows)
    ]
    assert 30 < sum(kept for _, kept, *_ in expected) < 90
    columns = ["doc_id", "kept", "char_distance", "word_distance", "nearest_lang"]
    assert_rows(
        evaluate_quality(make_multilingual_df(spark, rows), references).select(columns),
        expected,
    )


def test_gibberish_languages_do_not_affect_other_rows(spark):
    rows = [
        ("en" if seed % 9 else None, generate_prose(150, seed)) for seed in range(90)
    ]
    rows += [
        ("en" if seed % 9 else None, generate_gibberish(200, seed))
        for seed in range(10)
    ]
    gibberish_rows = [
        ("one", generate_gibberish(1000, "one")),
        ("tiny", generate_gibberish(900, "tiny")),
    ]
    gibberish_rows += [("many", generate_gibberish(100, -seed)) for seed in range(200)]
    gibberish_rows += [("copies", " ".join(rows[91][1].split()[:40]))] * 200
    before_df, after_df = (
        evaluate_quality(docs, fit_references(docs)).filter("doc_id < 100")
        for docs in (
            make_multilingual_df(spark, rows),
            make_multilingual_df(spark, rows + gibberish_rows),
        )
    )
    assert_rows(
        before_df.select("doc_id", "kept"),
        [(doc_id, doc_id < 90) for doc_id in range(100)],
    )
    assert_rows(after_df, before_df.collect())


def test_rare_language_is_evaluated_against_its_own_vocabulary(spark, tmp_path):
    # Deliberately corrupted: synthetic prose with its function words removed.
    corrupted_text = " ".join(
        word for word in generate_foreign_prose(300, "junk", 7).split() if len(word) > 5
    )
    rows = [("xx", generate_foreign_prose(400, seed, 7)) for seed in range(4)] + [
        ("xx", corrupted_text)
    ]
    rows += [
        ("en" if seed % 60 else None, generate_prose(60, seed)) for seed in range(9995)
    ]
    docs = make_multilingual_df(spark, rows)
    assert_rows(
        drop_low_quality(docs, fit_references(docs))
        .filter("lang = 'xx'")
        .select("doc_id"),
        [(doc_id,) for doc_id in range(4)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    verdicts_df = quality_verdicts(spark, str(tmp_path)).filter("doc_id < 5 AND kept")
    assert_rows(
        verdicts_df.select("doc_id", "nearest_lang"),
        [(doc_id, "xx") for doc_id in range(4)],
    )


def test_language_with_insufficient_data_is_evaluated_on_characters_only(
    spark, tmp_path
):
    clean_text = generate_foreign_prose(300, "clean", 7)
    # The second text is a deliberately corrupted variant of synthetic prose.
    rows = [("xx", clean_text), ("xx", "### ".join(clean_text.split()))]
    rows += [
        ("en" if seed % 10 else None, generate_prose(60, seed)) for seed in range(3998)
    ]
    make_multilingual_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts_df = quality_verdicts(spark, str(tmp_path)).filter("doc_id < 2")
    assert_rows(verdicts_df.select("doc_id", "kept"), [(0, True), (1, False)])


def test_verdicts_are_unchanged_when_references_exceed_broadcast_limit(spark):
    rows = [
        (f"l{shift}", generate_foreign_prose(400, seed, shift))
        for shift in range(5)
        for seed in range(50)
    ]
    # Deliberately corrupted: synthetic prose with its function words removed.
    corrupted_rows = [
        (lang, " ".join(w for w in text.split() if len(w) > 5))
        for lang, text in rows[::50]
    ]
    rows += [
        (None, generate_prose(400, "unnamed")),
        ("tiny", generate_foreign_prose(60, "tiny", 9)),
    ]
    rows += [("l1", generate_foreign_prose(100, "wrongly named", 4))]
    docs = with_conflicting_columns(make_multilingual_df(spark, rows + corrupted_rows))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, "100"):
        capped_references = fit_references(docs)
    assert (len(capped_references), capped_references.further.count()) == (2, 4)
    single_pass_df = evaluate_quality(docs, fit_references(docs))
    assert get_executed_plan(single_pass_df).count("apply(") == 1
    assert_rows(evaluate_quality(docs, capped_references), single_pass_df.collect())
    assert_rows(
        drop_low_quality(docs, capped_references),
        docs.filter(col("doc_id") < len(rows)).collect(),
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    counts = np.array([[2, 2, 0], [0, 0, 5], [1, 0, 1], [0, 0, 0]])
    actual = jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert actual == pytest.approx([0, 1, 0.5**0.5, 1])


def test_empty_corpus_falls_back_to_base_rules(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_references(empty_df) == [] and evaluate_quality(empty_df, []).count() == 0
    )
    row = evaluate_quality(
        make_documents_df(spark, [generate_prose(50, 1)]), []
    ).first()
    assert row.kept and row.char_distance is None


def test_quality_verdicts_agree_with_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert verdicts_df.agg(avg(expr("int(int(kept) = quality)"))).first()[0] > 0.95
