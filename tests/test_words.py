from collections import Counter
from itertools import product

import pytest

from tallypoint.operators import vocabulary, words
from tests import brute_force
from tests.odd_tables import TEXTS
from tests.support import assert_rows, make_documents_df

SMALL_CORPUS = [
    "a b a",
    "b  c",
    " a",
    "c  ",
    "",
    "   ",
    "A a,",
    "x\ty",
    "\N{GRINNING FACE}",
]
ALL_SHORT_TEXTS = [
    "".join(text) for size in range(6) for text in product("a \r\n", repeat=size)
]


def test_tokens_and_term_frequencies_match_brute_force(spark):
    texts = ALL_SHORT_TEXTS + TEXTS
    expected = [
        (doc_id, pos, word)
        for doc_id, text in enumerate(texts)
        for pos, word in enumerate(brute_force.words(text))
    ]
    assert_rows(words.tokenize(make_documents_df(spark, texts)), expected)
    counts = Counter((doc_id, word) for doc_id, _, word in expected)
    frequencies = words.term_frequencies(make_documents_df(spark, texts))
    assert_rows(frequencies, [(*key, n) for key, n in counts.items()])


@pytest.mark.parametrize("k", [1, 3, 64])
@pytest.mark.parametrize(
    "count", [words.word_count_salted, words.word_count_partitioned]
)
def test_two_stage_counts_match_direct_count(spark, count, k):
    expected = Counter(word for text in TEXTS for word in brute_force.words(text))
    doc_freq = Counter(word for text in TEXTS for word in set(brute_force.words(text)))
    rows = count(make_documents_df(spark, TEXTS), k).collect()
    assert {word: n for word, n, _ in rows} == expected
    assert all(
        1 <= num_partials <= min(k, doc_freq[word]) for word, _, num_partials in rows
    )


@pytest.mark.parametrize(
    "count", [words.word_count_salted, words.word_count_partitioned]
)
def test_hot_key_is_distributed_across_all_buckets(spark, count):
    documents = make_documents_df(spark, ["hot"] * 1000)
    assert_rows(count(documents, 16), [("hot", 1000, 16)])
    with pytest.raises(ValueError, match="k must be"):
        count(documents, 0)


def test_mean_length_uses_distinct_words_and_utf16_code_units(spark):
    counts = words.word_count(make_documents_df(spark, SMALL_CORPUS))
    assert_rows(vocabulary.vocabulary_summary(counts), [(14, 8, 11 / 8)])


def test_top_words_breaks_ties_by_code_point_not_utf16_order(spark):
    tilde = "\N{FULLWIDTH TILDE}"
    emoji = "\N{GRINNING FACE}"
    counts = words.term_frequencies(make_documents_df(spark, [f"z z {emoji} {tilde}"]))
    top = vocabulary.top_words(counts, ["doc_id"], limit=2)
    assert_rows(top, [(0, 1, "z", 2, 0.5, 1.0), (0, 2, tilde, 1, 0.25, 0.5)])


def test_document_statistics_retains_empty_documents(spark):
    assert_rows(
        words.document_statistics(make_documents_df(spark, ["aa b aa", "  ", None])),
        [
            (0, 3, 2, 2, 5, 1.5),
            (1, 0, 0, None, None, None),
            (2, 0, 0, None, None, None),
        ],
    )
