import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from tallypoint import limits
from tallypoint.llm.frames import Workspace, numbered
from tallypoint.llm.hashed_ngrams import HashedNgrams
from tallypoint.llm.importance import SegmentedCorpus, resample_by_importance
from tallypoint.llm.queries import importance_sample
from tallypoint.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_alphanumeric_words,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, setting, get_test_data_dir


def get_ngram_buckets(text, ngrams):
    """Return the hash bucket of every n-gram in the text, ignoring line boundaries."""
    words = split_alphanumeric_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % ngrams.buckets
        for size in range(1, ngrams.max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def brute_force_sample(rows, targets, percent, min_words, seed, ngrams):
    features = [get_ngram_buckets(text, ngrams) for _, text in rows]
    source_counts = Counter(
        bucket for doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for text in targets for bucket in get_ngram_buckets(text, ngrams)
    )
    source_total, target_total = (
        counts.total() + ngrams.buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    results = []
    for (doc_id, text), doc_buckets in zip(rows, features):
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(map(log_ratios.get, doc_buckets))
        num_words = len(split_alphanumeric_words(text))
        results.append(
            [
                doc_id,
                len(doc_buckets),
                log_weight,
                log_weight + gumbel_noise,
                None,
                num_words,
            ]
        )
    eligible = [result for result in results if result[5] >= min_words]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0] or 0))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("aB9é \n\n\r-_", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_within_line_and_cross_line_ngrams_match_full_text(texts, max_words):
    ngrams = HashedNgrams(max_words, 70_000)
    cross_line = ngrams.unpacked(ngrams.across(pa.array(texts)).to_binary())
    for i, text in enumerate(texts):
        _, within_line = ngrams.within(pa.array(text.split("\n")))
        assert sorted([*within_line.values, *cross_line.run(i)]) == sorted(
            get_ngram_buckets(text, ngrams)
        )


def test_duplicate_lines_are_featurized_once(spark):
    docs = make_documents_df(
        spark, [f"Same header\n{i} own\n\nSame header" for i in range(30)]
    )
    with Workspace() as workspace:
        segments = SegmentedCorpus.of(docs.repartition(4), HashedNgrams(2), workspace)
        assert_rows(segments.lines.groupBy("uses").count(), [(1, 30), (60, 1)])
        assert segments.histogram().sum() == 30 * (6 + 5)


@pytest.mark.parametrize("max_words, limit", [(1, "4000000"), (3, "200")])
def test_resampling_matches_brute_force_on_edge_cases(spark, max_words, limit):
    rng = random.Random(0)
    ngrams = HashedNgrams(max_words, 97)
    lines = [
        "All about US!",
        "one",
        "",
        "--",
        *(generate_prose(i, i) for i in range(20)),
    ]
    texts = ["\n".join([lines[0], *rng.choices(lines, k=i % 7)]) for i in range(80)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    targets = [lines[9] + "\none", lines[9], None, ""]
    docs, target_df = (
        with_conflicting_columns(make_documents_df(spark, records))
        for records in (rows, targets)
    )
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        result_df = resample_by_importance(docs, target_df, 90, 4, 7, ngrams)
    assert_rows(result_df, brute_force_sample(rows, targets, 90, 4, 7, ngrams))


def test_score_ties_are_broken_by_lowest_id(spark):
    rows = [(doc_id, None) for doc_id in range(400, 0, -1)]
    ngrams = HashedNgrams(1)
    expected = brute_force_sample(rows, [], 100, 0, 0, ngrams)
    assert len({score for _, _, _, score, *_ in expected}) < len(rows)
    result_df = resample_by_importance(
        make_documents_df(spark, rows), make_documents_df(spark, []), 100, 0, 0, ngrams
    )
    assert_rows(result_df, expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000, numPartitions=3).withColumn("shift", lit("mine"))
    with setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ), Workspace() as workspace:
        ranked_df = numbered(df, [desc("id")], "rank", workspace)
        assert len(ranked_df.inputFiles()) > 4
        assert_rows(ranked_df, [(i, "mine", 1000 - i) for i in range(1000)])


def test_empty_corpus_and_invalid_arguments(spark):
    empty_df = make_documents_df(spark, [])
    target_df = make_documents_df(spark, ["a b"])
    assert resample_by_importance(empty_df, target_df).count() == 0
    for kwargs in (
        {"percent": 101},
        {"min_words": -1},
        {"ngrams": HashedNgrams(1, 2**40)},
    ):
        with pytest.raises(ValueError):
            resample_by_importance(empty_df, target_df, **kwargs)


def test_query_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    targets = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    result_df = importance_sample(spark, data_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_rows(
        result_df,
        brute_force_sample(rows, targets, 10, 20, 2024, HashedNgrams(1, 10_000)),
    )
