import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from tallypoint.llm.filter_audit import audit_filters, flag_duplicates
from tallypoint.llm.filter_signals import compute_filter_signals
from tallypoint.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
    write_table,
)
from tests.support import assert_rows, setting, get_test_data_dir


def apply_filters_sequentially(rows, orders, separator=""):
    """Yield expected audit rows from ``(group key, set of failed filters, *losses)`` tuples."""
    for group_key in {key for key, *_ in rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in rows if row[0] == group_key],
            [],
            Counter(),
        )
        for order in orders:
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(name in failed for failed, *_ in already_removed)
                unique = sum(failed == {name} for failed, *_ in group_rows)
                loss_totals = [
                    sum(row[i] for row in removed) for i in range(1, len(group_rows[0]))
                ]
                counts = len(remaining), len(removed), redundant, unique, *loss_totals
                steps.append((group_key, separator.join(order), step, name, *counts))
                already_removed += removed
                shapley[name] += len(removed)
        yield from ((*step, shapley[step[3]]) for step in steps)


def get_failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    lower_id_texts = (
        other_text
        for other_id, other_text, *_ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    )
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any((other_text or "") == text for other_text in lower_id_texts),
    }
    return {name for name, failed in failures.items() if failed}


@pytest.mark.parametrize(
    "orders", [None, [("rude", "short", "copy"), ("copy", "rude", "short")]]
)
def test_audit_counts_match_sequential_filtering(spark, orders):
    rng = random.Random(0)
    names = ["short", "rude", "copy"]
    rows = [
        (rng.choice(["a", "b", "", None]), *rng.choices([True, False, None], k=3), size)
        for size in [None, *range(2**40, 2**40 + 200)]
    ] + [("clean", False, False, False, 1)]
    schema = "source string, short boolean, rude boolean, copy boolean, size bigint"
    docs = with_conflicting_columns(rows_to_df(spark, rows, schema))
    failures = {name: col(name) for name in names}
    losses = {"bytes lost": col("size")}
    audit_df = audit_filters(
        docs, failures, col("source"), losses, orders, separator=">"
    )
    filter_results = [
        (
            source or "",
            {name for name, failed in zip(names, flags) if failed},
            size or 0,
        )
        for source, *flags, size in rows
    ]
    assert_rows(
        audit_df,
        apply_filters_sequentially(
            filter_results, orders or list(permutations(names)), ">"
        ),
    )


def test_query_handles_edge_cases_and_threshold_boundaries(spark, tmp_path):
    numbers = [str(i) for i in range(100)]
    texts = [" ".join(numbers[:size]) for size in (99, 100)]
    texts += [" ".join(numbers[:size] + ["0"] * (100 - size)) for size in (79, 80)]
    texts += [
        "A" + "é" * 9,
        "A" + "😀" * 8,
        "ÄÖÜ",
        "a|b",
        generate_prose(150, 0),
        generate_prose(150, 0),
        "",
        None,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    docs = [
        (*row, ["en", None, "", "de"][i % 4], None, None) for i, row in enumerate(rows)
    ]
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (2, None, 1),
        (5, 1, None),
        (9, 0, 0),
        (77, 1, 1),
        (None, 1, 1),
    ]
    write_table(spark, tmp_path, "documents", docs)
    write_table(spark, tmp_path, "labels", labels)
    filter_results = [
        (
            lang or "",
            get_failed_filters(doc_id, text, rows),
            doc_id in (0, 5),
            doc_id in (0, 2),
        )
        for doc_id, text, lang, *_ in docs
    ]
    expected = apply_filters_sequentially(filter_results, list(permutations("ABCDE")))
    assert_rows(filter_interactions(spark, str(tmp_path)), expected)


def test_filter_signals_ignore_conflicting_columns(spark):
    docs = make_documents_df(spark, ["Ab ab ab #", None]).withColumn("lang", lit("en"))
    signals = compute_filter_signals(
        with_conflicting_columns(docs).withColumn("n_chars", lit(-1))
    )
    columns = "doc_id n_words n_distinct n_chars n_capitals has_symbol is_copy".split()
    expected = [(0, 4, 3, 10, 1, True, False), (1, 0, 0, 0, 0, False, False)]
    assert_rows(signals.select(columns), expected)


def test_flag_duplicates_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=4).selectExpr(
        "id AS doc_id", "id div 7000 AS key"
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        flagged_df = flag_duplicates(skewed_df, "key", "is_copy")
        assert_rows(flagged_df.filter("NOT is_copy").select("doc_id"), [(0,), (7000,)])
        partition_counts = (
            flagged_df.groupBy(spark_partition_id()).agg(count_if("is_copy")).collect()
        )
    assert max(
        num_duplicates for _, num_duplicates in partition_counts
    ) < 1500 and "Window" not in get_executed_plan(flagged_df)


def test_empty_tables_and_invalid_arguments(spark, tmp_path):
    write_table(spark, tmp_path, "documents", [])
    write_table(spark, tmp_path, "labels", [])
    assert filter_interactions(spark, str(tmp_path)).count() == 0
    docs = spark.range(1)
    two_filters = dict.fromkeys("ab", lit(True))
    for kwargs in (
        {"failures": {}},
        {"failures": dict.fromkeys("abcdefghijkl", lit(True))},
        {"failures": two_filters, "orders": ["aa"]},
        {"failures": two_filters, "losses": {"Kept": lit(1)}},
    ):
        with pytest.raises(ValueError):
            audit_filters(docs, **kwargs)


def test_query_matches_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_rows(
        filter_interactions(spark, data_dir),
        run_corpus_sql(FILTER_INTERACTIONS_SQL, data_dir),
    )
