import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallypoint import limits
from tallypoint.llm.bloom_cascade import build_cascade, cascade_contains
from tallypoint.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from tallypoint.llm.url_filter import apply_url_rules
from tallypoint.operators.frames import rows_to_df
from tests.llm.corpus import (
    get_executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_rows, setting, get_test_data_dir

LONG_HOST = "a." * 5000 + "org"

# Synthetic URLs with their expected host, path, rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://Ä.example.com/de/\nx", "Ä.example.com", "/de/\nx", "com/de/", "block"),
    ("http://a.example/b://c.org/", "a.example", "/b://c.org/", None, "allow"),
    ("http://m.bad.example.com/en/", "m.bad.example.com", "/en/", None, "block"),
    ("http://me@bad.example.com.:80", "me@bad.example.com.:80", "", None, "block"),
    ("http://bad.example.com/fr/", "bad.example.com", "/fr/", "com/fr/", "allow"),
    ("http://tie.example/", "tie.example", "/", "tie.example", "block"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rules):
    return rows_to_df(spark, rules, "host string, path string, verdict string")


def brute_force_verdict(url, rules, blocklist):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.lower()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    length, verdict, _ = max(
        matching_rules, default=(None, "block" if is_blocklisted else "allow", None)
    )
    return url, host, path, length, verdict


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("string(id % 40000) AS key")
    members_df = spark.range(0, 50_000, 10).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df)
    misclassified_df = universe_df.filter(
        cascade_contains(cascade, col("key")) != expr("int(key) % 10 = 0")
    )
    assert len(cascade) > 2 and misclassified_df.count() == 0
    assert 64 * sum(len(bloom.words) for bloom in cascade) < 16 * 5000


@pytest.mark.parametrize("limit", ["4000000", "16"])
def test_applies_longest_matching_rule_with_blocklist_fallback(spark, limit):
    pages_df = with_conflicting_columns(
        rows_to_df(spark, [row[:1] for row in URL_CASES], "url string")
    )
    extra_rules = [
        ("Tie.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/", "block"),
    ]
    blocklist_df = rows_to_df(
        spark, [("bad.example.com",), (None,), ("",)], "host string"
    )
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        verdicts_df = apply_url_rules(
            pages_df,
            make_rules_df(spark, [*URL_RULES, *URL_RULES, *extra_rules]),
            blocklist_df,
        )
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), URL_CASES)
    assert verdicts_df.columns == [*pages_df.columns, "host", "path", "rule", "verdict"]
    assert not uses_python_udf(verdicts_df) and "Join" not in get_executed_plan(
        verdicts_df
    )


def test_random_rules_and_urls_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "c", "org"], k=rng.randint(min_labels, 4))
        )

    def generate_path():
        return "/".join(["", *rng.choices(["x", "y", "xy", ""], k=rng.randint(0, 3))])

    rules = [
        (generate_host(1), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    blocklist = [generate_host(2) for _ in range(30)]
    schemes = ["http://", "s://", "https://", "x:/"]
    urls = [
        rng.choice(schemes)
        + rng.choice([str, str.upper])(generate_host(1))
        + generate_path()
        + suffix
        for suffix in ["", "?x", "#/y"] * 700
    ]
    pages_df, blocklist_df = (
        rows_to_df(spark, zip(values), "url string") for values in (urls, blocklist)
    )
    verdicts_df = apply_url_rules(
        pages_df, make_rules_df(spark, rules), blocklist_df.toDF("host")
    )
    expected = [brute_force_verdict(url, rules, blocklist) for url in urls]
    assert len({(length is None, verdict) for *_, length, verdict in expected}) == 4
    assert_rows(
        verdicts_df.select("url", "host", "path", F.length("rule"), "verdict"), expected
    )


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    pages_df = rows_to_df(spark, [("http://example.org/es/",)], "url string")
    assert (
        apply_url_rules(pages_df, make_rules_df(spark, [])).first().verdict == "allow"
    )
    assert (
        apply_url_rules(pages_df.limit(0), make_rules_df(spark, URL_RULES)).count() == 0
    )
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(pages_df, make_rules_df(spark, [("org", "/", "maybe")]))


def test_url_verdicts_match_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_rows(
            url_verdicts(spark, data_dir), connection.sql(URL_VERDICTS_SQL).fetchall()
        )
