"""URL filtering by allow/block rules and a site blocklist, using column expressions and no join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tallypoint.llm.bloom_cascade import filter_listed_keys
from tallypoint.llm.frames import unique_column_name

# A lookup key is one of these equal-length tags, followed by a host and an optional path.
_ALLOW, _BLOCK, _SITE = "allow", "block", "site:"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no host.
    """
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so they cannot be used to bypass the blocklist."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_sites: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on the ``url`` column.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, and ties go to ``block``. If no rule matches, ``rule`` is null and the URL is blocked
    only if its host equals, or is a subdomain of, a ``host`` in ``blocked_sites``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules without a
    host are ignored, a null path is treated as empty, and any other verdict raises an error.
    Duplicate rules count once, duplicate pages get the same verdict, and long URLs are not
    truncated. Existing columns with the same names are overwritten.
    """
    verdict = when(col("verdict").isin(_ALLOW, _BLOCK), col("verdict")).otherwise(
        raise_error("a rule's verdict must be allow or block")
    )
    entries = rules.select(
        verdict.alias("tag"),
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    if blocked_sites is not None:
        blocked_host = normalize_host(_ascii_lower(col("host")))
        entries = entries.union(blocked_sites.select(lit(_SITE), blocked_host, lit("")))
    entries = entries.filter(col("host") != "")
    max_labels, path_lengths = entries.agg(
        F.max(size(split("host", r"\."))),
        collect_set(when(col("tag") != _SITE, F.length("path"))),
    ).first()

    url = col("url").cast("string")
    keys_col = unique_column_name(pages, "keys")
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    keyed = parsed.withColumn(
        keys_col, _candidate_rule_keys(max_labels or 1, sorted(path_lengths))
    )
    matched = filter_listed_keys(
        keyed, keys_col, entries.select(concat("tag", "host", "path").alias("key"))
    )

    matching_rules = F.filter(keys_col, lambda key: ~key.startswith(_SITE))
    ranked = transform(
        matching_rules, lambda key: struct(F.length(key), key.alias("key"))
    )
    best_rule = array_max(ranked)["key"]
    fallback_verdict = when(size(keys_col) > 0, _BLOCK).otherwise(_ALLOW)
    return matched.withColumns(
        {
            "rule": substr(best_rule, lit(len(_ALLOW) + 1)),
            "verdict": coalesce(substring(best_rule, 1, len(_ALLOW)), fallback_verdict),
        }
    ).drop(keys_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build the URL's candidate rule and site keys for the domain depths and path lengths in use."""

    def get_domain_suffixes(host: Column) -> Column:
        depths = sequence(lit(1), lit(max_labels))
        suffixes = transform(
            depths,
            lambda depth: call_function("substring_index", host, lit("."), -depth),
        )
        return array_distinct(suffixes)

    def build_rule_keys(domain: Column) -> Column:
        def build_verdict_keys(length: Column) -> Column:
            rule = concat(domain, left("path", length))
            return array(concat(lit(_ALLOW), rule), concat(lit(_BLOCK), rule))

        lengths = lit(path_lengths).cast("array<int>")
        prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
        return flatten(transform(prefix_lengths, build_verdict_keys))

    host = col("host")
    site_keys = transform(
        get_domain_suffixes(normalize_host(host)), lambda site: concat(lit(_SITE), site)
    )
    return concat(
        flatten(transform(get_domain_suffixes(host), build_rule_keys)), site_keys
    )
