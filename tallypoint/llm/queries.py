"""Queries that apply the corpus operators to full tables with production parameters."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    expr,
    lit,
    size,
    split,
    struct,
)

from tallypoint.llm.decontamination import flag_contamination
from tallypoint.llm.filter_audit import audit_filters
from tallypoint.llm.filter_signals import compute_filter_signals, with_labels
from tallypoint.llm.frames import in_fold
from tallypoint.llm.hashed_ngrams import HashedNgrams
from tallypoint.llm.importance import resample_by_importance
from tallypoint.llm.language_model import score_documents
from tallypoint.llm.license_templates import LICENSE_TEMPLATES, Template
from tallypoint.llm.licenses import join_license_labels, scan_licenses
from tallypoint.llm.line_dedup import dedup_lines
from tallypoint.llm.near_duplicates import near_duplicate_classes
from tallypoint.llm.packing import tokenize_and_chunk, pack_pieces
from tallypoint.llm.pseudonyms import pseudonymize
from tallypoint.llm.quality import fit_references, evaluate_quality
from tallypoint.llm.subwords import get_tokenizer_path
from tallypoint.llm.tables import read_table
from tallypoint.llm.toxicity import fit_toxicity, score_toxicity
from tallypoint.llm.transcripts import format_chats
from tallypoint.llm.url_filter import apply_url_rules, url_host

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

PSEUDONYM_KEY_SETTING = "spark.tallypoint.pseudonyms.secret"
PSEUDONYM_KEY_VARIABLE = "TALLYPOINT_PSEUDONYM_SECRET"

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Hostname keywords that identify gambling, adult, drug, advertising and spam sites.
UNWANTED_SITE_WORDS = (
    "casino bets betting poker adult porn xxx pills ads adserver spam".split()
)

# Failure predicate for each audited filter, over the columns from ``compute_filter_signals``.
AUDITED_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}

# Phrases that identify a license regardless of the surrounding text.
LICENSE_PHRASES = (
    Template("mit", "phrase", "under the mit license"),
    Template("apache-2", "phrase", "apache license version 2"),
    Template("cc-by-nc", "phrase", "cc by nc"),
)

_ALPHANUMERIC_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", *({"lang"} & set(docs.columns)))
    return evaluate_quality(texts, fit_references(texts)).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token ID checksum and position in a 2048-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=3, min_percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the overlap with each item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select("doc_id", "contaminated", "leaks")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed turns, canonical form and training spans of each raw transcript."""
    return format_chats(read_table(spark, data_dir, "transcripts")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` fold's labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 5)
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    The key is read from the session config ``PSEUDONYM_KEY_SETTING``, falling back to the
    environment variable ``PSEUDONYM_KEY_VARIABLE``. Raises ``ValueError`` if neither is set.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or os.environ.get(
        PSEUDONYM_KEY_VARIABLE
    )
    if not key:
        raise ValueError(
            f"set {PSEUDONYM_KEY_SETTING} or {PSEUDONYM_KEY_VARIABLE} to a secret key"
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a hostname keyword blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    hosts = pages.select(url_host(col("url")).alias("host"))
    blocked_hosts = hosts.filter(
        arrays_overlap(split("host", "[.-]"), lit(UNWANTED_SITE_WORDS))
    )
    return apply_url_rules(pages, rules, blocked_hosts).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, if(list_has_any(regexp_split_to_array(p.host, '[.-]'),
                                           {UNWANTED_SITE_WORDS}), 'block', 'allow')) AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, excluding a 10% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, get_tokenizer_path(SCORING_TOKENIZER), in_fold("doc_id", 10)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, within an edit distance of 2."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS raws FROM documents),
lines AS (
    SELECT *, regexp_replace(raw, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS line,
           row_number() OVER (ORDER BY doc_id, line_no) AS place
    FROM (SELECT doc_id, unnest(raws) AS raw, generate_subscripts(raws, 1) AS line_no FROM split)
),
firsts AS (SELECT line, length(line) AS size, min(place) AS first FROM lines GROUP BY line),
near AS (
    SELECT a.first
    FROM (SELECT *, unnest(range(size - 2, size + 3)) AS other_size FROM firsts) a
    JOIN firsts b ON b.size = a.other_size AND b.first < a.first
    WHERE least(a.size, b.size) >= 20
      AND CASE WHEN levenshtein(a.line[:16], b.line[:16]) <= 4
               THEN levenshtein(a.line, b.line) <= 2 END
),
judged AS (
    SELECT *, line != '' AND place > first AS is_exact, place IN (FROM near) AS is_near
    FROM lines JOIN firsts USING (line)
)
SELECT doc_id,
       coalesce(string_agg(raw, chr(10) ORDER BY place) FILTER (NOT is_exact AND NOT is_near),
                any_value(text)[:0]) AS text,
       count(*) FILTER (is_exact) AS n_exact_lines,
       count(*) FILTER (is_near) AS n_near_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and label losses by language, ordering of ``AUDITED_FILTERS`` and step."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(
        with_labels(compute_filter_signals(docs), labels),
        {name: expr(predicate) for name, predicate in AUDITED_FILTERS.items()},
        part=col("lang"),
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters(letter) AS (SELECT unnest(['A', 'B', 'C', 'D', 'E'])),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, instr(filter_order, letter)::INT AS step, letter,
           string_split(filter_order, '')[:instr(filter_order, letter) - 1] AS earlier
    FROM orders JOIN letters ON length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           list_distinct([
               if(len(words) < 100, 'A', NULL),
               if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
               if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)]) AS failed
    FROM texts
),
applied AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone
    FROM judged, steps
)
SELECT part, filter_order, step, letter AS "filter",
       count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
       count(*) FILTER (fails AND NOT is_gone) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
       count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied
GROUP BY part, filter_order, step, letter
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram similarity to the benchmark and its rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    unigrams = HashedNgrams(max_words=1, buckets=10_000)
    return resample_by_importance(
        docs, target, percent=10, min_words=20, seed=2024, ngrams=unigrams
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``LICENSE_PHRASES`` positions and all licenses matched by templates.

    ``score`` is the fraction of the document's words covered by a match.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    phrase_matches = F.filter("licenses", lambda match: match["form"] == "phrase")
    return scan_licenses(docs, LICENSE_PHRASES + LICENSE_TEMPLATES).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("bigint").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        join_license_labels(phrase_matches).alias("base_labels"),
        join_license_labels(col("licenses")).alias("labels"),
        col("license_share").alias("score"),
    )


LICENSE_PHRASE_PLACES_SQL = f"""
WITH phrases(label, form, phrase) AS (VALUES {", ".join(map(str, map(tuple, LICENSE_PHRASES)))}),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward, '') AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
places AS (FROM windows JOIN phrases ON starts_with(ahead, phrase || ' ')),
sizes AS (SELECT doc_id, len(words) AS n_words FROM texts)
SELECT doc_id, n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM sizes LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
