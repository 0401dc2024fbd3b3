"""Word count and vocabulary queries over ``corpus_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession

from tallypoint.operators import keywords, sketches, vocabulary, words
from tallypoint.plans.inputs import (
    CORPUS_WORDS_SQL,
    SEED,
    WORD_LENGTH_SQL,
    read_corpus,
    read_documents,
    utc_day_sql,
    words_sql,
)
from tallypoint.sources.tables import read_table
from tallypoint.storage.scratch import eager_checkpoint

_DISTINCT_DOCUMENTS_SQL = f"""(
    SELECT doc_id, {words_sql("body")} AS words
    FROM (SELECT DISTINCT doc_id, body FROM corpus_lines))"""


def _read_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.deduplicate_documents(read_table(spark, data_dir, "corpus_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each distinct document into one row per word, with its position."""
    return words.tokenize(_read_deduplicated_documents(spark, data_dir))


TOKENIZE_SQL = f"""
SELECT doc_id, unnest(range(len(words)))::INTEGER AS pos, unnest(words) AS word
FROM {_DISTINCT_DOCUMENTS_SQL}
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each distinct document."""
    return words.term_frequencies(_read_deduplicated_documents(spark, data_dir))


TERM_FREQUENCIES_SQL = (
    f"SELECT doc_id, word, count(*) AS n FROM ({TOKENIZE_SQL}) GROUP BY ALL"
)


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, vocabulary and term frequency statistics for each distinct document."""
    return words.document_statistics(_read_deduplicated_documents(spark, data_dir))


DOCUMENT_STATISTICS_SQL = f"""
SELECT doc_id, coalesce(sum(n), 0)::BIGINT AS total_words, count(word) AS distinct_words,
       max(n) AS max_count, sum(n * n)::BIGINT AS sum_of_squares,
       avg({WORD_LENGTH_SQL}) AS avg_length
FROM (SELECT DISTINCT doc_id FROM corpus_lines) LEFT JOIN ({TERM_FREQUENCIES_SQL}) USING (doc_id)
GROUP BY doc_id
"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words of each distinct document by TF-IDF score."""
    return keywords.document_keywords(
        eager_checkpoint(_read_deduplicated_documents(spark, data_dir))
    )


DOCUMENT_KEYWORDS_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_docs FROM ({TERM_FREQUENCIES_SQL})),
scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT doc_id) + 1 FROM counted) / (n_docs + 1)) AS score
    FROM counted)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INTEGER AS rank,
       word, n, n_docs, score
FROM scored QUALIFY rank <= 5
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.word_count(read_corpus(spark, data_dir))


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {CORPUS_WORDS_SQL} GROUP BY word"


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words using a salted aggregation with 16 random buckets."""
    return words.word_count_salted(read_corpus(spark, data_dir), k=16, seed=SEED)


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the multi-line documents, pre-aggregating within 16 document groups."""
    return words.word_count_partitioned(
        read_documents(spark, data_dir), k=16, seed=SEED
    )


def avg_distinct_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary size and mean length of distinct words per dataset."""
    counts = words.word_count(read_corpus(spark, data_dir), by=["dataset_id"])
    return vocabulary.avg_distinct_word_length(counts, by=["dataset_id"])


AVG_DISTINCT_WORD_LENGTH_SQL = f"""
SELECT dataset_id, count(*) AS distinct_words, avg({WORD_LENGTH_SQL}) AS avg_length
FROM (SELECT DISTINCT dataset_id, word FROM {CORPUS_WORDS_SQL}) GROUP BY dataset_id
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each dataset."""
    counts = words.word_count(read_corpus(spark, data_dir), by=["dataset_id"])
    return vocabulary.top_words(counts, by=["dataset_id"], limit=20)


TOP_WORDS_SQL = f"""
SELECT dataset_id, (row_number() OVER (dataset ORDER BY n DESC, word))::INTEGER AS rank, word, n,
       n / sum(n) OVER dataset AS probability, n / max(n) OVER dataset AS normalized
FROM (SELECT dataset_id, word, count(*) AS n FROM {CORPUS_WORDS_SQL} GROUP BY ALL)
WINDOW dataset AS (PARTITION BY dataset_id)
QUALIFY rank <= 20
"""


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word length distribution per language, by distinct words and by occurrences."""
    counts = words.word_count(read_documents(spark, data_dir), by=["lang"])
    return vocabulary.word_length_distribution(counts, by=["lang"])


WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT lang, {WORD_LENGTH_SQL}::INTEGER AS word_length,
       count(DISTINCT word) AS distinct_words, count(*) AS occurrences,
       distinct_words / sum(distinct_words) OVER (PARTITION BY lang) AS vocabulary_share,
       occurrences / sum(occurrences) OVER (PARTITION BY lang) AS text_share
FROM (SELECT lang, unnest({words_sql("text")}) AS word FROM documents)
GROUP BY lang, word_length
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size and mean word length for each UTC day."""
    return vocabulary.vocabulary_growth(read_corpus(spark, data_dir), "created_at")


VOCABULARY_GROWTH_SQL = f"""
WITH dated AS (
    SELECT {utc_day_sql("created_at")} AS day, word FROM {CORPUS_WORDS_SQL}
    WHERE created_at IS NOT NULL),
days AS (SELECT day, count(*) AS total_words FROM dated GROUP BY day),
firsts AS (SELECT {WORD_LENGTH_SQL} AS units, min(day) AS first_day FROM dated GROUP BY word)
SELECT day, total_words, count(*) FILTER (first_day = day) AS new_words,
       count(*) AS vocabulary_size, avg(units) AS avg_length
FROM days JOIN firsts ON first_day <= day GROUP BY day, total_words
"""


def approx_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size and mean word length, per dataset and overall."""
    return sketches.approx_vocabulary(read_corpus(spark, data_dir), by="dataset_id")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using a bounded heavy-hitters sketch."""
    return sketches.approx_frequent_words(
        read_corpus(spark, data_dir), share=0.001, error=0.0001
    )
