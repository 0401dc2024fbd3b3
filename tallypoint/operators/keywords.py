"""TF-IDF keyword extraction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, ln, row_number, size

from tallypoint.arguments import require_integer
from tallypoint.functions.words import words
from tallypoint.operators.frames import GroupTotals
from tallypoint.operators.words import term_frequencies


def document_keywords(documents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return ``doc_id, rank, word, n, n_docs, score`` for each document's ``top_n`` keywords.

    The TF-IDF score is ``n * ln((N + 1) / (n_docs + 1))``, where ``n`` is the term frequency,
    ``n_docs`` the document frequency and ``N`` the number of documents with at least one word.
    Ties are broken by code point order. Document ids must be unique. The document frequencies of
    common words are broadcast to avoid a skewed join.
    """
    require_integer("count", top_n, 1)
    frequencies = term_frequencies(documents)
    num_nonempty_docs = documents.filter(size(words("body")) > 0).count()
    term_stats = GroupTotals(frequencies, ["word"], n_docs="count(*)").joined_to(
        frequencies
    )
    score = col("n") * ln((num_nonempty_docs + 1.0) / (col("n_docs") + 1))
    rank_window = Window.partitionBy("doc_id").orderBy(desc("score"), "word")
    return (
        term_stats.withColumn("score", score)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("doc_id", "rank", "word", "n", "n_docs", "score")
    )
