"""Feature extraction for clustering numeric values and documents."""

from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallypoint.arguments import require_integer
from tallypoint.functions.evaluation import with_pushdown_barrier
from tallypoint.functions.numbers import is_finite
from tallypoint.functions.words import words
from tallypoint.operators.kmeans import weighted_kmeans
from tallypoint.operators.numbers import value_counts
from tallypoint.operators.points import declare_dimension
from tallypoint.operators.words import word_count


def cluster_values(
    df: DataFrame, column: str, k: int, iterations: int, seed: int = 0
) -> DataFrame:
    """Quantize a column to ``k`` levels by clustering its distinct finite values, weighted by count.

    Returns one row per level with ``cluster_no``, ``start_value``, ``center``, its value count
    ``n``, and the overall ``total`` and ``mean_error``.
    """
    points = value_counts(df.filter(is_finite(column)), column).selectExpr(
        "xxhash64(value) AS point_id", "array(value) AS vector", "n AS weight"
    )
    return weighted_kmeans(
        declare_dimension(points, 1), k, iterations, seed
    ).selectExpr(
        "cluster_no",
        "start_point[0] AS start_value",
        "center[0] AS center",
        "weight AS n",
        "total_weight AS total",
        "weighted_distance / total_weight AS mean_error",
    )


def document_vectors(documents: DataFrame, vocab_size: int) -> DataFrame:
    """Build an L2-normalized term frequency vector per document from the top ``vocab_size`` words.

    Words are ordered by descending count, then by code point. Vectors are shorter if there are fewer
    distinct words. ``point_id`` is the ``doc_id``. Documents with no vocabulary words are dropped.
    """
    require_integer("terms", vocab_size, 1)
    top_words = word_count(documents).orderBy(desc("n"), "word").limit(vocab_size)
    vocabulary = [row["word"] for row in top_words.collect()] or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "counts")
    normalizer = Normalizer(inputCol="counts", outputCol="scaled")
    tokenized = documents.filter("body IS NOT NULL").select(
        "doc_id", words("body").alias("words")
    )
    vectors = normalizer.transform(vectorizer.transform(tokenized)).select(
        expr("doc_id AS point_id"),
        with_pushdown_barrier(vector_to_array("scaled")).alias("vector"),
    )
    return declare_dimension(vectors.filter("array_max(vector) > 0"), len(vocabulary))
