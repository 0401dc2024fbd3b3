"""Cluster documents using the most frequent terms as features."""

from pyspark.sql import DataFrame

from tallypoint.operators.centers import Centers
from tallypoint.operators.features import document_vectors
from tallypoint.operators.fitting import FitSpec, fits_to_df, refine_best_seedings
from tallypoint.operators.points import get_dimension
from tallypoint.operators.scans import SparkScan
from tallypoint.storage.scratch import cached


def cluster_documents(
    documents: DataFrame,
    output: str,
    k: int,
    terms: int,
    iterations: int = 10,
    seed: int = 0,
    seedings: int = 5,
) -> DataFrame:
    """Cluster the ``document_vectors`` of deduplicated documents and write the assignments.

    Writes ``doc_id``, ``cluster_no`` and ``distance`` to the new directory ``output``. Returns one
    row per center: ``cluster_no``, ``center``, the document count ``n``, and the overall
    ``total_docs`` and ``objective``.
    """
    spec = FitSpec(k, iterations, seed)
    # Cache the texts: they are read twice, and upstream deduplication usually requires a shuffle.
    with (
        cached(documents.select("doc_id", "body")) as texts,
        SparkScan.cached(vectors := document_vectors(texts, terms)) as scan,
    ):
        fits = refine_best_seedings(scan, [spec], seedings)
        centers = Centers.numbered(
            fits[0].centers if fits else [], get_dimension(vectors)
        )
        scan.labels(centers).withColumnRenamed("point_id", "doc_id").write.parquet(
            output
        )
    return fits_to_df(documents.sparkSession, fits).selectExpr(
        "cluster_no", "center", "n", "total_points AS total_docs", "objective"
    )
