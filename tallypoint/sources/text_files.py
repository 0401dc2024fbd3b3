"""Readers and parsers for text files of numbers, documents and points.

A path can be a file, a glob or a folder, which is read recursively. Subfolders named
``dataset_id=<n>`` set the ``dataset_id`` of their lines. Lines end in LF, CRLF or CR, and the final
line terminator is optional.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    col,
    desc,
    explode_outer,
    expr,
    format_string,
    monotonically_increasing_id,
    when,
)

from tallypoint.arguments import require_integer
from tallypoint.functions.evaluation import with_pushdown_barrier
from tallypoint.functions.numbers import is_finite, split_number_tokens, parse_number
from tallypoint.functions.vectors import DIMENSION_KEY, all_finite, parse_vector
from tallypoint.storage.paths import HadoopPath

_DATASET_PREFIX = "dataset_id="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with ``dataset_id`` (null outside dataset folders) and ``raw_line``."""
    try:
        lines = spark.read.text(str(HadoopPath(spark, path)), recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no such file or folder: {path}") from error
        raise
    # Parse the ID from the path: partition discovery silently skips files outside partition folders.
    path_suffix = f"substring_index(_metadata.file_path, '/{_DATASET_PREFIX}', -1)"
    dataset_id = f"try_cast(substring_index({path_suffix}, '/', 1) AS bigint)"
    return lines.selectExpr(f"{dataset_id} AS dataset_id", "value AS raw_line")


def list_dataset_ids(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of all dataset subfolders in ``path``, including empty ones."""
    names = (
        name
        for name in HadoopPath(spark, path).names()
        if name.startswith(_DATASET_PREFIX)
    )
    return [int(name.removeprefix(_DATASET_PREFIX)) for name in names]


def read_numbers(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read one row per token, with ``dataset_id`` and the ``parse_numbers`` columns.

    With ``strict``, a malformed token fails the query.
    """
    numbers = parse_numbers(read_lines(spark, path))
    return (
        require_status(numbers, expr("status != 'malformed'"), "token")
        if strict
        else numbers
    )


def read_documents(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read each line, even if blank, as a generated ``doc_id``, ``dataset_id`` and ``body``."""
    lines = _with_row_ids(read_lines(spark, path), "doc_id", partitions)
    return lines.withColumnRenamed("raw_line", "body")


def read_vectors(
    spark: SparkSession,
    path: str,
    dimension: int,
    strict: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read each line as a generated ``point_id``, ``dataset_id`` and the ``parse_vectors`` columns.

    With ``strict``, a line whose status is not ``ok`` fails the query.
    """
    points = parse_vectors(
        _with_row_ids(read_lines(spark, path), "point_id", partitions), dimension
    )
    return (
        require_status(points, expr("status = 'ok'"), "raw_line") if strict else points
    )


def parse_numbers(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Explode ``raw_line`` into one row per token, with ``token``, ``value`` and ``status``.

    The status is ``ok``, ``non_finite`` or ``malformed`` (with a null value). With ``keep_blank``,
    a line without tokens is kept as one row in which all three columns are null.
    """
    explode = explode_outer if keep_blank else F.explode
    status = (
        when(is_finite("value"), "ok")
        .when(expr("value IS NOT NULL"), "non_finite")
        .when(expr("token IS NOT NULL"), "malformed")
    )
    tokens = lines.withColumn("token", explode(split_number_tokens("raw_line"))).drop(
        "raw_line"
    )
    values = tokens.withColumn(
        "value", with_pushdown_barrier(parse_number(col("token")))
    )
    return values.withColumn("status", status)


def parse_vectors(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse ``raw_line``, adding ``status`` and ``vector`` (null unless the status is ``ok``).

    The status is the first match among ``blank``, ``malformed``, ``non_finite``,
    ``wrong_dimension`` and ``ok``.
    """
    require_integer("dimension", dimension, 1)
    status = (
        when(expr("rtrim(raw_line) = ''"), "blank")
        .when(expr("vector IS NULL"), "malformed")
        .when(~all_finite("vector"), "non_finite")
        .when(expr(f"size(vector) != {dimension}"), "wrong_dimension")
        .otherwise("ok")
    )
    return (
        lines.withColumn("vector", with_pushdown_barrier(parse_vector(col("raw_line"))))
        .withColumn("status", status)
        .withColumn("vector", expr("if(status = 'ok', vector, NULL)"))
        .withMetadata("vector", {DIMENSION_KEY: dimension})
    )


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common vector dimension among well-formed lines, or 1 if there are none."""
    sizes = lines.select(
        with_pushdown_barrier(array_size(parse_vector(col("raw_line"))))
    )
    counts = sizes.toDF("dimension").dropna().groupBy("dimension").count()
    most_common = counts.orderBy(desc("count"), "dimension").first()
    return most_common["dimension"] if most_common else 1


def require_status(df: DataFrame, is_valid: Column, text_column: str) -> DataFrame:
    """Fail the query unless ``is_valid`` holds, reporting the row's status and ``text_column``."""
    message = format_string("%s input: '%s'", "status", text_column)
    return df.filter(assert_true(is_valid, message).isNull())


def _with_row_ids(
    lines: DataFrame, id_column: str, partitions: int | None
) -> DataFrame:
    # Assign IDs during the scan, before any shuffle, so they are stable across task retries.
    lines = lines.select(monotonically_increasing_id().alias(id_column), "*")
    if partitions is None:
        return lines
    require_integer("partitions", partitions, 1)
    return lines.repartition(partitions)
