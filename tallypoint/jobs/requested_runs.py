"""Run coreset clustering for a batch of requested parameter settings."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from tallypoint.kernels.block import PointBlock
from tallypoint.operators.coreset import fit_through_coresets
from tallypoint.operators.fitting import FitSpec
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.kmeans import task_capacity
from tallypoint.operators.points import fingerprint_points
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.scratch import cached
from tallypoint.storage.tables import AppendOnlyTable

_SETTING = ["k", "parts", "iterations"]
_RESULT_SCHEMA = (
    "k int, parts int, iterations int, total_points bigint, centers array<array<double>>, "
    "objective double"
)
_ARGUMENTS_PATTERN = r"\A *+([+-]?[0-9]++) ++([+-]?[0-9]++) ++([+-]?[0-9]++) *+\z"

# Maximum number of pending settings collected to the driver at a time.
_SETTINGS_PER_FETCH = 64

# Large runs execute sequentially, since each holds its own shuffled or cached copy of the points.
_SMALL_RUNS_AT_ONCE = 4


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``arg_line`` into ``k``, ``parts`` and ``iterations``, all null if it is invalid.

    A valid line has three space-separated 32-bit integers, the first two positive and the third
    non-negative.
    """
    argument_columns = {
        name: regexp_extract("arg_line", _ARGUMENTS_PATTERN, group).try_cast("int")
        for group, name in enumerate(_SETTING, start=1)
    }
    is_valid = "k >= 1 AND parts >= 1 AND iterations >= 0"
    return requests.withColumns(argument_columns).selectExpr(
        "run_id", *(f"if({is_valid}, {name}, NULL) AS {name}" for name in _SETTING)
    )


def run_requests(
    requests: DataFrame, points: DataFrame, store: str, seed: int = 0
) -> DataFrame:
    """Run every valid request that has no result in ``store`` yet, and report on all requests.

    Returns one row per ``run_id`` with ``status`` (``done`` or ``refused``), the three arguments,
    ``total_points``, ``centers`` and ``objective``. Duplicate requests share one run, and runs with
    the same ``parts`` share their scans and are committed together. The points are read once for
    all runs. A ``store`` built from different points is rejected.
    """
    parsed_df = parse_requests(requests)
    point_columns = [name for name in points.columns if name in PointBlock._fields]
    with cached(points.select(point_columns)) as cached_points:
        run_store = _RunStore(cached_points, store, seed)
        run_store.run_missing(parsed_df.select(_SETTING).dropna().distinct())
    return parsed_df.join(run_store.read(), _SETTING, "left").selectExpr(
        "run_id", "if(k IS NULL, 'refused', 'done') AS status", "* EXCEPT (run_id)"
    )


class _RunStore:
    """Results of completed runs on one set of points, keyed by parameter setting."""

    def __init__(self, points: DataFrame, store: str, seed: int):
        self._points, self._seed = points, seed
        self._total, fingerprint = fingerprint_points(points)
        self._log = CommitLog(points.sparkSession, store)
        self._log.require_settings(
            seed=seed, points=self._total, fingerprint=fingerprint
        )
        self._results = AppendOnlyTable(self._log, "results", _RESULT_SCHEMA)
        self._writing = Lock()

    def read(self) -> DataFrame:
        return self._results.read()

    def run_missing(self, settings: DataFrame) -> None:
        while pending := settings.join(self.read(), _SETTING, "anti").take(
            _SETTINGS_PER_FETCH
        ):
            specs_by_parts = defaultdict(list)
            for k, parts, iterations in pending:
                specs_by_parts[parts].append(FitSpec(k, iterations, self._seed))
            self._run_all(specs_by_parts)
            if len(pending) < _SETTINGS_PER_FETCH:
                break

    def _run_all(self, specs_by_parts: dict[int, list[FitSpec]]) -> None:
        """Run all specs, raising any failure only after the other runs have been committed."""
        spark = self._points.sparkSession
        cores = spark.sparkContext.defaultParallelism
        saturates_cluster = self._total > cores * task_capacity(self._points)
        in_session = inheritable_thread_target(spark)
        with ThreadPoolExecutor(
            1 if saturates_cluster else _SMALL_RUNS_AT_ONCE
        ) as pool:
            futures = [
                pool.submit(in_session(self._run), *item)
                for item in specs_by_parts.items()
            ]
        for future in futures:
            future.result()

    def _run(self, parts: int, specs: list[FitSpec]) -> None:
        fits = fit_through_coresets(self._points, specs, parts, self._total)
        results = [(fit.centers.tolist(), fit.tally.objective) for fit in fits]
        rows = [
            (spec.k, parts, spec.iterations, self._total, *result)
            for spec, result in zip(specs, results or [([], None)] * len(specs))
        ]
        results_df = rows_to_df(
            self._points.sparkSession, rows, _RESULT_SCHEMA
        ).coalesce(1)
        with self._writing:
            self._log.commit(self._results.add(results_df))
