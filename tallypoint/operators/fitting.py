"""Seeding and Lloyd iterations, with each pass over the data shared by any number of models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallypoint.arguments import require_integer
from tallypoint.kernels.block import to_batch
from tallypoint.kernels.race import SeedingState, derive_seed
from tallypoint.kernels.tally import ClusterStats
from tallypoint.operators.frames import rows_to_df
from tallypoint.operators.scans import ModelKey, Scan, SparkScan

# One row per fitted center. start_point is its initial value; n, weight and centroid describe the
# points now assigned to it. The last four columns apply to the whole fit: objective is the mean
# distance to the nearest center, and weighted_distance is the sum of weight times that distance.
FIT_SCHEMA = (
    "run_no int, cluster_no int, start_point_id bigint, start_point array<double>, "
    "center array<double>, centroid array<double>, n bigint, weight bigint, "
    "total_points bigint, total_weight bigint, objective double, weighted_distance double"
)


@dataclass(frozen=True)
class FitSpec:
    """Fit parameters: seed ``k`` centers by weight and distance, then run Lloyd ``iterations``.

    With ``carry_previous``, every iteration after the first adds the current center to the sum
    of its points. This biases small clusters and exists only to reproduce results computed that way.
    """

    k: int
    iterations: int
    seed: int = 0
    carry_previous: bool = False

    def __post_init__(self) -> None:
        require_integer("k", self.k, 1)
        require_integer("iterations", self.iterations, 0)

    def most_distances(self, num_rows: int) -> int:
        """Return an upper bound on the distance evaluations for seeding, refining and scoring."""
        return num_rows * min(self.k, num_rows) * (self.iterations + 3)

    def reseeded(self, *salt: object) -> FitSpec:
        """Return a copy with an independent seed derived from the current seed and ``salt``."""
        return replace(self, seed=derive_seed(self.seed, *salt))

    def restarted(self, restarts: int) -> list[FitSpec]:
        require_integer("restarts", restarts, 1)
        return [self.reseeded("restart", restart_no) for restart_no in range(restarts)]


class Fit(NamedTuple):
    """A fitted model: its initial points, final centers, and cluster statistics for those centers."""

    model: ModelKey
    start_point_ids: np.ndarray
    start_points: np.ndarray
    centers: np.ndarray
    tally: ClusterStats

    @property
    def weighted_distance(self) -> float:
        return float(self.tally.weighted_distance_sum.sum())

    def to_batch(self) -> pa.RecordBatch:
        """Return a record batch with one ``FIT_SCHEMA`` row per center."""
        return to_batch(
            run_no=np.int32(self.model.run),
            cluster_no=np.arange(len(self.centers), dtype=np.int32),
            start_point_id=self.start_point_ids,
            start_point=self.start_points,
            center=self.centers,
            centroid=self.tally.centroids(self.centers),
            n=self.tally.n,
            weight=self.tally.weight,
            total_points=self.tally.n.sum(),
            total_weight=self.tally.weight.sum(),
            objective=self.tally.objective,
            weighted_distance=self.weighted_distance,
        )


def specs_by_model(specs: Sequence[FitSpec], group: int = 0) -> dict[ModelKey, FitSpec]:
    """Key each spec by its own ``ModelKey``, all for the same group of points."""
    return {ModelKey(group, run): spec for run, spec in enumerate(specs)}


def run_seeding_races(scan: Scan, states: Mapping[ModelKey, SeedingState]) -> None:
    """Run seeding to completion, typically in one pass for the first center and one for the rest."""
    while active := {
        model: state for model, state in states.items() if not state.finished
    }:
        candidates = scan.leaders(active)
        for model, state in active.items():
            state.advance(candidates.get(model))


def refine_models(
    scan: Scan,
    centers: Mapping[ModelKey, np.ndarray],
    specs: Mapping[ModelKey, FitSpec],
) -> dict[ModelKey, np.ndarray]:
    """Run each model's Lloyd iterations, one pass per iteration, stopping early on convergence."""
    centers = dict(centers)
    active, iteration = list(centers), 0
    while active := [model for model in active if specs[model].iterations > iteration]:
        for model, stats in scan.tallies(
            {model: centers[model] for model in active}
        ).items():
            carry_previous = specs[model].carry_previous
            updated = stats.centroids(centers[model], carry_previous and iteration > 0)
            update_rule_changes = carry_previous and iteration == 0
            if np.array_equal(updated, centers[model]) and not update_rule_changes:
                active.remove(model)
            centers[model] = updated
        iteration += 1
    return centers


def fit_models(scan: Scan, specs: Mapping[ModelKey, FitSpec]) -> list[Fit]:
    """Seed, refine and score every model that has points, in the order of ``specs``."""
    states = {model: SeedingState(spec.k, spec.seed) for model, spec in specs.items()}
    run_seeding_races(scan, states)
    initial_centers = {
        model: np.array(state.vectors)
        for model, state in states.items()
        if state.vectors
    }
    centers = refine_models(scan, initial_centers, specs)
    return [
        Fit(
            model,
            np.array(states[model].point_ids),
            initial_centers[model],
            centers[model],
            stats,
        )
        for model, stats in scan.tallies(centers).items()
    ]


def fit_points(points: DataFrame, specs: Sequence[FitSpec]) -> list[Fit]:
    """Fit every spec on all points, caching them in their existing partitions without a shuffle."""
    with SparkScan.cached(points) as scan:
        return fit_models(scan, specs_by_model(specs))


def fit_best_of_restarts(
    scan: Scan, specs: Sequence[FitSpec], restarts: int, group: int = 0
) -> list[Fit]:
    """Return each spec's restart with the lowest weighted distance, or no fits for empty input."""
    restart_specs = [
        restart_spec for spec in specs for restart_spec in spec.restarted(restarts)
    ]
    fits = fit_models(scan, specs_by_model(restart_specs, group))
    return [
        min(fits[start : start + restarts], key=lambda fit: fit.weighted_distance)
        for start in range(0, len(fits), restarts)
    ]


def refine_best_seedings(
    scan: Scan, specs: Sequence[FitSpec], num_seedings: int, group: int = 0
) -> list[Fit]:
    """For each spec, refine the best of ``num_seedings`` initializations on all of a group's points.

    The specs share their passes over the data, about ``iterations + 3`` in total.
    """
    initial_fits = fit_best_of_restarts(
        scan, [replace(spec, iterations=0) for spec in specs], num_seedings, group
    )
    model_specs = {fit.model: spec for fit, spec in zip(initial_fits, specs)}
    centers = refine_models(
        scan, {fit.model: fit.centers for fit in initial_fits}, model_specs
    )
    model_stats = scan.tallies(centers)
    return [
        fit._replace(centers=centers[fit.model], tally=model_stats[fit.model])
        for fit in initial_fits
    ]


def rescore_fits(scan: Scan, fits: Sequence[Fit]) -> list[Fit]:
    """Recompute each fit's cluster statistics on the points of ``scan`` in a single pass."""
    centers = {ModelKey(run=run): fit.centers for run, fit in enumerate(fits)}
    model_stats = scan.tallies(centers).values()
    return [fit._replace(tally=stats) for fit, stats in zip(fits, model_stats)]


def fits_to_df(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """Convert ``fits`` to a DataFrame with ``FIT_SCHEMA`` plus each model's ``group_no``."""
    schema = f"{FIT_SCHEMA}, group_no bigint"
    if not fits:
        return rows_to_df(spark, [], schema)
    batches = [
        fit.to_batch().append_column(
            "group_no", pa.repeat(fit.model.group, len(fit.centers))
        )
        for fit in fits
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches), schema)
