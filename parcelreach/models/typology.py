"""Cluster tracts into neighbourhood types with k-means.

A single run often converges to a poor local optimum, and each restart would cost dozens of passes over the tracts.
Restarts therefore run in parallel on a coarse histogram, and only the best result is refined on the full dataset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.models.regressions import PROFILE_FEATURES
from parcelreach.operators.skew import spread
from parcelreach.workspace import materialize_with_metrics

NUM_RESTARTS = 64
# Refinement stops when at most this fraction of tracts would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Bins are half a standard deviation wide and clipped at four standard deviations, giving at most 17 ** 4 bins.
_BINS_PER_STDDEV = 2
_MAX_BIN_INDEX = 8


def cluster_neighbourhoods(census: DataFrame, num_clusters: int) -> DataFrame:
    """Return the ``cluster`` and standardised ``distance`` to its centroid for each tract with no missing features.

    Clusters are numbered from 0, ordered by their lowest tract code.
    """
    tracts = _standardize_profiles(census)
    mean = F.expr(
        f"array({', '.join(f'avg({name})' for name in PROFILE_FEATURES)}) AS mean"
    )
    bins = (
        f"least(greatest(round({name} * {_BINS_PER_STDDEV}), -{_MAX_BIN_INDEX}), {_MAX_BIN_INDEX})"
        for name in PROFILE_FEATURES
    )
    centroids = _select_initial_centroids(
        tracts.groupBy(*map(F.expr, bins)).agg(mean, F.expr("count(*) AS size")),
        num_clusters,
    )
    if not centroids:
        return tracts.selectExpr("tract", "0 AS cluster", "0D AS distance")

    prev_centroids = None
    agg_exprs = (
        "count(*) AS size",
        "count_if(before != nearest.cluster) AS moved",
        "min(tract) AS first",
        f"min(array({', '.join(PROFILE_FEATURES)})) AS least_point",
        f"max(array({', '.join(PROFILE_FEATURES)})) AS greatest_point",
    )
    while True:
        assignments = tracts.withColumns(
            {
                "nearest": _nearest_centroid(centroids),
                "before": _nearest_centroid(prev_centroids or centroids)["cluster"],
            }
        )
        clusters = (
            assignments.groupBy("nearest.cluster")
            .agg(mean, *map(F.expr, agg_exprs))
            .collect()
        )
        if prev_centroids and sum(
            row.moved for row in clusters
        ) <= CONVERGENCE_THRESHOLD * sum(row.size for row in clusters):
            final_assignments = tracts.withColumn(
                "cluster", _nearest_centroid(prev_centroids)["cluster"]
            )
            sq_distances_sql = ", ".join(
                _squared_distance_sql(centroid) for centroid in centroids
            )
            return final_assignments.selectExpr(
                "tract",
                "cluster",
                f"sqrt(array({sq_distances_sql})[cluster]) AS distance",
            )
        clusters.sort(key=lambda row: row.first)
        prev_centroids, centroids = [centroids[row.cluster] for row in clusters], [
            row.mean for row in clusters
        ]
        splittable = [row for row in clusters if row.least_point != row.greatest_point]
        if len(clusters) < num_clusters and splittable:
            largest = max(splittable, key=lambda row: row.size)
            centroids.remove(largest.mean)
            prev_centroids, centroids = None, [
                *centroids,
                largest.least_point,
                largest.greatest_point,
            ]


def _standardize_profiles(census: DataFrame) -> DataFrame:
    profiles = census.selectExpr(
        "tract", *(f"{sql} AS {name}" for name, sql in PROFILE_FEATURES.items())
    ).dropna()
    moments = {
        name: f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), NULL)"
        for name in PROFILE_FEATURES
    }
    profiles, metrics = materialize_with_metrics(profiles, **moments)
    # Round so that points differing only by floating-point error compare equal.
    scaled = {
        name: (
            f"round(({name} - {m[0]!r}D) / {m[1]!r}D, 12)"
            if (m := metrics[name])
            else "0D"
        )
        for name in PROFILE_FEATURES
    }
    return profiles.selectExpr(
        "tract", *(f"{sql} AS {name}" for name, sql in scaled.items())
    )


def _squared_distance_sql(centroid: list[float]) -> str:
    return " + ".join(
        f"pow({name} - {value!r}D, 2)"
        for name, value in zip(PROFILE_FEATURES, centroid)
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    # Break ties by centroid coordinates so that renumbering clusters never reassigns a tract.
    rank = sorted(centroids).index
    candidates = (
        f"struct({_squared_distance_sql(c)} AS gap, {rank(c)} AS rank, {i} AS cluster)"
        for i, c in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _select_initial_centroids(
    histogram: DataFrame, num_clusters: int
) -> list[list[float]] | None:
    """Run each restart on a copy of the histogram and return the lowest-cost centroids, or None if it is empty."""
    replicated = histogram.selectExpr(
        "mean", "size", f"explode(sequence(1, {NUM_RESTARTS})) AS seed"
    )
    restarts = spread(replicated, "seed").groupBy("seed")
    runs = restarts.applyInArrow(
        lambda bins: _run_k_means(bins, num_clusters),
        "cost double, centres array<array<double>>",
    )
    return runs.selectExpr("min(struct(cost, centres)).centres").first()[0]


def _run_k_means(bins: pa.Table, num_clusters: int) -> pa.Table:
    """Run weighted k-means++ once. Bins are sorted first so that task retries are deterministic."""
    points, weights = map(
        np.array, zip(*sorted(zip(bins["mean"].to_pylist(), bins["size"].to_pylist())))
    )
    rng = np.random.default_rng(bins["seed"][0].as_py())

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_sq_distances(centroids).min(axis=1)
    prev_cost = np.inf
    while (
        cost := weights @ (sq_distances := compute_sq_distances(centroids)).min(axis=1)
    ) < prev_cost * (1 - 1e-4):
        prev_cost = cost
        member_weights = weights * (
            sq_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return pa.table({"cost": [cost], "centres": [centroids.tolist()]})
