"""Tests for the statistical models against reference solutions and holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelreach.models.regressions import (
    compute_holdout_error,
    fit_people_per_dwelling,
    predict_income,
)
from parcelreach.models.typology import cluster_neighbourhoods
from parcelreach.plans.study import Study
from parcelreach.sources.tables import read_table
from tests.support.frames import assert_rows_equal, create_df

RATIOS = (
    (["demog_pop_18_to_64_latinx"], "demog_pop_18_to_64_all"),
    (["demog_pop_18_to_64_black"], "demog_pop_18_to_64_all"),
    (["povertylevel_50percent", "povertylevel_125percent"], "poverty_pop_all"),
    (["attainm_bach_to_higher_all"], "attainm_pop_25_to_over_all"),
)


def compute_profile(values):
    if all(
        values.get(denominator) and None not in map(values.get, numerators)
        for numerators, denominator in RATIOS
    ):
        return [
            sum(map(values.get, numerators)) / values[denominator]
            for numerators, denominator in RATIOS
        ]
    return None


def lloyd_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_dists.argmin(axis=1) == k].mean(axis=0)
                for k in np.unique(sq_dists.argmin(axis=1))
            ]
        )
    return sq_dists.min(axis=1).sum()


def test_income_model_beats_median_baseline_on_holdout_tracts(spark, sample_root):
    census_df = Study(spark, str(sample_root / "sf0.1")).census
    metrics = compute_holdout_error(predict_income(census_df)).first()
    assert (
        metrics.test_rows > 100 and metrics.model_error <= 0.6 * metrics.baseline_error
    )
    assert (
        predict_income(census_df.filter("endswith(tract, '5')"))
        .filter("predicted_income IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("values", "types"), [([], 0), ([1, 1, 2, 2, 3], 3), ([1, 2, 3, 4, 5, 6, 90000], 5)]
)
def test_clustering_handles_few_or_nearly_identical_tracts(spark, values, types):
    varying_col, *constant_cols = dict.fromkeys(
        name
        for numerators, denominator in RATIOS
        for name in (*numerators, denominator)
    )
    tracts_df = create_df(
        spark,
        f"tract string, {varying_col} double",
        [(str(i), value) for i, value in enumerate(values)],
    )
    clusters_df = cluster_neighbourhoods(
        tracts_df.withColumns(dict.fromkeys(constant_cols, F.lit(1e5))), 5
    )
    assert {row.cluster for row in clusters_df.collect()} == set(range(types))


def test_rank_deficient_fit_returns_null_coefficients(spark):
    parcels = [
        (str(t), code, t * t)
        for t in range(1, 9)
        for code in ("A1", "M1") * t + ("B1",)
    ]
    census_df = create_df(
        spark,
        "tract string, demog_pop_18_to_64_all double",
        [(str(t), 10.0 * t) for t in range(1, 9)],
    )
    fit_df = fit_people_per_dwelling(
        create_df(spark, "tract string, use_code string, units bigint", parcels),
        census_df,
    )
    assert_rows_equal(fit_df.select("coefficient", "observations"), [(None, 8)] * 4)


def test_fit_does_not_overflow_on_extreme_unit_counts(spark):
    parcels_df = create_df(
        spark,
        "tract string, use_code string, units bigint",
        [("t", "B1", 2**63 - 1)] * 3,
    )
    census_df = create_df(
        spark, "tract string, demog_pop_18_to_64_all double", [("t", 10.0)]
    )
    assert_rows_equal(
        fit_people_per_dwelling(parcels_df, census_df).select(
            "coefficient", "observations"
        ),
        [(None, 1)] * 4,
    )
