"""Approximate aggregations using sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.accounts import normalize_account_number
from parcelreach.functions.campuses import scenario_sectors
from parcelreach.operators.access import count_reachable_campuses, unpivot_modes
from parcelreach.operators.isochrones import TRIP_COLUMNS
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.workspace import checkpoint

# 2 ** 14 registers: a standard error of 0.8% in about 16 KB.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Sampling priorities use 64 histogram buckets per doubling, so a sample is about 1% smaller than requested.
_STEPS_PER_DOUBLING = 64


def reach_sketches(parcels: DataFrame, index: PolygonIndex) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the parcels reached per ``sector_code``, mode and duration in the index."""
    matches = index.join(parcels.select("shape_id", "x", "y"))
    return matches.groupBy("sector_code", *TRIP_COLUMNS).agg(
        F.hll_sketch_agg("shape_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_parcels_per_sector(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct ``parcels`` per scenario sector by merging the sketches of its sector codes."""
    sectors = sketches.withColumn(
        "sector", F.explode(scenario_sectors(F.col("sector_code")))
    )
    return sectors.groupBy("sector", *TRIP_COLUMNS).agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS parcels")
    )


def estimate_area_quantiles(
    measured_shapes: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate shape area at each ``percentile`` per county, without interpolation."""
    quantiles = F.percentile_approx(
        "area", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    by_county = measured_shapes.filter("area IS NOT NULL").groupBy("src")
    summary = by_county.agg(
        F.expr("count(*) AS shapes"),
        F.lit(list(percentiles)).alias("percentile"),
        quantiles.alias("area"),
    )
    exploded = summary.selectExpr(
        "src", "shapes", "inline(arrays_zip(percentile, area))"
    )
    return exploded.select("src", "percentile", "shapes", "area")


def find_frequent_accounts(shapes: DataFrame, min_share: float) -> DataFrame:
    """Return the account numbers that appear on more than ``min_share`` of all shapes, with exact counts.

    A first pass finds at most 2 / ``min_share`` candidates, with no false negatives. Only those are counted, so the
    long tail of unique account numbers is never shuffled.
    """
    accounts = shapes.select(
        F.coalesce(normalize_account_number("raw_id"), F.lit("none")).alias("account")
    )
    candidates = accounts.freqItems(["account"], min_share / 2).selectExpr(
        "explode(account_freqItems) AS account"
    )
    by_account = accounts.join(F.broadcast(candidates), "account", "left_semi").groupBy(
        "account"
    )
    total = shapes.selectExpr("count(*)").scalar()
    return by_account.agg(F.expr("count(*) AS shapes")).filter(
        F.col("shapes") > min_share * total
    )


def draw_priority_sample(residents: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` inhabited parcels, reweighting ``people`` so sample sums estimate population sums.

    Based on Duffield, Lund and Thorup, "Priority sampling for estimation of arbitrary subset sums" (2007). A parcel's
    inclusion probability grows with its population, which keeps one apartment block from skewing the estimate.
    Randomness comes from a hash of the parcel id and the threshold from a histogram of priorities, so no task has to
    sort the candidates.
    """
    uniform_sql = f"((shiftrightunsigned(xxhash64(shape_id), 11) + 1) / {2**53}D)"
    bucket_sql = f"floor({_STEPS_PER_DOUBLING} * log2(people / {uniform_sql})) AS step"
    bucketed = checkpoint(
        residents.filter("people > 0").selectExpr(
            "shape_id", "x", "y", "people", bucket_sql
        )
    )
    cumulative_count = 0
    # The exponent range of a double limits this to about 130,000 buckets; real data has one or two thousand.
    for bucket, parcel_count in sorted(
        bucketed.groupBy("step").count().collect(), reverse=True
    ):
        cumulative_count += parcel_count
        if cumulative_count > sample_size:
            threshold = 2 ** ((bucket + 1) / _STEPS_PER_DOUBLING)
            bucketed = bucketed.filter(f"step > {bucket}").withColumn(
                "people", F.greatest("people", F.lit(threshold))
            )
            break
    return bucketed.drop("step")


def compute_shares_in_reach(
    residents: DataFrame, index: PolygonIndex, thresholds: Sequence[int]
) -> DataFrame:
    """Return the population ``share`` with at least ``min_campuses`` campuses in reach, per mode and threshold."""
    campus_counts = unpivot_modes(
        count_reachable_campuses(residents, index), "campuses"
    )
    buckets = campus_counts.groupBy("travel_mode", "campuses").agg(
        F.expr("sum(people) AS people"), F.expr("count(*) AS n")
    )
    # Fixed-point integers sum exactly, so rounding cannot make a share exceed 1 or increase with the threshold.
    fixed_point = buckets.selectExpr(
        "*",
        "bigint(people / sum(people) OVER (PARTITION BY travel_mode) * 1e15) AS part",
    )
    share_expr = F.expr(
        "sum(if(campuses >= min_campuses, part, 0)) / sum(part) AS share"
    )
    exploded = fixed_point.withColumn(
        "min_campuses", F.explode(F.lit(list(thresholds)))
    )
    return exploded.groupBy("travel_mode", "min_campuses").agg(
        share_expr, F.expr("sum(n) AS sampled_parcels")
    )
