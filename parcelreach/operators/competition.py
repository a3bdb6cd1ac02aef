"""Catchment overlap, competition and coverage metrics for institutions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.operators.access import catchments
from parcelreach.operators.campuses import institutions, explode_modes
from parcelreach.operators.components import with_component
from parcelreach.operators.skew import join_aggregate, salt_join_inputs, spread
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.workspace import (
    checkpoint,
    create_local_df,
    snapshot,
    without_size_estimate,
)

# Gains within this relative tolerance of the best gain are treated as ties.
TIE_TOLERANCE = 1e-9
_RESIDENT_COLUMNS = ("shape_id", "x", "y", "people")
_NUM_TOP_CANDIDATES = 32
_COMPETITORS_PER_SLICE = 256


def compute_closure_impact(
    residents: DataFrame, index: PolygonIndex, campuses: DataFrame
) -> DataFrame:
    """Return the population reached, and the parcels and population reached exclusively, per institution and mode."""
    keys = ["opeid8", "travel_mode"]
    reached = catchments(residents.select(*_RESIDENT_COLUMNS), index, keys, border=True)
    flagged = reached.selectExpr(
        "*", "count(*) OVER (PARTITION BY shard, shape_id, travel_mode) = 1 AS is_sole"
    )
    agg_exprs = (
        "sum(people) AS reached_people",
        "count_if(is_sole) AS sole_parcels",
        "sum(if(is_sole, people, 0)) AS sole_people",
    )
    return (
        explode_modes(institutions(campuses))
        .join(flagged.groupBy(*keys).agg(*map(F.expr, agg_exprs)), keys, "left")
        .fillna(0)
    )


def build_institution_classes(
    residents: DataFrame, index: PolygonIndex, border: bool
) -> DataFrame:
    """Apply ``build_coverage_classes`` to the institutions in an index keyed by ``opeid8``."""
    reached = catchments(
        residents.select(*_RESIDENT_COLUMNS), index, ["opeid8"], border
    )
    return build_coverage_classes(
        reached.withColumnRenamed("opeid8", "candidate"), parcel="shard, shape_id"
    )


def build_coverage_classes(coverage: DataFrame, parcel: str = "shape_id") -> DataFrame:
    """Group parcels covered by the same set of candidates into equivalence classes.

    ``coverage`` has one row per parcel and ``candidate``, with the parcel's ``people``. The result has one row per
    ``class`` and candidate, with the class's ``parcels`` and ``people``. Its size scales with the number of regions
    in the overlay of the candidates' polygons, not with the number of parcels.
    """
    # Identify each candidate set by a 128-bit digest to avoid collecting it into a list.
    digest_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, candidate)) OVER (PARTITION BY {parcel})"
        for seed in (1, 2)
    )
    classified = coverage.selectExpr(
        "candidate", "people", f"struct({digest_sql}) AS class"
    )
    agg_exprs = F.expr("count(*) AS parcels"), F.expr("sum(people) AS people")
    return snapshot(classified.groupBy("class", "candidate").agg(*agg_exprs))


def compute_catchment_overlap(classes: DataFrame) -> DataFrame:
    """Return the shared parcels, shared population and Jaccard index for each pair of overlapping institutions."""
    sizes = classes.groupBy("candidate").agg(F.expr("sum(parcels) AS size"))
    salted_b, salted_a = salt_join_inputs(
        classes.selectExpr("class", "candidate AS opeid8_b"),
        classes.withColumnRenamed("candidate", "opeid8_a"),
        ["class"],
        _COMPETITORS_PER_SLICE,
    )
    overlaps = (
        spread(salted_a, "class", "slice")
        .join(salted_b, ["class", "slice"])
        .filter("opeid8_a < opeid8_b")
        .groupBy("opeid8_a", "opeid8_b")
        .agg(
            F.expr("sum(parcels) AS shared_parcels"),
            F.expr("sum(people) AS shared_people"),
        )
    )
    joined = overlaps.join(sizes.toDF("opeid8_a", "size_a"), "opeid8_a").join(
        sizes.toDF("opeid8_b", "size_b"), "opeid8_b"
    )
    return joined.selectExpr(
        *overlaps.columns,
        "shared_parcels / (size_a + size_b - shared_parcels) AS jaccard",
    )


def select_greedy_cover(classes: DataFrame, max_picks: int) -> DataFrame:
    """Select up to ``max_picks`` candidates by greedy maximum coverage, breaking ties by lowest ``candidate``.

    Returns ``pick``, ``candidate``, ``added_people`` and ``covered_people``. Stops early if no candidate increases
    the covered population.
    """
    selected, rows, covered_people = [], [], 0.0
    for pick in range(1, max_picks + 1):
        covered = (
            without_size_estimate(classes)
            .filter(F.col("candidate").isin(selected))
            .select("class")
        )
        gains = (
            classes.join(covered, "class", "left_anti")
            .groupBy("candidate")
            .agg(F.expr("sum(people) AS gain"))
        )
        top_candidates = (
            gains.filter("gain > 0")
            .orderBy(F.desc("gain"))
            .limit(_NUM_TOP_CANDIDATES)
            .collect()
        )
        if not top_candidates:
            break
        threshold = top_candidates[0].gain * (1 - TIE_TOLERANCE)
        tied = [row for row in top_candidates if row.gain >= threshold]
        if len(tied) == _NUM_TOP_CANDIDATES:
            tied = (
                gains.filter(F.col("gain") >= threshold)
                .orderBy("candidate")
                .limit(1)
                .collect()
            )
        candidate, gain = min(tied)
        covered_people += gain
        selected.append(candidate)
        rows.append((pick, candidate, gain, covered_people))
    candidate_type = classes.schema["candidate"].dataType.simpleString()
    schema = f"pick int, candidate {candidate_type}, added_people double, covered_people double"
    return create_local_df(classes.sparkSession, rows, schema)


def compute_floating_catchment(residents: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute the two-step floating catchment area (2SFCA) score for each parcel.

    The score is campuses per thousand competing residents, summed over the polygons that contain the parcel.
    ``polygons`` must be deduplicated, each with a ``polygon_id`` and a ``campuses`` count. The spatial join runs
    twice, which is cheaper than materializing its output.
    """
    points = residents.select(*_RESIDENT_COLUMNS)
    matches = PolygonIndex(polygons.select("polygon_id", "geom")).join(points)
    demand = matches.groupBy("polygon_id").agg(F.expr("sum(people) AS demand"))
    supply_ratios = polygons.join(demand, "polygon_id").selectExpr(
        "geom",
        "campuses AS copies",
        "if(demand > 0, 1000 * campuses / demand, 0D) AS rate",
    )
    agg_exprs = {
        "campuses": "coalesce(sum(copies), 0)",
        "score": "coalesce(sum(rate), 0D)",
    }
    return (
        PolygonIndex(supply_ratios)
        .summarize(points.drop("people"), **agg_exprs)
        .drop("x", "y")
    )


def dedupe_polygons(isochrones: DataFrame) -> DataFrame:
    """Deduplicate by geometry, returning the minimum campus id as ``polygon_id`` and a ``campuses`` count."""
    agg_exprs = F.expr("min(campus_id) AS polygon_id"), F.expr("count(*) AS campuses")
    return checkpoint(isochrones.groupBy("geom").agg(*agg_exprs))


def assign_markets(campuses: DataFrame, isochrones: DataFrame) -> DataFrame:
    """Assign each campus to a market, defined as a connected component of linked campuses.

    Two campuses are linked if the polygon of one contains the location of the other. Polygons and locations are
    deduplicated before the spatial join, each represented by its minimum campus id.
    """
    isochrones = checkpoint(isochrones.select("campus_id", "geom"))
    polygons = dedupe_polygons(isochrones).drop("campuses")
    locations = (
        campuses.dropna(subset=["x"])
        .groupBy("x", "y")
        .agg(F.expr("min(campus_id) AS place_id"))
    )
    matches = checkpoint(
        PolygonIndex(polygons).join(locations).select("polygon_id", "place_id")
    )
    links = matches
    for members, join_key in (
        (join_aggregate(isochrones, polygons, "geom"), "polygon_id"),
        (join_aggregate(campuses, locations, ["x", "y"]), "place_id"),
    ):
        linked = join_aggregate(
            members, matches.select(join_key).distinct(), join_key, "left_semi"
        )
        links = links.union(linked.select("campus_id", join_key))
    labelled = with_component(
        campuses.select("campus_id", "opeid8"), "campus_id", links, "market_id"
    )
    agg_exprs = F.expr("count(*) AS campuses"), F.expr(
        "count(DISTINCT opeid8) AS institutions"
    )
    with_counts = join_aggregate(
        labelled, labelled.groupBy("market_id").agg(*agg_exprs), "market_id"
    )
    return with_counts.select("campus_id", "market_id", "campuses", "institutions")
