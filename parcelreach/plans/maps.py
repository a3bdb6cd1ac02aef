"""Jobs that prepare parcel and access data for maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.campuses import MATCH_ALL
from parcelreach.operators import maps
from parcelreach.operators.districts import dissolve_districts, trace_districts
from parcelreach.operators.equity import rollup_by_geohash
from parcelreach.operators.geometry import with_measures
from parcelreach.operators.outlines import repair_polygons
from parcelreach.operators.parcels import assign_tracts, with_use_class
from parcelreach.plans.access_counts import (
    get_stored_scenarios,
    store_layer_and_counts,
    with_counts,
)
from parcelreach.plans.study import Study, read_stored_parcels
from parcelreach.settings import STUDY_MINUTES, TRAVEL_MODES
from parcelreach.sources.files import new_edition, write_files
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel

GEOHASH_LENGTHS = (4, 5, 6, 7)
OVERVIEW_ZOOMS = (8, 9, 10, 11, 12, 13)
OUTLINE_ZOOMS = (14,)


def read_map_parcels(warehouse: Warehouse, minutes: int = STUDY_MINUTES) -> DataFrame:
    """Read the stored parcels that have a centroid, with a ``reach`` struct of stored campus counts by travel mode."""
    scenarios = {
        mode: f"{MATCH_ALL}_{MATCH_ALL}_{mode}_{minutes}" for mode in TRAVEL_MODES
    }
    if not set(scenarios.values()).issubset(get_stored_scenarios(warehouse)):
        raise ValueError(
            f"No campuses were counted for {minutes} minutes: run the analysis for them first."
        )
    mode_counts = (
        F.expr(f"max(if(scenario = '{name}', institution_count, 0)) AS {mode}")
        for mode, name in scenarios.items()
    )
    parcels = with_counts(
        read_stored_parcels(warehouse),
        warehouse,
        list(scenarios.values()),
        *mode_counts,
    )
    return parcels.fillna(0, TRAVEL_MODES).select(
        "shape_id", "x", "y", "geom", F.struct(*TRAVEL_MODES).alias("reach")
    )


def publish_tiles(
    warehouse: Warehouse, output_dir: str, minutes: int = STUDY_MINUTES
) -> DataFrame:
    """Publish the stored parcels and campus counts as a new edition of map tiles, and return a summary of each page.

    A page has one GeoJSON Feature per line, and zoom/x/pages.jsonl lists the pages of every tile in that column.
    Parcels whose geometry can't be rendered are recorded in ``unmapped_parcels``, with the reason.
    """
    parcels = checkpoint(read_map_parcels(warehouse, minutes))
    warehouse.replace(
        "unmapped_parcels",
        maps.with_outline_error(parcels).select("shape_id", "fault").dropna(),
    )

    features = maps.with_tile_file(
        checkpoint(maps.build_tile_features(parcels, OUTLINE_ZOOMS, OVERVIEW_ZOOMS))
    )
    agg_exprs = (
        "count(*) AS features",
        "sum(parcels) AS parcels",
        "max(max_campuses) AS max_campuses",
    )
    pages = checkpoint(
        features.groupBy("zoom", "tile_x", "tile_y", "file_name").agg(
            *map(F.expr, agg_exprs)
        )
    )
    with new_edition(warehouse.spark, output_dir) as edition:
        write_files(
            maps.build_page_manifests(pages).union(
                features.select("file_name", "position", "feature")
            ),
            edition,
        )
    return pages


def population_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population and transit access by geohash cell at four precision levels."""
    study = Study(spark, data_dir)
    cells = rollup_by_geohash(
        *study.residents_and(lambda: study.reach(modes=["transit"])), GEOHASH_LENGTHS
    )
    return cells.withColumnRenamed("reached_people", "transit_people")


def parcel_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish zoomable parcel tiles with reachable campus counts by travel mode, and return the tile listing."""
    warehouse = store_layer_and_counts(Study(spark, data_dir), Warehouse.scratch(spark))
    return publish_tiles(warehouse, warehouse.path("tiles"))


def land_use_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shape count and area by tract and land use class, including non-residential classes."""
    study = Study(spark, data_dir)
    measured = with_measures(study.active_shapes).filter("area IS NOT NULL")
    classified = with_use_class(measured, study.active_records).select(
        "shape_id", "x", "y", "use_class", "area"
    )
    with_tracts = assign_tracts(classified, study.tracts).filter("tract IS NOT NULL")
    class_totals = with_tracts.groupBy("tract", "use_class").agg(
        F.expr("count(*) AS shapes"), F.expr("sum(area) AS area")
    )
    return class_totals.selectExpr(
        "*", "try_divide(area, sum(area) OVER (PARTITION BY tract)) AS area_share"
    )


def land_use_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the active counties' adjacent shapes with the same land use class into district polygons."""
    return dissolve_districts(_classify_shapes(Study(spark, data_dir)))


def district_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``land_use_dissolve`` polygons as one row per ring, for districts too large for a single row."""
    rings = trace_districts(_classify_shapes(Study(spark, data_dir))).rings
    return rings.selectExpr(
        "part AS district_id", "shell_id", "ring_id", "area", "ring"
    )


def _classify_shapes(study: Study) -> DataFrame:
    """Repair the active counties' shapes and parse the tax rolls in parallel, then add ``use_class``."""
    steps = lambda: repair_polygons(study.active_shapes), lambda: checkpoint(
        study.active_records
    )
    return with_use_class(*run_in_parallel(study.spark, *steps))
