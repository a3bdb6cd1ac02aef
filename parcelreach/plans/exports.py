"""Jobs that export the analysed parcel layer and the campus directory for downstream tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parcelreach.operators.parcels import assign_tracts, build_tract_index
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.plans.access_counts import (
    get_stored_scenarios,
    store_layer_and_counts,
    with_counts,
)
from parcelreach.plans.campuses import load_campuses
from parcelreach.plans.deliveries import load_boundaries
from parcelreach.plans.parcels import PARCELS, source_shape_id
from parcelreach.plans.study import Study
from parcelreach.sources.files import Folder, write_files
from parcelreach.sources.geoparquet import GEOMETRY, write_geoparquet
from parcelreach.sources.listing import register_file_names
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import run_in_parallel, snapshot

EXPORTED_COLUMNS = (
    "shape_id",
    "src",
    "tax_id",
    "use_code",
    "units",
    "tract",
    "tract_pct",
)
CAMPUSES_PER_FILE = 500_000

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_parcel_export(warehouse: Warehouse, scenarios: list[str]) -> DataFrame:
    """Return the stored layer partitioned by bucket, with scenario counts in ``numbers`` and the bucket in ``file``."""
    num_buckets = warehouse.layout(PARCELS).buckets.files
    counts_by_scenario = F.expr(
        "map_from_entries(collect_list(struct(scenario, institution_count))) AS reached"
    )
    parcels = with_counts(
        warehouse.read(PARCELS), warehouse, scenarios, counts_by_scenario
    )
    if warehouse.spark.conf.get("spark.sql.sources.bucketing.enabled") != "true":
        parcels = parcels.repartition(num_buckets, "shape_id")
    counts = F.transform(
        F.lit(scenarios),
        lambda scenario: F.coalesce(F.col("reached")[scenario], F.lit(0)),
    )
    derived_cols = {
        "shape_id": source_shape_id(),
        "numbers": counts,
        "file": F.pmod(F.hash("shape_id"), num_buckets),
    }
    return parcels.withColumns(derived_cols).select(
        *EXPORTED_COLUMNS, "geom", "numbers", "file"
    )


def export_parcel_layer(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Overwrite the GeoParquet files in ``output_dir`` with the stored layer and one count column per scenario.

    Returns the exported files, read back as a DataFrame. Parcels that are outside every isochrone, or have no tract
    or geometry, are included.
    """
    spark = warehouse.spark
    scenarios = get_stored_scenarios(warehouse)
    count_cols = [f"accessibility_{scenario}_inst_count" for scenario in scenarios]
    write_geoparquet(
        parcels := build_parcel_export(warehouse, scenarios), count_cols, output_dir
    )

    fields = [
        *parcels.select(*EXPORTED_COLUMNS).schema,
        *StructType.fromDDL(f"{GEOMETRY} binary"),
    ]
    reader = spark.read.schema(
        StructType([*fields, *(StructField(name, LongType()) for name in count_cols)])
    )
    return reader.parquet(
        Folder(spark, output_dir).pattern,
        recursiveFileLookup=True,
        pathGlobFilter="part-*.parquet",
    )


def publish_directory(
    warehouse: Warehouse, output_dir: str, campuses_per_file: int = CAMPUSES_PER_FILE
) -> DataFrame:
    """Overwrite the CSV files in ``output_dir`` with every stored campus and its containing tract and county.

    The county comes from a spatial join with the county boundaries, not from the tract code. A campus on a shared
    border is assigned the lowest ``geoid``.
    """
    campuses = warehouse.read("campuses")
    boundaries = (
        warehouse.read("boundaries")
        .filter("layer_kind = 'county'")
        .select("geoid", "boundary_name", "geom")
    )
    tract_index, county_index = run_in_parallel(
        warehouse.spark,
        lambda: build_tract_index(
            warehouse.read("census").withColumnRenamed("tract", "geoid")
        ),
        lambda: PolygonIndex(boundaries),
    )
    locations = assign_tracts(campuses.select("campus_id", "x", "y"), tract_index).drop(
        "tracts_touched"
    )
    locations = county_index.summarize(
        locations, county="min(geoid)", county_name="min_by(boundary_name, geoid)"
    )
    metro = (
        warehouse.read("county_sources")
        .filter("msa")
        .selectExpr("fips AS county", "true AS is_metro")
        .distinct()
    )
    locations = locations.join(metro, "county", "left").selectExpr(
        "campus_id",
        "tract",
        "county",
        "county_name",
        "nvl2(county, is_metro IS TRUE, NULL) AS in_region",
    )
    directory = snapshot(campuses.drop("x", "y").join(locations, "campus_id"))
    _write_directory(
        directory, output_dir, files=1 + directory.count() // campuses_per_file
    )
    return directory


def parcel_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysed parcel layer for desktop GIS and return it with geometries as hex-encoded WKB."""
    warehouse = store_layer_and_counts(Study(spark, data_dir), Warehouse.scratch(spark))
    exported = export_parcel_layer(warehouse, warehouse.path("export"))
    # Rename the count columns by position: scenario names contain free text that would need quoting.
    count_cols = [
        f"count_{i}" for i in range(len(exported.columns) - len(EXPORTED_COLUMNS) - 1)
    ]
    return exported.toDF(*EXPORTED_COLUMNS, GEOMETRY, *count_cols).select(
        *EXPORTED_COLUMNS,
        F.lower(F.hex(GEOMETRY)).alias("wkb_hex"),
        F.array(*count_cols).alias("institution_counts"),
    )


def campus_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every campus with all its source columns, its tract and county, and a metro region flag."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: warehouse.replace("county_sources", study.sources),
        lambda: warehouse.replace(
            "census", study.table("tract_shapes").withColumnRenamed("geoid", "tract")
        ),
        lambda: load_campuses(study.table("campus_rows"), warehouse),
        lambda: load_boundaries(
            study.table("source_archives").filter("layer_kind = 'county'"), warehouse
        ),
    )
    return publish_directory(warehouse, warehouse.path("directory"))


def _write_directory(campuses: DataFrame, output_dir: str, files: int) -> None:
    def format_file_name(file_index: Column) -> Column:
        return F.format_string("campuses-%05d.csv", file_index).alias("file_name")

    output_files = campuses.sparkSession.range(files).select(
        format_file_name(F.col("id"))
    )
    file_names = register_file_names(output_files, output_dir, r"campuses-\d+\.csv")
    header = F.to_csv(F.struct(*map(F.lit, campuses.columns)), _CSV_OPTIONS).alias(
        "line"
    )
    target_file = format_file_name(F.pmod(F.xxhash64("campus_id"), files))
    lines = campuses.select(
        target_file, "campus_id", F.to_csv(F.struct("*"), _CSV_OPTIONS)
    )
    write_files(
        file_names.select("file_name", F.lit(None).alias("position"), header).union(
            lines
        ),
        output_dir,
    )
