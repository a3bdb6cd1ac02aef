"""Jobs that build and audit the area-weighted layer of residential parcels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import parcels
from parcelreach.operators.audits import reconcile_population
from parcelreach.operators.geometry import with_area_and_bounds
from parcelreach.plans.study import Study
from parcelreach.settings import GROUPS
from parcelreach.sources.buckets import Buckets
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel, create_local_df

PARCELS = "parcels"
RESERVE = "reserve_parcels"
LOADED_COUNTIES = "loaded_counties"
DELIVERED_ACCOUNTS = "delivered_accounts"
LAST_CHANGE = "last_layer_change"

LAYER_COLUMNS = (
    "shape_id",
    "src",
    "tax_id",
    "use_code",
    "units",
    "area",
    "ctr_x",
    "ctr_y",
    "tract",
    "tract_pct",
)
STORED_COLUMNS = (*LAYER_COLUMNS, "geom", "geohash", "archive_name", "record_no")
CANDIDATE_COLUMNS = tuple(
    name for name in STORED_COLUMNS if name not in ("tract", "tract_pct")
)
# Delivered parcels have no shape id. Their surrogate ids count up from here, far below the ids of any source layer.
FIRST_DELIVERED_ID = -(2**63) + 1


def stage_counties(
    study: Study, warehouse: Warehouse, keep_staging: bool
) -> list[DataFrame]:
    """Return the active counties' shapes and residential tax records, and record other counties in ``skipped_sources``.

    With ``keep_staging``, both are written to ``staged_shapes`` and ``staged_records``, partitioned by county, to help
    debug poor match rates. Otherwise they aren't persisted, and staging tables from an earlier run are truncated.
    """

    def stage(table: str, df: DataFrame) -> DataFrame:
        if keep_staging:
            return warehouse.replace(table, df, partition_by="src")
        if warehouse.has(table):
            warehouse.replace(table, df.limit(0))
        return df

    *staged, _ = run_in_parallel(
        study.spark,
        lambda: stage("staged_shapes", study.active_shapes),
        lambda: stage("staged_records", study.residential_records),
        lambda: warehouse.replace(
            "skipped_sources",
            study.sources.filter("active IS NOT TRUE").select("src", "active"),
        ),
    )
    return staged


def load_county_parcels(
    study: Study, warehouse: Warehouse, keep_staging: bool = False
) -> DataFrame:
    """Overwrite ``county_parcels`` with every active county's residential parcels, before deduplication."""
    joined = parcels.join_all_records(*stage_counties(study, warehouse, keep_staging))
    columns = (
        "shape_id",
        "src",
        "tax_id",
        "use_code",
        "units",
        "file_name",
        "line_no",
        "geom",
    )
    return warehouse.replace("county_parcels", joined.select(*columns))


def build_parcel_layer(
    study: Study, warehouse: Warehouse, keep_staging: bool = False
) -> DataFrame:
    """Rebuild the weighted ``parcels`` layer and ``oversize_audit``, and add residential area per tract to ``census``.

    The joins carry only a few columns. Geometries are joined back for the final write, which is partitioned by county
    and bucketed by ``shape_id``. Oversize and displaced parcels go to ``reserve_parcels``, so that incremental updates
    can reconsider them. Any earlier incremental changes are discarded.
    """
    spark = study.spark
    shapes, records = stage_counties(study, warehouse, keep_staging)
    records, tracts = run_in_parallel(
        spark, lambda: checkpoint(records), lambda: study.tracts
    )
    matched = checkpoint(
        parcels.build_candidate_parcels(
            shapes, parcels.get_first_records(records)
        ).drop("file_name", "line_no")
    )
    candidates, unlocated, row_count = run_in_parallel(
        spark,
        lambda: parcels.with_parcel_status(matched),
        lambda: parcels.expand_account_records(matched.filter("x IS NULL"), records),
        matched.count,
    )
    if marker := get_pending_change_marker(warehouse):
        warehouse.root.add_text(marker, "")
    if warehouse.has("census"):
        census = warehouse.read("census").drop("residential_area")
    else:
        census = study.table("tract_shapes").withColumnRenamed("geoid", "tract")

    def write_layer() -> DataFrame:
        located = parcels.assign_tracts(
            candidates.filter("place = 'layer' AND x IS NOT NULL"), tracts
        )
        with_tracts = checkpoint(
            located.unionByName(unlocated, allowMissingColumns=True)
        )
        layer = with_storage_columns(
            parcels.with_area_weights(with_tracts), study
        ).select(*STORED_COLUMNS)
        tract_areas = parcels.tract_land(with_tracts).select(
            "tract", "residential_area"
        )
        buckets = Buckets.sized(spark, "shape_id", row_count)
        return run_in_parallel(
            spark,
            lambda: warehouse.replace(
                PARCELS, layer, partition_by="src", buckets=buckets
            ),
            lambda: warehouse.replace(
                "census", census.join(tract_areas, "tract", "left")
            ),
        )[0]

    reserve = with_storage_columns(candidates.filter("place != 'layer'"), study).select(
        *CANDIDATE_COLUMNS, "place"
    )
    empty_accounts = create_local_df(
        spark,
        [],
        "src string, tax_id string, fetched_at timestamp, archive_name string",
    )
    stored, *_ = run_in_parallel(
        spark,
        write_layer,
        lambda: warehouse.replace(RESERVE, reserve, partition_by="src"),
        lambda: warehouse.replace(
            LOADED_COUNTIES, study.sources.filter("active").select("src")
        ),
        lambda: warehouse.replace(
            DELIVERED_ACCOUNTS, empty_accounts, partition_by="src"
        ),
        lambda: warehouse.replace(
            "oversize_audit",
            parcels.audit_oversize_removal(candidates.filter("place != 'displaced'")),
        ),
    )
    return stored.select(*LAYER_COLUMNS, "geom")


def with_storage_columns(df: DataFrame, study: Study) -> DataFrame:
    """Conform parcels built from the study's shapes to the storage schema, adding geometry and null lineage columns."""
    with_geometry = df.join(study.home_outlines, "shape_id").withColumnsRenamed(
        {"x": "ctr_x", "y": "ctr_y"}
    )
    return with_geometry.selectExpr(
        "*", "string(NULL) AS archive_name", "bigint(NULL) AS record_no"
    )


def source_shape_id() -> Column:
    """Return a stored parcel's id in its county's source layer, or null for a delivered parcel."""
    return F.expr("if(archive_name IS NULL, shape_id, NULL)")


def get_pending_change_marker(warehouse: Warehouse) -> str | None:
    """Return the completion marker path for the pending layer change, or ``None`` if no change is pending."""
    version = warehouse.next_version(LAST_CHANGE)
    marker = f"layer_changes/{version}.done"
    return marker if version and not warehouse.root.has(marker) else None


def county_parcel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each active county's residential parcels, identified by its tax roll or its layer's own use codes."""
    return load_county_parcels(
        Study(spark, data_dir), Warehouse.scratch(spark), keep_staging=True
    )


def parcel_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated residential parcels of plausible size, with their centroid, tract and area weight."""
    return build_parcel_layer(Study(spark, data_dir), Warehouse.scratch(spark)).drop(
        "geom"
    )


def reserve_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residential parcels excluded from the layer as 'oversize' or 'displaced' by a duplicate."""
    build_parcel_layer(Study(spark, data_dir), warehouse := Warehouse.scratch(spark))
    return warehouse.read(RESERVE).select(
        "shape_id", "src", "tax_id", "geohash", "use_code", "area", "place"
    )


def parcel_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate residential parcels by tax id and geohash cell."""
    study = Study(spark, data_dir)
    records = checkpoint(study.residential_records)
    deduplicated = checkpoint(
        parcels.build_distinct_parcels(
            study.active_shapes, parcels.get_first_records(records)
        )
    )
    expanded = parcels.expand_account_records(deduplicated, records)
    return expanded.select(
        "shape_id", "src", "tax_id", "use_code", "units", "geohash", "copies"
    )


def oversize_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels dropped in each county as too large to be residential."""
    study = Study(spark, data_dir)
    accounts = parcels.get_first_records(study.residential_records)
    return parcels.audit_oversize_removal(
        parcels.build_distinct_parcels(study.active_shapes, accounts)
    )


def tract_residential_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's residential parcel count, dwelling units, residential area and its share of the tract."""
    study = Study(spark, data_dir)
    tracts = with_area_and_bounds(study.table("tract_shapes")).select(
        F.col("geoid").alias("tract"), "area"
    )
    return tracts.join(parcels.tract_land(study.homes), "tract", "left").selectExpr(
        "tract",
        "coalesce(parcels, 0) AS parcels",
        "units",
        "residential_area",
        "try_divide(residential_area, area) AS residential_share",
    )


def parcel_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each tract's working-age population to its residential parcels in proportion to area."""
    return Study(spark, data_dir).residents.select(
        "shape_id", "tract", *(f"pop_{group}" for group in GROUPS)
    )


def population_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile census and parcel-allocated population by county, showing why published shares don't sum to one."""
    study = Study(spark, data_dir)
    return reconcile_population(
        *run_in_parallel(spark, lambda: study.parcels, lambda: study.census),
        study.sources,
    )
