"""Stage delivered layers with all their attributes, so that a new county's id and code fields can be chosen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.functions.fields import FIELD_TYPES, column_names, cast_cell
from parcelreach.operators.projection import reproject, parse_distinct_projections
from parcelreach.plans.deliveries import Deliveries
from parcelreach.sources.layer_source import read_layers
from parcelreach.sources.merges import upsert
from parcelreach.sources.shapefiles import (
    decode_records,
    unpack_layers,
    with_attributes,
)
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import run_in_parallel, snapshot

LAYER_RECORDS = "layer_records"
LAYER_FIELDS = "layer_fields"

_LAYER_KEY = ["src", "archive_name", "layer"]


def stage_layers(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each readable layer's records into ``layer_records`` and its field catalog into ``layer_fields``.

    Layers keep their source coordinates, so any projection is accepted. Restaging a layer replaces its stored rows.
    Layers that can't be read are recorded in ``unreadable_layers``. Returns the full stored field catalog.
    """
    deliveries = Deliveries(archives)
    layers = deliveries.runs.filter("problem IS NULL AND first_record = 1").select(
        *_LAYER_KEY, "prj", "fields"
    )
    decoded = with_attributes(decode_records(deliveries.runs))
    records = snapshot(decoded.select(*_LAYER_KEY, "record_no", "field_values", "geom"))
    run_in_parallel(
        warehouse.spark,
        lambda: upsert(warehouse, LAYER_RECORDS, records, _LAYER_KEY, layers, "src"),
        lambda: upsert(
            warehouse,
            "unreadable_layers",
            deliveries.unreadable(),
            ["archive_name"],
            archives,
        ),
    )
    upsert(
        warehouse,
        LAYER_FIELDS,
        build_field_catalog(records, layers),
        ["archive_name", "layer"],
        layers,
    )
    return warehouse.read(LAYER_FIELDS)


def build_field_catalog(records: DataFrame, layers: DataFrame) -> DataFrame:
    """Profile each field of every non-empty layer: its type, non-null and distinct counts, and numeric range.

    Identical values are aggregated before the shuffle, so each distinct string is cast only once.
    """
    fields = layers.selectExpr(
        *_LAYER_KEY, "prj", "posexplode(fields) AS (place, field)"
    )
    field_key = ["archive_name", "layer", "place"]
    raw_counts = (
        records.selectExpr(*_LAYER_KEY, "posexplode(field_values) AS (place, text)")
        .groupBy(*field_key, "text")
        .count()
    )
    cast_columns = [
        F.when(F.col("type") == dtype, cast_cell(F.col("text"), dtype)).alias(dtype)
        for dtype in FIELD_TYPES
    ]
    typed = raw_counts.join(fields.select(*field_key, "field.type"), field_key).select(
        *field_key, "count", *cast_columns
    )
    value_counts = typed.groupBy(*field_key, *FIELD_TYPES).agg(
        F.sum("count").alias("cells")
    )
    has_value = F.greatest(*map(F.isnotnull, FIELD_TYPES))
    numeric_value = F.coalesce("double", "bigint")
    stats = value_counts.groupBy(field_key).agg(
        F.sum("cells").alias("records"),
        F.sum(F.when(has_value, F.col("cells")).otherwise(0)).alias("filled"),
        F.count_if(has_value).alias("distinct_values"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    metadata_exprs = (
        "place + 1 AS field_no",
        "lower(field.name) AS field_name",
        "field.type AS field_type",
    )
    return stats.join(fields, field_key).selectExpr(
        *_LAYER_KEY, *metadata_exprs, *stats.columns[len(field_key) :], "prj"
    )


def read_staged_layer(warehouse: Warehouse, archive_name: str, layer: str) -> DataFrame:
    """Read a staged layer as ``record_no``, one typed lowercase column per field, and ``geom``."""
    layer_filter = (F.col("archive_name") == archive_name) & (F.col("layer") == layer)
    if not (
        fields := warehouse.read(LAYER_FIELDS)
        .filter(layer_filter)
        .orderBy("field_no")
        .collect()
    ):
        raise LookupError(
            f"No record of a layer {layer!r} in {archive_name!r} has been staged."
        )
    records = warehouse.read(LAYER_RECORDS, [fields[0].src]).filter(layer_filter)
    names = column_names(
        (field.field_name for field in fields), reserved=("record_no", "geom")
    )
    cast_columns = (
        cast_cell(F.col("field_values")[field.field_no - 1], field.field_type)
        for field in fields
    )
    return records.select("record_no", *cast_columns, "geom").toDF(
        "record_no", *names, "geom"
    )


def load_projected_shapes(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reproject each record from its own ``prj`` to longitude and latitude, and overwrite ``projected_shapes``.

    Records with a missing or unusable ``prj`` are dropped, and their ``layer`` is recorded in ``unprojected_layers``.
    """
    projections = parse_distinct_projections(records)
    unprojected = (
        records.join(projections, "prj", "left_anti")
        .groupBy("layer", "prj")
        .agg(F.count("*").alias("records"))
    )
    stored, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            "projected_shapes", reproject(records.join(projections, "prj").drop("prj"))
        ),
        lambda: warehouse.replace("unprojected_layers", unprojected),
    )
    return stored


def typed_layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and value profile of every field in every delivered layer."""
    return stage_layers(
        read_table(spark, data_dir, "source_archives"), Warehouse.scratch(spark)
    ).drop("src", "prj")


def typed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered tract and county boundaries in longitude and latitude, with typed attribute columns."""
    warehouse = Warehouse.scratch(spark)
    deliveries = Deliveries(
        read_table(spark, data_dir, "source_archives").filter(
            "layer_kind IN ('tract', 'county')"
        )
    )
    unpack_layers(
        deliveries.members,
        deliveries.layers.filter("problem IS NULL"),
        warehouse.path("layers"),
    )
    return load_projected_shapes(
        snapshot(read_layers(spark, warehouse.path("layers"))), warehouse
    )
