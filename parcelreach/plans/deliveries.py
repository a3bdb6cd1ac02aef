"""Jobs that ingest zipped deliveries of boundaries, parcel layers and tax rolls."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators.parcels import (
    ACCOUNT_KEY,
    join_all_records,
    identify_shapes,
    possible_homes,
)
from parcelreach.operators.projection import reproject, with_crs
from parcelreach.operators.rolls import filter_residential, roll_records
from parcelreach.operators.skew import join_aggregate
from parcelreach.plans.parcels import build_parcel_layer
from parcelreach.plans.study import Study
from parcelreach.sources.archives import (
    read_archived_roll_lines,
    select_roll_members,
    expand_archives,
)
from parcelreach.sources.merges import lookup, upsert
from parcelreach.sources.shapefiles import (
    attribute,
    decode_records,
    plan_layer_runs,
    with_attributes,
)
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel, snapshot

# Maps output column names to boundary layer attribute names.
BOUNDARY_ATTRIBUTES = {
    "geoid": "GEOID",
    "statefp": "STATEFP",
    "countyfp": "COUNTYFP",
    "boundary_name": "NAME",
}

_NO_SHAPEFILE_REASON = "no shapefile"


class Deliveries:
    """A set of archives, each extracted only once regardless of how many of its members are read."""

    # Join key between shapes and roll records. A shape only matches the tax roll in its own archive.
    roll_key = ("archive_name", *ACCOUNT_KEY)

    def __init__(self, archives: DataFrame):
        self.archives = archives
        self.members = expand_archives(archives)

    @cached_property
    def runs(self) -> DataFrame:
        """The record ranges of each layer, without projection validation."""
        return checkpoint(plan_layer_runs(self.members))

    @cached_property
    def layers(self) -> DataFrame:
        """The record ranges of each layer, each with its ``crs`` or a ``problem``."""
        problem = F.expr(
            "coalesce(problem, if(crs IS NULL, 'absent or unusable projection', NULL))"
        )
        return checkpoint(
            with_crs(plan_layer_runs(self.members)).withColumn("problem", problem)
        )

    def records(self) -> DataFrame:
        """Return the records of the valid layers, reprojected to longitude and latitude."""
        return reproject(decode_records(self.layers))

    def parcel_shapes(self, sources: DataFrame) -> DataFrame:
        """Return the records with ``raw_id`` and ``use_code`` read from each county's configured attributes."""
        records = self.records().join(
            sources.select("src", "id_field", "use_code_field"), "src"
        )
        attr_cols = attribute(F.col("id_field")).alias("raw_id"), attribute(
            F.col("use_code_field")
        ).alias("use_code")
        return records.select(
            "archive_name",
            "fetched_at",
            "layer",
            "record_no",
            "src",
            *attr_cols,
            "geom",
        )

    def possible_homes(self, sources: DataFrame) -> DataFrame:
        """Return a snapshot of the identified ``parcel_shapes`` that may be residential."""
        return snapshot(
            possible_homes(identify_shapes(self.parcel_shapes(sources), sources))
        )

    def account_shapes(self, sources: DataFrame) -> DataFrame:
        """Return a snapshot of the identified ``parcel_shapes``, excluding placeholder tax ids."""
        return snapshot(
            identify_shapes(self.parcel_shapes(sources), sources).filter(
                "tax_id RLIKE '[1-9]'"
            )
        )

    def roll_lines(self) -> DataFrame:
        """Read the lines of the tax roll files."""
        return snapshot(read_archived_roll_lines(select_roll_members(self.members)))

    def home_records(self, sources: DataFrame) -> DataFrame:
        """Return a snapshot of the residential tax roll records, including the ``roll_key`` columns."""
        residential = snapshot(
            filter_residential(roll_records(self.roll_lines(), sources), sources)
        )
        archive_cols = {"archive_name": F.regexp_replace("file_name", r"/[^/]*\z", "")}
        return (
            residential.withColumns(archive_cols)
            if "archive_name" in self.roll_key
            else residential
        )

    def boundaries(self) -> DataFrame:
        """Return the most recently delivered boundary for each ``layer_kind`` and ``geoid``."""
        attr_cols = {
            name: attribute(F.lit(field)) for name, field in BOUNDARY_ATTRIBUTES.items()
        }
        window = "PARTITION BY layer_kind, geoid ORDER BY fetched_at DESC, archive_name DESC, layer, record_no"
        ranked = (
            self.records()
            .withColumns(attr_cols)
            .selectExpr("*", f"row_number() OVER ({window}) AS turn")
        )
        return ranked.filter("geoid IS NOT NULL AND turn = 1").select(
            "layer_kind", *attr_cols, "archive_name", "geom"
        )

    def rejections(self) -> DataFrame:
        """Return every archive or ``layer`` that yields no records, with the rejection ``reason``."""
        return self._without_records(self.layers)

    def unreadable(self) -> DataFrame:
        """Return the ``rejections``, excluding those caused by a missing or invalid projection."""
        return self._without_records(self.runs)

    def _without_records(self, runs: DataFrame) -> DataFrame:
        unreadable = self.members.filter("problem IS NOT NULL").selectExpr(
            "archive_name", "NULL AS layer", "problem"
        )
        statuses = runs.select("archive_name", "layer", "problem").union(unreadable)
        archive_statuses = self.archives.select("archive_name").join(
            statuses, "archive_name", "left"
        )
        rejected = archive_statuses.filter("problem IS NOT NULL OR layer IS NULL")
        return rejected.selectExpr(
            "archive_name",
            "layer",
            f"coalesce(problem, '{_NO_SHAPEFILE_REASON}') AS reason",
        ).distinct()


class Downloads(Deliveries):
    """Parcel deliveries as published by counties: a multi-layer archive plus a separate tax roll archive.

    ``settings`` has one row per county and roll file: ``src``, the ``layer_name`` to load (case-insensitive), the
    ``roll_archive`` name, the full ``roll_member`` path, and its ``layout``. The last three are null for a county
    without a roll. ``roll_archives`` is keyed by ``archive_name``. Anything not listed in ``settings`` is ignored.
    """

    roll_key = ACCOUNT_KEY

    def __init__(
        self, archives: DataFrame, roll_archives: DataFrame, settings: DataFrame
    ):
        super().__init__(archives.join(settings, "src", "left_semi"))
        settings = snapshot(settings.join(archives, "src", "left_semi"))
        configured_layers = settings.selectExpr(
            "src AS county", "lower(layer_name) AS wanted"
        )
        matches_layer = F.expr(
            "src = county AND lower(left(member, length(member) - 3)) || 'shp' = wanted"
        )
        layer_members = self.members.join(configured_layers, matches_layer, "left_semi")
        self.members = layer_members.union(self.members.filter("problem IS NOT NULL"))
        rolls = settings.selectExpr(
            "src", "roll_archive AS archive_name", "roll_member AS member", "layout"
        )
        self._rolls = rolls.filter("archive_name IS NOT NULL").distinct()
        configured_archives = roll_archives.drop("src").join(
            self._rolls, "archive_name", "left_semi"
        )
        self._roll_members = expand_archives(configured_archives, flatten=False)

    def lost_rolls(self) -> DataFrame:
        """Return the missing or unreadable roll files, identified by ``src``, ``archive_name`` and ``member``."""
        return self._rolls.join(
            self._roll_members, ["archive_name", "member"], "left_anti"
        )

    def account_shapes(self, sources: DataFrame) -> DataFrame:
        """Return the account shapes of counties whose roll files are all readable.

        An incomplete roll would make residential parcels appear to be no longer residential.
        """
        return (
            super().account_shapes(sources).join(self.lost_rolls(), "src", "left_anti")
        )

    def roll_lines(self) -> DataFrame:
        """Read the lines of the configured roll files."""
        roll_files = self._roll_members.join(self._rolls, ["archive_name", "member"])
        return snapshot(
            read_archived_roll_lines(
                roll_files.withColumn("file_name", F.col("member"))
            )
        )

    def rejections(self) -> DataFrame:
        """Return every download that is invalid or lacks its configured ``layer`` or roll file, with the ``reason``."""
        unreadable = self._roll_members.filter("problem IS NOT NULL").select(
            "archive_name", "problem"
        )
        rolls = self.lost_rolls().join(unreadable, "archive_name", "left")
        rolls = rolls.selectExpr(
            "archive_name",
            "member",
            "coalesce(problem, 'the named roll file is absent')",
        )
        return (
            super()
            .rejections()
            .replace(_NO_SHAPEFILE_REASON, "the named layer is absent", "reason")
            .union(rolls)
        )


def create_parcel_deliveries(
    archives: DataFrame, sources: DataFrame, settings: DataFrame | None = None
) -> Deliveries:
    """Wrap the active counties' parcel archives in ``Deliveries``, or in ``Downloads`` if ``settings`` is given."""
    active_archives = archives.filter("layer_kind = 'parcel'").join(
        sources.filter("active"), "src", "left_semi"
    )
    return (
        Deliveries(active_archives)
        if settings is None
        else Downloads(active_archives, archives, settings)
    )


def build_inputs_from_archives(
    archives: DataFrame, sources: DataFrame, settings: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the ``parcel_shapes``, ``roll_lines`` and ``tract_shapes`` study inputs from archives alone.

    Shape ids are assigned from the newest delivery to the oldest, so deduplication keeps the newer shape. If
    ``settings`` is given, the parcel archives are read as ``Downloads``.
    """
    parcels = create_parcel_deliveries(archives, sources, settings)
    tracts = Deliveries(archives.filter("layer_kind = 'tract'"))

    def assign_shape_ids() -> DataFrame:
        shapes = checkpoint(parcels.parcel_shapes(sources))
        sorted_shapes = shapes.orderBy(
            F.desc("fetched_at"), "archive_name", "layer", "record_no"
        )
        shapes_with_ids = sorted_shapes.withColumn(
            "shape_id", F.monotonically_increasing_id()
        )
        return snapshot(
            shapes_with_ids.select("shape_id", "src", "raw_id", "use_code", "geom")
        )

    loaders = {
        "parcel_shapes": assign_shape_ids,
        "roll_lines": parcels.roll_lines,
        "tract_shapes": lambda: checkpoint(
            tracts.boundaries().select("geoid", "statefp", "countyfp", "geom")
        ),
    }
    return dict(zip(loaders, run_in_parallel(archives.sparkSession, *loaders.values())))


def load_boundaries(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``boundaries`` with the most recently delivered geometry of each tract and county."""
    deliveries = Deliveries(archives.filter("layer_kind IN ('tract', 'county')"))
    boundaries = deliveries.boundaries()
    rejections = deliveries.rejections()
    stored, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace("boundaries", boundaries, partition_by="layer_kind"),
        lambda: warehouse.replace("rejected_boundary_archives", rejections),
    )
    return stored


def ingest_archives(
    archives: DataFrame, sources: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the residential parcels from each active county's archives into ``delivered_parcels``.

    Shapes only match the tax roll in their own archive. Re-ingesting an archive replaces its existing rows.
    """
    deliveries = create_parcel_deliveries(archives, sources)
    parcels = _join_residential_records(deliveries, sources).drop("file_name")
    run_in_parallel(
        warehouse.spark,
        lambda: upsert(
            warehouse,
            "delivered_parcels",
            parcels,
            ["archive_name"],
            deliveries.archives,
            "src",
        ),
        lambda: store_rejected_archives(deliveries, warehouse),
    )
    return warehouse.read("delivered_parcels")


def store_rejected_archives(deliveries: Deliveries, warehouse: Warehouse) -> None:
    """Upsert rejections into ``rejected_parcel_archives`` and delete the rows of archives that are now valid."""
    upsert(
        warehouse,
        "rejected_parcel_archives",
        deliveries.rejections(),
        ["archive_name"],
        deliveries.archives,
    )


def load_downloads(
    archives: DataFrame, sources: DataFrame, settings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite each active county's ``downloaded_parcels`` with the residential parcels in its ``Downloads``.

    Counties without an archive are left unchanged. ``archives`` also contains the roll archives, under any
    ``layer_kind`` other than 'parcel'. Invalid downloads are written to ``rejected_downloads``; they neither delete
    rows nor block other downloads. An existing parcel is therefore retained if its roll file is unreadable, or if its
    county has a rejected archive and its own archive was not reloaded.
    """
    table = "downloaded_parcels"
    downloads = create_parcel_deliveries(archives, sources, settings)
    parcels = _join_residential_records(downloads, sources)
    rejected = warehouse.replace("rejected_downloads", downloads.rejections())
    if warehouse.has(table):
        archive_keys = snapshot(downloads.archives.select("src", "archive_name"))
        failed, succeeded = (
            archive_keys.join(rejected, "archive_name", how)
            for how in ("left_semi", "left_anti")
        )
        flag_joins = (
            (failed.selectExpr("src", "true AS has_failure"), ["src"]),
            (
                succeeded.selectExpr("archive_name", "true AS was_read"),
                ["archive_name"],
            ),
            (
                downloads.lost_rolls().selectExpr(
                    "src", "member AS file_name", "true AS is_lost"
                ),
                ["src", "file_name"],
            ),
        )
        existing = lookup(warehouse, table, archive_keys, ["src"])
        for flags, join_keys in flag_joins:
            existing = existing.join(flags.distinct(), join_keys, "left")
        parcels = parcels.union(
            existing.filter("is_lost OR (has_failure AND was_read IS NULL)").select(
                parcels.columns
            )
        )
    upsert(warehouse, table, parcels, ["src"], downloads.archives, "src")
    return warehouse.read(table)


def store_shapes(
    parcel_shapes: DataFrame, sources: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the ``shapes`` table, the merge target for later deliveries."""
    shapes = identify_shapes(parcel_shapes, sources, "left").selectExpr(
        *ACCOUNT_KEY,
        "'kept' AS action",
        "shape_id",
        "string(NULL) AS archive_name",
        "bigint(NULL) AS record_no",
        "timestamp(NULL) AS fetched_at",
        "use_code",
        "geom",
    )
    return warehouse.replace("shapes", shapes, partition_by="src")


def merge_deliveries(delivered: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the output of ``read_delivered_shapes`` into ``shapes``, keeping each account's latest archive.

    Stored rows track their source archive, so stale or repeated deliveries are no-ops and merge order doesn't matter.
    """
    version_expr = "struct(fetched_at, archive_name)"
    existing = lookup(warehouse, "shapes", delivered, ACCOUNT_KEY)
    source_versions = delivered.groupBy(*ACCOUNT_KEY).agg(
        F.expr(f"max({version_expr}) AS newest")
    )
    target_versions = existing.groupBy(*ACCOUNT_KEY).agg(
        F.expr(f"max({version_expr}) AS held"),
        F.expr("any(action != 'inserted') AS existed"),
    )
    to_upsert = source_versions.join(target_versions, list(ACCOUNT_KEY), "left").filter(
        "held IS NULL OR newest > held"
    )
    changes = join_aggregate(delivered, to_upsert, ACCOUNT_KEY).filter(
        f"{version_expr} = newest"
    )
    changes = changes.selectExpr(
        "*", "if(existed, 'replaced', 'inserted') AS action", "bigint(NULL) AS shape_id"
    )
    upsert(warehouse, "shapes", changes.select(*existing.columns), ACCOUNT_KEY)
    return warehouse.read("shapes")


def read_delivered_shapes(archives: DataFrame, sources: DataFrame) -> DataFrame:
    """Read the shapes from the active counties' parcel archives, excluding placeholder tax ids."""
    return create_parcel_deliveries(archives, sources).account_shapes(sources)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store every archive, and return each member's size and MD5.

    Unreadable archives are recorded in ``unreadable_archives``.
    """
    warehouse = Warehouse.scratch(spark)
    members = expand_archives(
        _read_archives(spark, data_dir).drop("projections"),
        warehouse.path("member_files"),
    )
    warehouse.replace(
        "unreadable_archives",
        members.filter("problem IS NOT NULL").select("archive_name", "problem"),
    )
    stored = warehouse.replace(
        "archive_members", members.filter("problem IS NULL").drop("problem")
    )
    return stored.selectExpr("archive_name", "member", "part.size AS size_bytes", "md5")


def shapefile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes and polygons of every layer in the archives, in the layer's source CRS."""
    records = with_attributes(
        decode_records(
            plan_layer_runs(expand_archives(_read_archives(spark, data_dir)))
        )
    )
    return records.select(
        "archive_name", "layer", "record_no", "field_names", "field_values", "geom"
    )


def shape_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject all shapes to longitude and latitude. Layers without a valid projection are recorded and skipped."""
    deliveries = Deliveries(_read_archives(spark, data_dir))
    Warehouse.scratch(spark).replace("rejected_layers", deliveries.rejections())
    return deliveries.records().select(
        "archive_name", "layer", "record_no", "crs_kind", "geom"
    )


def archive_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected archives and layers with the reason, so counties can be asked to resend them."""
    return Deliveries(_read_archives(spark, data_dir)).rejections()


def delivered_parcel_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted parcel layer using only the shapes, rolls and tracts in the delivered archives."""
    base_study = Study(spark, data_dir)
    study = Study(
        spark,
        data_dir,
        **build_inputs_from_archives(
            base_study.table("source_archives"), base_study.sources
        ),
    )
    return build_parcel_layer(study, Warehouse.scratch(spark)).drop("shape_id", "geom")


def shape_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later deliveries into the stored parcel shapes and return each shape with its merge ``action``."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, delivered = run_in_parallel(
        spark,
        lambda: store_shapes(study.table("parcel_shapes"), study.sources, warehouse),
        lambda: read_delivered_shapes(study.table("source_archives"), study.sources),
    )
    return merge_deliveries(delivered, warehouse).drop("fetched_at", "use_code")


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_archives").select(
        "archive_name", "zip_bytes", "projections"
    )


def _join_residential_records(deliveries: Deliveries, sources: DataFrame) -> DataFrame:
    """Join delivered shapes to their residential roll records, returning one row per matching pair."""
    shapes, records = run_in_parallel(
        sources.sparkSession,
        lambda: deliveries.possible_homes(sources),
        lambda: deliveries.home_records(sources),
    )
    columns = (
        "archive_name",
        "src",
        "record_no",
        "tax_id",
        "use_code",
        "units",
        "file_name",
        "geom",
    )
    return join_all_records(shapes, records, deliveries.roll_key).select(*columns)
