"""The command line: run the study, keep its tables current, or answer one question about it."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelreach import plans
from parcelreach.plans import deliveries
from parcelreach.plans.expansion import add_counties
from parcelreach.plans.exports import export_parcel_layer, publish_directory
from parcelreach.plans.isochrones import harvest_isochrones, plan_requests
from parcelreach.plans.layer_audit import audit_layer
from parcelreach.plans.layers import read_staged_layer, stage_layers
from parcelreach.plans.maps import publish_tiles
from parcelreach.plans.publishing import make_reports_cumulative, analyse
from parcelreach.plans.rebuild import RebuildOptions, rebuild
from parcelreach.plans.reports import check_duplicates, check_growth
from parcelreach.plans.study import Study
from parcelreach.plans.upkeep import preview_update, refresh_reports, update_layer
from parcelreach.plans.windows import read_window, store_by_cell
from parcelreach.session import build_session
from parcelreach.settings import STUDY_MINUTES
from parcelreach.sources import raw_files
from parcelreach.sources.tables import stream_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.streaming import parcels, replies
from parcelreach.workspace import create_local_df, snapshot

PHASES = ("parcels", "isochrones", "analysis")

# Each stream's input table and job, and whether the job needs the study's other inputs.
STREAMS = {
    "requests": ("provider_responses", replies.track_requests, False),
    "provider-health": ("provider_responses", replies.track_provider_health, False),
    "retry-sessions": ("provider_responses", replies.track_retry_sessions, False),
    "accounts": ("roll_lines", parcels.track_accounts, True),
    "parcels": ("parcel_shapes", parcels.track_parcels, True),
    "deliveries": ("source_archives", parcels.track_deliveries, True),
    "access": ("isochrone_files", parcels.track_access, True),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Runs one command."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelreach").setLevel(logging.INFO)
    if given.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        given.run(SparkSession.getActiveSession() or build_session(), given)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function in ``parcelreach.plans`` that needs only a session and the folder of input tables."""
    modules = (
        importlib.import_module(found.name)
        for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    functions = dict(
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in sorted(functions.items())
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    inputs, warehouse, reports, minutes, output, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    inputs.add_argument(
        "--data",
        help="folder of Parquet input tables; the next options replace some of them",
    )
    inputs.add_argument("--sources-csv", help="county settings")
    inputs.add_argument("--campus-csv", help="campus list")
    inputs.add_argument("--survey-csv", help="census survey")
    inputs.add_argument("--polygons", help="folder of GeoJSON travel-time polygons")
    inputs.add_argument(
        "--zips",
        nargs=2,
        metavar=("FOLDER", "MANIFEST"),
        help="zipped layers and tax rolls",
    )
    inputs.add_argument(
        "--downloads-csv",
        help="per county, the layer to load from its zips and its zipped roll files",
    )
    inputs.add_argument(
        "--rolls",
        nargs=2,
        metavar=("FOLDER", "MANIFEST"),
        help="tax rolls as text files",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    reports.add_argument(
        "--reports", required=True, help="folder of the published reports"
    )
    output.add_argument("--output", required=True, help="folder to write to")
    result.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    minutes.add_argument(
        "--minutes",
        type=int,
        nargs="+",
        default=[STUDY_MINUTES],
        help="travel times to report",
    )

    parser = argparse.ArgumentParser(prog="parcelreach", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=shared,
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        return added

    whole = command(_rebuild, inputs, warehouse, reports, minutes)
    whole.add_argument(
        "--skip", nargs="+", choices=PHASES, default=[], help="phases to leave out"
    )
    whole.add_argument(
        "--run-id", help="name of this run; give it again to resume after a stop"
    )
    whole.add_argument(
        "--keep-staging",
        action="store_true",
        help="store each county's shapes and roll records",
    )
    whole.add_argument(
        "--strict-census",
        action="store_true",
        help="stop if the survey repeats a tract",
    )
    command(_publish, warehouse, reports, minutes)
    command(_check, reports)
    command(_accumulate, warehouse, reports)
    command(_requests, inputs, warehouse)
    command(_harvest, inputs, warehouse, output)
    for load in (_boundaries, _ingest, _merge, _stage, _index):
        command(load, inputs, warehouse)
    expand = command(_expand, inputs, warehouse)
    expand.add_argument(
        "--reload",
        nargs="+",
        default=[],
        metavar="COUNTY",
        help="stored counties to load anew",
    )
    refresh = command(_refresh, inputs, warehouse)
    refresh.add_argument(
        "--withdraw",
        nargs="+",
        default=[],
        metavar="COUNTY",
        help="counties to take out",
    )
    refresh.add_argument(
        "--reports",
        help="folder of the published reports; without it only the layer is updated",
    )
    refresh.add_argument(
        "--dry-run",
        action="store_true",
        help="only show what would become of each county's parcels",
    )
    refresh.add_argument(
        "--max-loss",
        type=float,
        metavar="SHARE",
        help="stop if a county would lose more than this",
    )
    command(_audit, warehouse)
    layer = command(_layer, warehouse, result)
    layer.add_argument("archive", help="name of the zip")
    layer.add_argument("layer", help="name of the .shp in it")
    command(_window, warehouse, result).add_argument(
        "box", type=float, nargs=4, help="west, south, east and north"
    )
    tiles = command(_tiles, warehouse, output)
    tiles.add_argument(
        "--minutes", type=int, default=STUDY_MINUTES, help="travel time to show"
    )
    command(_export, warehouse, output)
    command(_directory, warehouse, output)
    stream = command(_stream, inputs, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the Parquet files arrive"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    query = command(_query, result)
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    query.add_argument("--data", required=True, help="folder of Parquet input tables")
    commands.add_parser("list", help="List the queries.")
    return parser


def _read_zip_archives(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if not given.zips:
        return Study(spark, given.data).table("source_archives").drop("projections")
    return raw_files.read_archive_folder(
        spark, given.zips[0], raw_files.read_csv(spark, given.zips[1])
    )


def _read_download_settings(
    spark: SparkSession, given: argparse.Namespace
) -> DataFrame | None:
    return (
        raw_files.read_csv(spark, given.downloads_csv).replace("", None)
        if given.downloads_csv
        else None
    )


def _study(spark: SparkSession, given: argparse.Namespace, unzip: bool = True) -> Study:
    readers = {
        "county_sources": (raw_files.read_sources_csv, given.sources_csv),
        "campus_rows": (raw_files.read_campus_csv, given.campus_csv),
        "survey_rows": (raw_files.read_csv, given.survey_csv),
        "isochrone_files": (raw_files.read_isochrone_folder, given.polygons),
    }
    inputs = {name: read(spark, path) for name, (read, path) in readers.items() if path}
    if given.zips and unzip:
        sources = Study(spark, given.data, **inputs).sources
        inputs |= deliveries.build_inputs_from_archives(
            _read_zip_archives(spark, given),
            sources,
            _read_download_settings(spark, given),
        )
    if given.rolls:
        inputs["roll_lines"] = raw_files.read_roll_files(
            spark, given.rolls[0], raw_files.read_csv(spark, given.rolls[1])
        )
    return Study(spark, given.data, **inputs)


def _rebuild(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the study from raw inputs to published reports."""
    options = RebuildOptions(
        **{phase: phase not in given.skip for phase in PHASES},
        keep_staging=given.keep_staging,
        strict_census=given.strict_census,
        minutes=tuple(given.minutes),
        run_id=given.run_id,
    )
    boundary_zips = _read_zip_archives(spark, given) if given.zips else None
    rebuild(
        _study(spark, given),
        Warehouse(spark, given.warehouse),
        given.reports,
        options,
        boundary_zips,
    )


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Count the campuses in reach and publish the reports again, from the stored tables."""
    analyse(Warehouse(spark, given.warehouse), given.reports, given.minutes)


def _check(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show published reports that are incomplete, shrink as the time grows, or equal another."""
    check_growth(spark, given.reports).filter("NOT passed").show(truncate=False)
    check_duplicates(spark, given.reports).filter("file_name != first_file").show(
        truncate=False
    )


def _accumulate(spark: SparkSession, given: argparse.Namespace) -> None:
    """Rewrite population files that hold 'exactly k campuses' to 'k or more'."""
    make_reports_cumulative(given.reports, Warehouse(spark, given.warehouse))


def _requests(spark: SparkSession, given: argparse.Namespace) -> None:
    """Store the polygon requests that are still to be made."""
    study = _study(spark, given)
    plan_requests(
        study.table("campus_rows"),
        study.table("isochrone_files"),
        Warehouse(spark, given.warehouse),
    )


def _harvest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Turn logged provider replies into polygon files."""
    study = _study(spark, given)
    warehouse = Warehouse(spark, given.warehouse)
    harvest_isochrones(
        study.table("provider_responses"),
        study.table("isochrone_files"),
        given.output,
        warehouse,
    )


def _boundaries(spark: SparkSession, given: argparse.Namespace) -> None:
    """Replace the stored tract and county boundaries by those in the zips."""
    deliveries.load_boundaries(
        _read_zip_archives(spark, given), Warehouse(spark, given.warehouse)
    )


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Store the residential parcels in the counties' zips, with the rolls inside them or in zips of their own."""
    sources = _study(spark, given, unzip=False).sources
    warehouse = Warehouse(spark, given.warehouse)
    if given.downloads_csv:
        deliveries.load_downloads(
            _read_zip_archives(spark, given),
            sources,
            _read_download_settings(spark, given),
            warehouse,
        )
    else:
        deliveries.ingest_archives(_read_zip_archives(spark, given), sources, warehouse)


def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge later deliveries into the stored shapes, which the first run takes from the input table."""
    study = _study(spark, given, unzip=False)
    warehouse = Warehouse(spark, given.warehouse)
    if not warehouse.has("shapes"):
        deliveries.store_shapes(study.table("parcel_shapes"), study.sources, warehouse)
    deliveries.merge_deliveries(
        deliveries.read_delivered_shapes(
            _read_zip_archives(spark, given), study.sources
        ),
        warehouse,
    )


def _expand(spark: SparkSession, given: argparse.Namespace) -> None:
    """Add the newly activated counties to the stored parcel layer, and load named ones anew."""
    changes = add_counties(
        _study(spark, given), Warehouse(spark, given.warehouse), given.reload
    )
    changes.groupBy("src", "change").count().show()


def _refresh(spark: SparkSession, given: argparse.Namespace) -> None:
    """Carry later deliveries and withdrawn counties into the stored layer, its counts and the reports."""
    warehouse = Warehouse(spark, given.warehouse)
    archives = _read_zip_archives(spark, given) if given.zips or given.data else None
    withdrawn = create_local_df(spark, [(src,) for src in given.withdraw], "src string")
    sources = warehouse.read("county_sources")
    change = (archives, withdrawn, _read_download_settings(spark, given))
    if given.dry_run:
        counties = preview_update(warehouse, sources, *change)
        counties.orderBy("src").show(counties.count(), truncate=False)
    elif given.reports:
        refresh_reports(warehouse, given.reports, *change, given.max_loss)
    else:
        update_layer(warehouse, sources, *change, given.max_loss)


def _audit(spark: SparkSession, given: argparse.Namespace) -> None:
    """Check the stored parcel layer against its own rules, and fail if any row breaks one."""
    broken = snapshot(
        audit_layer(Warehouse(spark, given.warehouse)).filter("faults > 0")
    )
    if rows := broken.count():
        broken.orderBy("rule", "src").show(rows, truncate=False)
        raise SystemExit("The stored parcel layer breaks its rules: rebuild it.")


def _stage(spark: SparkSession, given: argparse.Namespace) -> None:
    """Store the zips' layers with all their attributes, and show the catalogue of their fields."""
    stage_layers(
        _read_zip_archives(spark, given), Warehouse(spark, given.warehouse)
    ).drop("prj").show(truncate=False)


def _layer(spark: SparkSession, given: argparse.Namespace) -> None:
    """Read one staged layer with its own typed columns."""
    _write_or_show(
        read_staged_layer(
            Warehouse(spark, given.warehouse), given.archive, given.layer
        ),
        given,
    )


def _index(spark: SparkSession, given: argparse.Namespace) -> None:
    """Store the parcel shapes by map cell, with an index of extents."""
    store_by_cell(
        _study(spark, given).table("parcel_shapes"), Warehouse(spark, given.warehouse)
    )


def _window(spark: SparkSession, given: argparse.Namespace) -> None:
    """Read the indexed shapes in a map window."""
    _write_or_show(read_window(Warehouse(spark, given.warehouse), *given.box), given)


def _tiles(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish map tiles of the stored parcels and their access."""
    publish_tiles(Warehouse(spark, given.warehouse), given.output, given.minutes)


def _export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export the stored parcels with every scenario's count as GeoParquet."""
    export_parcel_layer(Warehouse(spark, given.warehouse), given.output)


def _directory(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the stored campuses with their tract and county as CSV."""
    publish_directory(Warehouse(spark, given.warehouse), given.output)


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Keep a stored table current while files land."""
    table, track, needs_study = STREAMS[given.name]
    context = [_study(spark, given)] if needs_study else []
    rows = stream_table(spark, given.landing, table)
    track(
        rows, *context, Warehouse(spark, given.warehouse), given.interval
    ).awaitTermination()


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run one query over the input tables."""
    _write_or_show(get_named_queries()[given.name](spark, given.data), given)


def _write_or_show(result: DataFrame, given: argparse.Namespace) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()
