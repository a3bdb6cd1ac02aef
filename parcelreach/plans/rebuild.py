"""Run the full pipeline, from raw inputs to published reports, in phases that can be skipped or resumed."""

import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelreach.plans.campuses import load_campuses
from parcelreach.plans.census import load_census
from parcelreach.plans.deliveries import load_boundaries
from parcelreach.plans.isochrones import load_isochrones
from parcelreach.plans.parcels import build_parcel_layer
from parcelreach.plans.publishing import analyse, read_published_metrics
from parcelreach.plans.study import Study
from parcelreach.settings import STUDY_MINUTES, get_durations
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import run_in_parallel

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildOptions:
    """Phase selection and settings for a rebuild. Later phases reuse the stored table of a disabled phase."""

    parcels: bool = True
    isochrones: bool = True
    analysis: bool = True
    keep_staging: bool = False
    strict_census: bool = False
    minutes: tuple[int, ...] = (STUDY_MINUTES,)
    # Pass the id of an interrupted run to resume it, skipping the parcel and isochrone phases if already complete.
    run_id: str | None = None

    def __post_init__(self) -> None:
        if self.run_id and not re.fullmatch(r"[\w-]+", self.run_id):
            raise ValueError(
                f"A run id is made of letters, digits, '_' and '-', not {self.run_id!r}."
            )
        if not set(self.minutes) <= set(get_durations(max(self.minutes))):
            raise ValueError(
                f"Durations must be whole steps below the longest, which {self.minutes} are not."
            )


def rebuild(
    study: Study,
    warehouse: Warehouse,
    report_dir: str,
    options: RebuildOptions | None = None,
    boundary_zips: DataFrame | None = None,
) -> None:
    """Reload the settings, campuses, census and any zipped boundaries, and run the enabled phases."""
    options = options or RebuildOptions()
    run_id = options.run_id or uuid.uuid4().hex[:12]
    logger.info("Starting run %s.", run_id)

    def run_phase(name: str, enabled: bool, task: Callable[[], object]) -> None:
        marker = f"runs/{run_id}/{name}.done"
        if not enabled or warehouse.root.has(marker):
            logger.info("Skipping the %s phase.", name)
            return
        start_time = time.monotonic()
        task()
        warehouse.root.add_text(marker, f"{time.monotonic() - start_time:.1f} s\n")
        logger.info(
            "Finished the %s phase in %.1f s.", name, time.monotonic() - start_time
        )

    def load_parcel_data() -> None:
        load_census(
            study.table("tract_shapes"),
            study.table("survey_rows"),
            warehouse,
            options.strict_census,
        )
        run_phase(
            "parcel",
            options.parcels,
            lambda: build_parcel_layer(study, warehouse, options.keep_staging),
        )

    def load_travel_data() -> None:
        warehouse.replace("county_sources", study.sources)
        if boundary_zips is not None:
            load_boundaries(boundary_zips, warehouse)
        campuses = load_campuses(study.table("campus_rows"), warehouse)
        run_phase(
            "isochrone",
            options.isochrones,
            lambda: load_isochrones(
                study.table("isochrone_files"),
                campuses,
                warehouse,
                max(options.minutes),
            ),
        )

    run_in_parallel(study.spark, load_parcel_data, load_travel_data)
    if options.analysis:
        analyse(warehouse, report_dir, options.minutes)
        logger.info("Published the reports in %s.", report_dir)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every phase and return the metrics read back from the published scenario reports."""
    warehouse = Warehouse.scratch(spark)
    rebuild(Study(spark, data_dir), warehouse, warehouse.path("reports"))
    return read_published_metrics(spark, warehouse.path("reports"))
