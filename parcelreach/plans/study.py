"""Derived tables shared by most jobs."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import parcels, rolls
from parcelreach.operators.access import build_reach_index
from parcelreach.operators.campuses import CAMPUS_COLUMNS, clean_campuses
from parcelreach.operators.census import apportion_population, attach_measures
from parcelreach.operators.isochrones import (
    join_campus_polygons,
    filter_preferred_files,
    load_valid_polygons,
)
from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.settings import STUDY_MINUTES, TRAVEL_MODES
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel

Result = TypeVar("Result")


class Study:
    """Raw inputs and the tables derived from them. Each derived table is computed once, on first access.

    Inputs are the Parquet tables in ``data_dir``. Override any of them by passing a DataFrame as a keyword argument
    named after the table, for example from a reader in ``parcelreach.sources.raw_files``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **inputs: DataFrame
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._inputs = inputs

    def table(self, name: str) -> DataFrame:
        """Return a raw input table by name."""
        if name in self._inputs:
            return self._inputs[name]
        if self._data_dir is None:
            raise ValueError(
                f"The input {name!r} is needed: pass it, or a folder that holds it."
            )
        return read_table(self.spark, self._data_dir, name)

    @cached_property
    def sources(self) -> DataFrame:
        """The source configuration of each county."""
        return self.table("county_sources")

    @cached_property
    def active_counties(self) -> list[str]:
        """The names of the counties to load."""
        return [src for (src,) in self.sources.filter("active").select("src").collect()]

    @cached_property
    def campuses(self) -> DataFrame:
        """The cleaned campus list, with typed columns."""
        return clean_campuses(self.table("campus_rows")).select(*CAMPUS_COLUMNS)

    @cached_property
    def census(self) -> DataFrame:
        """The tracts with their census measures, without geometry."""
        return checkpoint(
            attach_measures(self.table("tract_shapes"), self.table("survey_rows")).drop(
                "geom"
            )
        )

    @cached_property
    def roll_records(self) -> DataFrame:
        """The parsed records of all tax rolls."""
        return rolls.roll_records(self.table("roll_lines"), self.sources)

    @cached_property
    def active_records(self) -> DataFrame:
        """The records of the active counties' tax rolls. The other counties' rolls aren't parsed."""
        return rolls.roll_records(
            self.table("roll_lines").filter(F.col("src").isin(self.active_counties)),
            self.sources,
        )

    @cached_property
    def residential_records(self) -> DataFrame:
        """The residential subset of ``active_records``."""
        return rolls.filter_residential(self.active_records, self.sources)

    @cached_property
    def active_shapes(self) -> DataFrame:
        """The shapes of the active counties, with their tax ids."""
        return parcels.identify_shapes(
            self.table("parcel_shapes"), self.sources.filter("active")
        )

    @cached_property
    def home_outlines(self) -> DataFrame:
        """The ``geom`` of each potentially residential ``shape_id``, for joining geometry back onto parcels."""
        return parcels.possible_homes(self.active_shapes).select("shape_id", "geom")

    @cached_property
    def tracts(self) -> PolygonIndex:
        """The spatial index of the tract polygons."""
        return parcels.build_tract_index(self.table("tract_shapes"))

    @cached_property
    def homes(self) -> DataFrame:
        """The deduplicated residential parcels that have a centroid and aren't oversize, with their ``tract``."""

        def build_valid_homes() -> DataFrame:
            deduplicated = parcels.build_distinct_parcels(
                self.active_shapes, parcels.get_first_records(self.residential_records)
            )
            with_centroid = deduplicated.filter("x IS NOT NULL")
            return parcels.drop_oversize(with_centroid).select(
                "shape_id", "use_code", "units", "area", "x", "y"
            )

        homes, tracts = run_in_parallel(
            self.spark, build_valid_homes, lambda: self.tracts
        )
        return checkpoint(parcels.assign_tracts(homes, tracts).drop("tracts_touched"))

    @cached_property
    def parcels(self) -> DataFrame:
        """The ``homes`` with their area weight ``tract_pct``."""
        return checkpoint(parcels.with_area_weights(self.homes))

    @cached_property
    def residents(self) -> DataFrame:
        """The parcels that have a tract, with their apportioned share of its population."""
        return apportion_population(
            *run_in_parallel(self.spark, lambda: self.parcels, lambda: self.census)
        )

    def polygons(
        self,
        minutes: Sequence[int] = (STUDY_MINUTES,),
        modes: Sequence[str] = TRAVEL_MODES,
    ) -> DataFrame:
        """Load the preferred providers' polygons, one per combination of campus ids, mode and duration."""
        return load_valid_polygons(
            filter_preferred_files(self.table("isochrone_files"), minutes, modes)
        )

    def isochrones(
        self,
        minutes: Sequence[int] = (STUDY_MINUTES,),
        modes: Sequence[str] = TRAVEL_MODES,
    ) -> DataFrame:
        """Join campus rows to their polygons, returning one row per pair."""
        return join_campus_polygons(self.campuses, self.polygons(minutes, modes))

    def reach(
        self,
        *group_cols: str,
        minutes: Sequence[int] = (STUDY_MINUTES,),
        modes: Sequence[str] = TRAVEL_MODES,
    ) -> PolygonIndex:
        """Build a spatial index of the campuses' polygons with the columns ``group_cols``."""
        return build_reach_index(self.isochrones(minutes, modes), *group_cols)

    def homes_and(self, task: Callable[[], Result]) -> tuple[DataFrame, Result]:
        """Compute ``homes`` and an independent ``task`` in parallel, and return both results."""
        return tuple(run_in_parallel(self.spark, lambda: self.homes, task))

    def residents_and(self, task: Callable[[], Result]) -> tuple[DataFrame, Result]:
        """Compute ``residents`` and an independent ``task`` in parallel, and return both results."""
        return tuple(run_in_parallel(self.spark, lambda: self.residents, task))


class StoredStudy(Study):
    """A study backed by the warehouse tables that the load phases wrote. It needs no raw input."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self.sources = warehouse.read("county_sources")
        self.campuses = warehouse.read("campuses").select(*CAMPUS_COLUMNS)
        self.census = warehouse.read("census").drop("geom")
        self.homes = self.parcels = read_stored_parcels(warehouse).drop("geom")
        self._polygons = warehouse.read("isochrones")
        self._warehouse = warehouse

    def polygons(
        self,
        minutes: Sequence[int] = (STUDY_MINUTES,),
        modes: Sequence[str] = TRAVEL_MODES,
    ) -> DataFrame:
        """Return the matching stored polygons. Raise if a duration was never loaded, as it would look like no access."""
        if missing_minutes := [
            duration
            for duration in minutes
            if not self._warehouse.root.has(_loaded_marker_path(duration))
        ]:
            raise ValueError(
                f"No polygons were loaded for {missing_minutes} minutes: run the isochrone phase for them first."
            )
        return self._polygons.filter(
            F.col("travel_minutes").isin(*minutes) & F.col("travel_mode").isin(*modes)
        )


def read_stored_parcels(warehouse: Warehouse) -> DataFrame:
    """Read the stored parcels that have a centroid, renaming its columns to ``x`` and ``y``."""
    return (
        warehouse.read("parcels")
        .withColumnsRenamed({"ctr_x": "x", "ctr_y": "y"})
        .filter("x IS NOT NULL")
    )


def record_loaded_minutes(warehouse: Warehouse, minutes: Sequence[int]) -> None:
    """Write a marker that the polygon load is complete for each duration, even if it has no polygons."""
    for marker in map(_loaded_marker_path, minutes):
        if not warehouse.root.has(marker):
            warehouse.root.add_text(marker, "")


def _loaded_marker_path(minutes: int) -> str:
    return f"loaded_minutes/{minutes}.done"
