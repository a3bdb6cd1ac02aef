"""Write the report files from raw inputs or stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators.census import region_totals
from parcelreach.operators.reports import (
    REPORT_FAMILIES,
    POPULATION_FAMILY,
    to_cumulative_reports,
    compute_institution_population,
    build_scenario_reports,
    with_measure_names,
)
from parcelreach.plans.access_counts import count_campuses, update_counts
from parcelreach.plans.study import StoredStudy, Study
from parcelreach.settings import STUDY_MINUTES
from parcelreach.sources import report_files
from parcelreach.sources.files import write_files
from parcelreach.sources.merges import upsert
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import checkpoint, run_in_parallel


class Analysis:
    """Builds a study's reports for the given travel times, using the counts stored in ``warehouse`` if provided."""

    def __init__(
        self,
        study: Study,
        minutes: Sequence[int] = (STUDY_MINUTES,),
        warehouse: Warehouse | None = None,
    ):
        self._study = study
        self._minutes = minutes
        self._reach, census = run_in_parallel(
            study.spark,
            lambda: (
                update_counts(study, warehouse, minutes)
                if warehouse
                else count_campuses(study, minutes)
            ),
            lambda: study.census,
        )
        self.grid = self._reach.grid
        self._totals = region_totals(census, study.sources)

    def exact_reports(
        self, families: Sequence[str] = tuple(REPORT_FAMILIES)
    ) -> DataFrame:
        """Build the non-cumulative scenario reports, by exact campus count."""
        reach = self._reach
        return build_scenario_reports(
            reach.parcels,
            reach.counts,
            self._study.census,
            self._totals,
            self.grid,
            families,
        )

    def institution_report(self) -> DataFrame:
        """Compute the population within reach of each institution."""
        study = self._study
        weights = self._reach.catchments
        return compute_institution_population(
            weights, study.census, study.campuses, self._totals, self._minutes
        )

    def write_scenarios(
        self,
        report_dir: str,
        families: Sequence[str] = tuple(REPORT_FAMILIES),
        accumulate: bool = True,
    ) -> DataFrame:
        """Write one file per family and scenario, and return their rows.

        Population shares are made cumulative before the write, so a rerun can't accumulate them twice.
        """
        exact = self.exact_reports(families)
        reports = checkpoint(to_cumulative_reports(exact) if accumulate else exact)
        write_files(
            report_files.format_scenario_lines(
                reports, report_files.list_scenario_files(self.grid, families)
            ),
            report_dir,
        )
        return reports

    def write_institutions(self, report_dir: str) -> DataFrame:
        """Write the institution report and return its rows."""
        report = checkpoint(self.institution_report())
        write_files(report_files.format_institution_lines(report), report_dir)
        return report


def publish(
    study: Study,
    report_dir: str,
    minutes: Sequence[int] = (STUDY_MINUTES,),
    warehouse: Warehouse | None = None,
) -> None:
    """Write all reports to ``report_dir``, overwriting files of the same name, then write an index of those reports.

    Other files are left in place and may include stale reports for removed scenarios, so readers should use the index.
    """
    analysis = Analysis(study, minutes, warehouse=warehouse)
    run_in_parallel(
        study.spark,
        lambda: analysis.write_scenarios(report_dir),
        lambda: analysis.write_institutions(report_dir),
    )
    report_files.write_index(
        report_files.list_scenario_files(analysis.grid), report_dir
    )


def analyse(
    warehouse: Warehouse, report_dir: str, minutes: Sequence[int] = (STUDY_MINUTES,)
) -> None:
    """Run the analysis phase using only stored tables: update the stored counts and publish their reports."""
    publish(StoredStudy(warehouse), report_dir, minutes, warehouse)


def read_published_metrics(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the published scenario reports as one ``value`` per family, scenario, campus count and ``measure``."""
    reports = with_measure_names(
        report_files.parse_reports(
            report_files.read_report_lines(spark, report_dir, "*.tsv")
        )
    )
    unpivot_expr = "inline(arrays_zip(measures, cells)) AS (measure, value)"
    return reports.selectExpr("family", "scenario", "institution_count", unpivot_expr)


def make_reports_cumulative(report_dir: str, warehouse: Warehouse) -> DataFrame:
    """Convert the population files in ``report_dir`` in place from 'exactly k campuses' to 'k or more'.

    Both forms are upserted into ``accumulated_reports`` before any file is modified. Files that already match their
    stored cumulative form are skipped, so reruns and resumed runs are idempotent. Returns that table, with the
    ``exact`` values and cumulative ``cells`` for each ``scenario`` and ``institution_count``.
    """
    table = "accumulated_reports"

    def compute_digests(reports: DataFrame) -> DataFrame:
        return reports.groupBy("scenario").agg(
            F.expr("bit_xor(xxhash64(institution_count, string(cells))) AS digest")
        )

    pending = report_files.parse_reports(
        report_files.read_report_lines(
            warehouse.spark, report_dir, f"{POPULATION_FAMILY}_*.tsv"
        )
    )
    if warehouse.has(table):
        pending = pending.join(
            compute_digests(pending).intersect(compute_digests(warehouse.read(table))),
            "scenario",
            "left_anti",
        )
    cumulative = checkpoint(
        to_cumulative_reports(pending.withColumn("exact", F.col("cells")))
    )
    upsert(warehouse, table, cumulative, ["scenario"])
    write_files(
        report_files.format_scenario_lines(
            cumulative, cumulative.select("family", "scenario").distinct()
        ),
        report_dir,
    )
    return warehouse.read(table)
