"""Jobs that publish reports and run data quality checks on the published files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators.audits import (
    find_duplicate_reports,
    check_report_monotonicity,
)
from parcelreach.operators.reports import (
    POPULATION_FAMILY,
    build_family_table,
    with_measure_names,
)
from parcelreach.plans.publishing import (
    Analysis,
    make_reports_cumulative,
    analyse,
    publish,
)
from parcelreach.plans.rebuild import RebuildOptions, rebuild
from parcelreach.plans.study import Study
from parcelreach.sources.report_files import (
    INDEX_FILE,
    read_report_lines,
    with_scenario,
)
from parcelreach.sources.warehouse import Warehouse
from parcelreach.workspace import materialize_with_metrics, new_scratch_path

GROWTH_MINUTES = (30, 45, 60)

logger = logging.getLogger(__name__)


def population_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each group's working-age population that can reach at least k campuses, by scenario."""
    return _build_family_report(Study(spark, data_dir), POPULATION_FAMILY)


def poverty_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the population distribution across income-to-poverty bands, by scenario and reachable campus count."""
    return _build_family_report(Study(spark, data_dir), "econ")


def attainment_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's degree holders as a share of all adults, by scenario and reachable campus count."""
    return _build_family_report(Study(spark, data_dir), "attainment")


def institution_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the working-age population within 30 minutes of each institution by travel mode, with regional totals."""
    return Analysis(Study(spark, data_dir)).write_institutions(
        new_scratch_path(spark, "reports")
    )


def analysis_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the study's tables, publish reports using only those tables, and summarize each file in the index."""
    warehouse = Warehouse.scratch(spark)
    report_dir = warehouse.path("reports")
    rebuild(
        Study(spark, data_dir), warehouse, report_dir, RebuildOptions(analysis=False)
    )
    analyse(warehouse, report_dir)

    lines = read_report_lines(spark, report_dir)
    index = lines.filter(f"file_name = '{INDEX_FILE}'").selectExpr(
        "fields[0] AS file_name", "line_no AS index_line"
    )
    agg_exprs = (
        "count(*) AS data_rows",
        "min_by(fields[0], line_no) AS first_key",
        "max_by(fields[0], line_no) AS last_key",
    )
    file_stats = (
        lines.filter("line_no > 1").groupBy("file_name").agg(*map(F.expr, agg_exprs))
    )
    return index.join(file_stats, "file_name", "left").fillna({"data_rows": 0})


def population_report_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the population files for exactly k campuses, make them cumulative in place, and return both forms."""
    warehouse = Warehouse.scratch(spark)
    report_dir = warehouse.path("reports")
    Analysis(Study(spark, data_dir)).write_scenarios(
        report_dir, [POPULATION_FAMILY], accumulate=False
    )
    unpivot_expr = "inline(arrays_zip(measures, exact, cells)) AS (measure, exact_share, at_least_share)"
    return with_measure_names(
        make_reports_cumulative(report_dir, warehouse)
    ).selectExpr("scenario", "institution_count", unpivot_expr)


def report_growth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report exists for 30, 45 and 60 minutes and loses no rows as travel time increases."""
    report_dir = new_scratch_path(spark, "reports")
    Analysis(Study(spark, data_dir), GROWTH_MINUTES).write_scenarios(report_dir)
    return check_growth(spark, report_dir)


def report_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published files with identical content, which suggests that two scenarios were treated as the same."""
    report_dir = new_scratch_path(spark, "reports")
    publish(Study(spark, data_dir), report_dir)
    return check_duplicates(spark, report_dir)


def check_growth(spark: SparkSession, report_dir: str) -> DataFrame:
    """Run the monotonicity check on the published reports in ``report_dir``."""
    return check_report_monotonicity(
        with_scenario(read_report_lines(spark, report_dir, "*.tsv")), GROWTH_MINUTES
    )


def check_duplicates(spark: SparkSession, report_dir: str) -> DataFrame:
    """Check the published files in ``report_dir`` for duplicates, and log the total and distinct file counts."""
    lines = read_report_lines(spark, report_dir).filter(f"file_name != '{INDEX_FILE}'")
    files, metrics = materialize_with_metrics(
        find_duplicate_reports(lines),
        files="count(*)",
        contents="count_if(file_name = first_file)",
    )
    logger.info(
        "%d report files have %d distinct contents.",
        metrics["files"],
        metrics["contents"],
    )
    return files


def _build_family_report(study: Study, family: str) -> DataFrame:
    reports = Analysis(study).write_scenarios(
        new_scratch_path(study.spark, "reports"), [family]
    )
    return build_family_table(reports, family)
