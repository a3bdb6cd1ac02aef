"""Read and write published reports: one sorted TSV file per report, plus an index file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators.reports import (
    REPORT_FAMILIES,
    POPULATION_FAMILY,
    RATIO_DECIMALS,
    with_measure_names,
)
from parcelreach.settings import TRAVEL_MODES, WORKING_AGE
from parcelreach.sources.files import Folder, read_lines, write_files

INDEX_FILE = "index.txt"
INSTITUTION_FILE = "institution_pop.tsv"
INSTITUTION_HEADER = ("opeid8", "mode", "provider", "time", *WORKING_AGE)

# Sector codes come from free text, so these characters are percent-encoded in file names.
_UNSAFE_NAME_CHARS = r"[%/\\:\p{Cntrl}]"
_SCENARIO_FILE_PATTERN = rf"(?s)^({'|'.join(REPORT_FAMILIES)})_(.+_[0-9]+)\.tsv\z"


def scenario_file_name() -> Column:
    """Build the report file name from the ``family`` and ``scenario`` columns."""
    escaped = f"""if(scenario RLIKE r'{_UNSAFE_NAME_CHARS}',
        array_join(transform(split(scenario, ''), c -> if(c RLIKE r'{_UNSAFE_NAME_CHARS}', url_encode(c), c)), ''),
        scenario)"""
    return F.expr(f"family || '_' || {escaped} || '.tsv'")


def format_scenario_lines(reports_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Format scenario reports as TSV lines. ``files_df`` lists every ``family`` and ``scenario``, even empty ones."""
    cell_sql = f"if(family = '{POPULATION_FAMILY}' OR cell IS NULL, string(cell), format_string('%.{RATIO_DECIMALS}f', cell))"
    data_df = reports_df.selectExpr(
        "family",
        "scenario",
        "array(1L, institution_count) AS position",
        f"institution_count || '\\t' || array_join(transform(cells, cell -> {cell_sql}), '\\t', '') AS line",
    )
    headers_df = with_measure_names(files_df).selectExpr(
        "family",
        "scenario",
        "array(0L) AS position",
        "concat_ws('\\t', 'institution_count', measures) AS line",
    )
    return headers_df.union(data_df).select(
        scenario_file_name().alias("file_name"), "position", "line"
    )


def list_scenario_files(
    grid_df: DataFrame, families: Sequence[str] = tuple(REPORT_FAMILIES)
) -> DataFrame:
    """Return the ``family`` and ``scenario`` of every report file for a scenario grid."""
    return grid_df.select(F.explode(F.lit(list(families))).alias("family"), "scenario")


def format_institution_lines(report_df: DataFrame) -> DataFrame:
    """Format the institution report as TSV lines: totals first, then by numeric institution ID, mode and duration."""
    columns = ("opeid8", "travel_mode", "provider", "travel_minutes", *WORKING_AGE)
    sort_key = f"array(1L, try_cast(opeid8 AS bigint), array_position(array{TRAVEL_MODES}, travel_mode), travel_minutes)"
    cells_sql = ", ".join(f"string({name})" for name in columns)
    header_df = report_df.sparkSession.sql(
        f"SELECT array(0L) AS position, concat_ws('\\t', array{INSTITUTION_HEADER}) AS line"
    )
    lines_df = header_df.union(
        report_df.selectExpr(sort_key, f"array_join(array({cells_sql}), '\\t', '')")
    )
    return lines_df.selectExpr(f"'{INSTITUTION_FILE}' AS file_name", "position", "line")


def write_index(files_df: DataFrame, folder: str) -> None:
    """Write an index of the files from ``list_scenario_files`` and the institution report, in code-point order.

    Call this last, since the index marks the run as complete.
    """
    names_df = files_df.sparkSession.sql(f"SELECT '{INSTITUTION_FILE}' AS line").union(
        files_df.select(scenario_file_name())
    )
    write_files(
        names_df.selectExpr(f"'{INDEX_FILE}' AS file_name", "line AS position", "line"),
        folder,
    )


def read_report_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read the published files as rows of ``file_name``, ``line_no`` and a ``fields`` array.

    If the folder has an index, only the index and the files it lists are included.
    """
    lines_df = read_lines(spark, folder, glob)
    root = Folder(spark, folder)
    if root.has(INDEX_FILE):
        index_df = spark.read.text(f"{root.pattern}/{INDEX_FILE}").union(
            spark.sql(f"SELECT '{INDEX_FILE}'")
        )
        lines_df = lines_df.join(index_df.toDF("file_name"), "file_name", "left_semi")
    return lines_df.selectExpr(
        "file_name", "line_no", "split(string(line), '\\t') AS fields"
    )


def with_scenario(files_df: DataFrame) -> DataFrame:
    """Filter to scenario report files and add the ``family`` and ``scenario`` parsed from ``file_name``."""
    scenario_sql = f"regexp_extract(file_name, r'{_SCENARIO_FILE_PATTERN}', 2)"
    return files_df.selectExpr(
        "*",
        f"regexp_extract(file_name, r'{_SCENARIO_FILE_PATTERN}', 1) AS family",
        f"coalesce(try_url_decode(replace({scenario_sql}, '+', '%2B')), {scenario_sql}) AS scenario",
    ).filter("family != ''")


def parse_reports(lines_df: DataFrame) -> DataFrame:
    """Parse scenario report lines into the common report schema, skipping headers, footers and other short lines."""
    rows_df = with_measure_names(with_scenario(lines_df)).filter(
        "size(fields) > size(measures)"
    )
    return rows_df.selectExpr(
        "family",
        "scenario",
        "try_cast(fields[0] AS bigint) AS institution_count",
        "transform(slice(fields, 2, size(measures)), field -> try_cast(field AS double)) AS cells",
    ).filter("institution_count IS NOT NULL")
