"""Jobs that parse, load and profile county tax rolls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.operators import rolls
from parcelreach.operators.audits import audit_roll_matches
from parcelreach.operators.parcels import identify_shapes
from parcelreach.operators.roll_profiles import (
    count_id_end_offsets,
    infer_layouts,
    extract_known_ids,
)
from parcelreach.plans.study import Study
from parcelreach.sources.merges import upsert
from parcelreach.sources.tables import read_table
from parcelreach.sources.warehouse import Warehouse

# The most common use code. A line that contains it is very likely a data record.
RECORD_MARKER = "A1"


def load_rolls(
    roll_lines: DataFrame, sources: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write residential records to ``roll_records``, overwriting the partition of every county in ``roll_lines``."""
    records = rolls.filter_residential(rolls.roll_records(roll_lines, sources), sources)
    upsert(
        warehouse,
        "roll_records",
        records,
        ["src"],
        cleared=roll_lines.select("src").distinct(),
        partition_by="src",
    )
    return warehouse.read("roll_records")


def roll_tab_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the account, use code and dwelling units from each line of the tab-separated rolls."""
    return rolls.parse_tab_records(read_table(spark, data_dir, "roll_lines"))


def roll_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV rolls, whose id and code columns differ by county."""
    study = Study(spark, data_dir)
    return rolls.parse_csv_records(study.table("roll_lines"), study.sources)


def roll_fixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width rolls."""
    return rolls.parse_fixed_width_records(read_table(spark, data_dir, "roll_lines"))


def roll_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the printed reports, in which an account spans several lines."""
    study = Study(spark, data_dir)
    return rolls.parse_report_records(study.table("roll_lines"), study.sources)


def roll_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the match rate and fan-out of the shape-to-account join for each county with a roll."""
    study = Study(spark, data_dir)
    roll_sources = study.sources.filter("has_roll")
    return audit_roll_matches(
        identify_shapes(study.table("parcel_shapes"), roll_sources),
        study.roll_records,
        roll_sources,
    )


def field_offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the end offsets of known ids in each county's fixed-width rolls. The most frequent marks the id field."""
    study = Study(spark, data_dir)
    fixed_width_lines = study.table("roll_lines").filter(
        F.col("layout").isin(*rolls.FIXED_WIDTH_LAYOUTS)
    )
    return count_id_end_offsets(
        fixed_width_lines,
        extract_known_ids(study.table("parcel_shapes")),
        RECORD_MARKER,
    )


def roll_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer parser settings for every roll file, ignoring its declared layout."""
    study = Study(spark, data_dir)
    return infer_layouts(
        study.table("roll_lines"),
        extract_known_ids(study.table("parcel_shapes"), min_digits=1),
    )
