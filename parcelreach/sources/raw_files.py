"""Readers for raw input files: CSV lists, tax roll text files, GeoJSON folders and zip archives.

Each reader returns the columns of the matching table in ``parcelreach.schemas``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelreach.functions.evaluation import expand_struct_once
from parcelreach.functions.geojson import to_feature
from parcelreach.functions.text import decode_text, null_if_empty
from parcelreach.operators.skew import spread, with_row_number
from parcelreach.schemas import INPUT_SCHEMAS
from parcelreach.sources.csv_records import read_csv_records
from parcelreach.sources.files import Folder, read_lines, write_files
from parcelreach.sources.listing import read_files, with_content
from parcelreach.workspace import snapshot

# Tab-separated rolls are encoded in Windows-1252; all others are UTF-8.
ROLL_IS_UTF8 = "NOT startswith(layout, 'tab')"
WHOLE_CSV_BYTES = 128 << 20

_GEOJSON = "make_valid_utf8(string(content)) AS geojson"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing spaces with underscores."""
    return df.toDF(*(name.strip().lower().replace(" ", "_") for name in df.columns))


def read_csv(
    spark: SparkSession,
    path: str,
    row_number: str | None = None,
    whole_bytes: int = WHOLE_CSV_BYTES,
) -> DataFrame:
    """Read CSV files with a header as string columns. Quotes are escaped by doubling, and quoted fields may span lines.

    Spark reads each multiline CSV file in a single task. If the total size exceeds ``whole_bytes``, the files are split
    into blocks instead, with identical results. If ``row_number`` names a column missing from the files, it is added
    as a 1-based row number in file order.
    """
    # Set lineSep explicitly, since CRLF auto-detection would also rewrite line breaks inside fields.
    df = normalize_headers(
        spark.read.csv(path, header=True, escape='"', multiLine=True, lineSep="\n")
    )
    columns = df.columns
    is_split = (
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        > whole_bytes
    )
    if is_split:
        parsed_record = F.from_csv("record", F.lit(df.schema.toDDL()), {"escape": '"'})
        df = read_csv_records(spark, path).select(
            F.col("place").alias("_place"), expand_struct_once(parsed_record)
        )
    first, last = (f"`{columns[i]}`" for i in (0, -1))
    df = df.filter(rf"NOT {first} <=> '\r'").withColumn(
        columns[-1], F.expr(rf"regexp_replace({last}, r'\r\z', '')")
    )
    if row_number is None or row_number in columns:
        return df.drop("_place")
    return with_row_number(
        df.orderBy("_place").drop("_place") if is_split else df, row_number
    )


def read_campus_csv(
    spark: SparkSession, path: str, whole_bytes: int = WHOLE_CSV_BYTES
) -> DataFrame:
    """Read the campus list, generating ``campus_id`` in file order if the column is missing."""
    return read_csv(spark, path, "campus_id", whole_bytes).withColumn(
        "campus_id", F.expr("bigint(campus_id)")
    )


def read_sources_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the county settings, filling missing columns with nulls."""
    df = read_csv(spark, path)
    schema = StructType.fromDDL(INPUT_SCHEMAS["county_sources"])
    settings_df = _with_defaults(df, **dict.fromkeys(schema.names, "string(NULL)"))
    return settings_df.select(
        [
            null_if_empty(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_roll_files(
    spark: SparkSession, folder: str, manifest_df: DataFrame
) -> DataFrame:
    """Read the lines of the tax rolls in ``manifest_df``.

    The manifest lists each roll once, with ``file_name``, ``src`` and ``layout``. Optional columns are ``path``
    (relative to the folder; defaults to the file name) and ``is_utf8`` (defaults to the layout's usual encoding).
    """
    rolls_df = _with_defaults(manifest_df, path="file_name", is_utf8=ROLL_IS_UTF8)
    lines_df = (
        read_lines(spark, folder)
        .withColumnRenamed("file_name", "path")
        .join(snapshot(rolls_df), "path")
    )
    line_text = decode_text("line", F.expr("boolean(is_utf8)"))
    return lines_df.select(
        "src", "file_name", "layout", "line_no", line_text.alias("line_text")
    )


def read_isochrone_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the isochrone (travel-time polygon) files, which are stored in one folder per provider."""
    files_df = read_files(spark, folder, "*.geojson")
    return files_df.selectExpr(
        "file_name AS file_path", _GEOJSON, "modified_at AS written_at"
    )


def with_geojson(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``geojson`` column with the text of each relative ``file_path``, without listing the folder."""
    repartitioned_df = spread(files_df, "file_path").withColumn(
        "file_name", F.col("file_path")
    )
    return with_content(repartitioned_df, folder).selectExpr(
        *files_df.columns, _GEOJSON
    )


def write_geojson(polygons_df: DataFrame, folder: str, replace: bool = True) -> None:
    """Write each row's ``geom`` and optional ``properties`` to its ``file_path`` as a single GeoJSON Feature."""
    with_properties_df = _with_defaults(polygons_df, properties="'{}'")
    features_df = with_properties_df.withColumn(
        "line", to_feature("geom", F.col("properties"))
    )
    write_files(
        features_df.selectExpr("file_path AS file_name", "0 AS position", "line"),
        folder,
        replace,
    )


def read_archive_folder(
    spark: SparkSession, folder: str, manifest_df: DataFrame
) -> DataFrame:
    """Return the archives listed in ``manifest_df`` by ``archive_name``, ``layer_kind``, ``src`` and ``fetched_at``.

    Rows hold a ``zip_uri`` instead of the bytes, so archives can be any size. Optional manifest columns are ``path``
    (relative to the folder; defaults to the archive name) and ``projections`` (the layers' expected projections;
    defaults to any). Missing or empty archives are reported as unreadable downstream.
    """
    zip_uri = F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "path").alias("zip_uri")
    archives_df = _with_defaults(
        manifest_df, path="archive_name", projections="string(NULL)"
    )
    metadata_cols = (
        "archive_name",
        "layer_kind",
        "src",
        F.expr("timestamp(fetched_at) AS fetched_at"),
        "projections",
    )
    return spread(archives_df.select(*metadata_cols, zip_uri), "archive_name")


def _with_defaults(df: DataFrame, **defaults: str) -> DataFrame:
    return df.withColumns(
        {name: F.expr(sql) for name, sql in defaults.items() if name not in df.columns}
    )
