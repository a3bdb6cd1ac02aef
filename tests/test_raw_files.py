"""Tests for recursive file listing and splitting CSV files into blocks. The edge-case CSV values are synthetic."""

import csv
import io
import os
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelreach.operators.isochrones import filter_preferred_files
from parcelreach.sources.listing import list_files
from parcelreach.sources.raw_files import read_csv, read_isochrone_folder
from tests.support.frames import assert_rows_equal


def test_large_directory_tree_is_listed_in_parallel(spark, tmp_path):
    file_sizes = {
        f"p{i % 3}/ü {i % 40}/{'deep/' * (i % 2)}{i}.geojson": i % 5 for i in range(300)
    } | {"top.geojson": 0}
    for name, size in (
        file_sizes
        | dict.fromkeys(("p0/notes.txt", "_temporary/a.geojson", "p1/.b.geojson"), 1)
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    files_df = list_files(spark, str(tmp_path), "*.geojson", requests_per_prefix=4)
    assert_rows_equal(files_df.select("file_name", "size"), file_sizes.items())
    assert (
        max(
            count
            for _, count in files_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_flat_directory_file_metadata_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "dangling.geojson").symlink_to(tmp_path / "absent")
    file_sizes = {f"{i}.geojson": i % 5 for i in range(6000)} | {"sub/below.geojson": 7}
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (0, 1000 + size))
    files_df = list_files(spark, str(tmp_path), "*.geojson", requests_per_prefix=1)
    expected = [(name, size, 1000 + size) for name, size in file_sizes.items()]
    assert_rows_equal(
        files_df.selectExpr("file_name", "size", "unix_seconds(modified_at)"), expected
    )
    assert (
        max(
            count
            for _, count in files_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_opens_only_preferred_isochrone_files(spark, tmp_path):
    (tmp_path / "otp").mkdir()
    for minutes in (30, 45):
        (tmp_path / f"otp/1-2-walk-{minutes}.geojson").write_text("{}")
    files_df = read_isochrone_folder(spark, str(tmp_path))
    (tmp_path / "otp/1-2-walk-45.geojson").unlink()
    assert files_df.select("file_path").count() == 2
    assert_rows_equal(
        filter_preferred_files(files_df, [30]).select("travel_minutes", "geojson"),
        [(30, "{}")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_csv_read_matches_whole_file_read(spark, tmp_path, configure, line_end):
    rng, buffer = Random(0), io.StringIO()
    cells = [
        "".join(rng.choices('ab é,""\n\n\\', k=rng.randint(0, 9))) for _ in range(1800)
    ]
    rows = [[str(i), *cells[2 * i : 2 * i + 2]] for i in range(900)]
    rows[450][1] = 'a cell that\r\nfills "several" blocks\n' * 500
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["n", "two\nlines", "Last Cell"], *rows[:700], []]
    )
    buffer.write(f'stray,a 5" pipe,{line_end}')
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
        rows[700:]
    )
    (path := tmp_path / "list.csv").write_text(
        buffer.getvalue(), "utf-8-sig", newline=""
    )
    rows.insert(700, ["stray", 'a 5" pipe', ""])

    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 3000)
    whole_df, split_df = (
        read_csv(spark, str(path), "row", whole_bytes) for whole_bytes in (1 << 20, 0)
    )
    assert split_df.columns == whole_df.columns
    assert_rows_equal(split_df, whole_df)
    assert_rows_equal(
        split_df.fillna(""),
        [(*row, row_number) for row_number, row in enumerate(rows, 1)],
    )
    partition_counts = (
        read_csv(spark, str(path), whole_bytes=0)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 300
