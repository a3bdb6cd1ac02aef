"""Test warehouse tables, named file I/O and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from parcelreach.sources.buckets import Buckets
from parcelreach.sources.files import write_files
from parcelreach.sources.listing import read_files
from parcelreach.sources.merges import append_partials, lookup, upsert
from parcelreach.workspace import checkpoint, new_scratch_path, get_shared_folder
from tests.support.frames import assert_rows_equal, create_df


@pytest.mark.parametrize("partition_by", ["key", None])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, warehouse, partition_by):
    batches = [
        ([("01", 1), ("01", 2), (None, 3), ("", 4), ("a/b", 5)], []),
        ([("01", 6)], ["a/b"]),
        ([("a/b", 7), (None, 8)], []),
        ([("c", 9)], ["01"]),
        ([], [None]),
    ]
    expected = []
    for rows, deleted_keys in batches:
        deletes_df = create_df(spark, "key string", [(key,) for key in deleted_keys])
        upsert(
            warehouse,
            "t",
            create_df(spark, "key string, n int", rows),
            ["key"],
            deletes_df,
            partition_by,
        )
        expected = [
            row for row in expected if row[0] not in [*deleted_keys, *dict(rows)]
        ] + rows
        assert_rows_equal(warehouse.read("t"), expected)


def test_repeated_upserts_preserve_partitioning_and_unaffected_partitions(
    spark, warehouse
):
    def list_files():
        return {
            tuple(row)
            for row in warehouse.read("t")
            .selectExpr("src", "input_file_name()")
            .collect()
        }

    warehouse.replace(
        "t",
        create_df(spark, "src string, n int", [(src, 0) for src in "abc"]),
        partition_by="src",
    )
    unaffected_files = {file for file in list_files() if file[0] != "b"}
    for n in range(1, 21):
        upsert(
            warehouse,
            "t",
            create_df(spark, "src string, n int", [("b", n)]),
            ["src", "n"],
        )
    assert unaffected_files < list_files() and all(
        f"/src={src}/" in name for src, name in list_files()
    )
    assert warehouse.read("t").count() == 23


def test_small_batch_reads_and_writes_only_its_partition(spark, warehouse, tmp_path):
    df = spark.range(1000).selectExpr("id", "0 AS n", "string(id % 16) AS region")
    upsert(warehouse, "t", df, ["id"], partition_by="region")
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "region=7":
            file.write_text("Deliberately damaged, so that reading it would fail.")
    batch = create_df(spark, "id bigint, n int, region string", [(7, 1, "7")])
    upsert(warehouse, "t", batch, ["id"])
    assert_rows_equal(lookup(warehouse, "t", batch, ["id"]), [(7, 1, "7")])
    assert len(
        list(tmp_path.rglob("*-part/region=*"))
    ) == 1 and warehouse.changed_partitions("t", 1) == ["7"]


def test_append_partials_writes_only_batch_rows_until_compaction(spark, warehouse):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    row_counts = []
    for version, step in ((0, 1), (1, 1000), (1, 1000), (2, 1000), (3, 1000)):
        append_partials(
            warehouse,
            "t",
            spark.range(0, 100_000, step).selectExpr("id", "1L AS n"),
            sum_by_id,
            version,
            3,
        )
        row_counts.append(warehouse.read("t").count())
    assert row_counts == [100_000, 100_100, 100_100, 100_200, 100_000]
    assert_rows_equal(
        sum_by_id(warehouse.read("t")).groupBy("n").count(), [(1, 99_900), (4, 100)]
    )


def test_partition_overwrite_preserves_bucketing(spark, warehouse):
    rows = list(enumerate(["o'brien", "a/b ${c}\\", "", None, "01"] * 6))
    layout = {"partition_by": "src", "buckets": Buckets("id", 3)}
    initial_snapshot = warehouse.replace(
        "t", create_df(spark, "id long, src string", rows), **layout
    )
    warehouse.extend(
        "t",
        create_df(spark, "id long, src string", [(99, "01")]),
        emptied=["", "o'brien"],
    )
    assert_rows_equal(initial_snapshot, rows)
    assert_rows_equal(
        warehouse.read("t"),
        [(99, "01"), *(row for row in rows if row[0] % 5 in (1, 3))],
    )
    assert_rows_equal(
        warehouse.read("t").filter("id IN (3, 99)"), [(3, None), (99, "01")]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped for the test"):
        warehouse.replace(
            "t",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('stopped for the test'), id) AS id"
            ),
        )
    assert warehouse.read("t").count() == 3


def test_upsert_is_idempotent_per_version(spark, warehouse):
    for value in (1, 2):
        upsert(
            warehouse,
            "t",
            spark.range(1).selectExpr("id", f"{value} AS n"),
            ["id"],
            version=3,
        )
    assert_rows_equal(warehouse.read("t"), [(0, 1)])
    with pytest.raises(ValueError, match="past version 0"):
        upsert(warehouse, "t", warehouse.read("t"), ["id"], version=0)


def test_file_round_trip_preserves_names_and_line_order(spark, tmp_path):
    folder = str(tmp_path / "50% é [x]")
    lines = [("a b/ü+%20.gz", 2, "second"), ("a b/ü+%20.gz", 1, "first"), ("c", 0, "")]
    write_files(
        create_df(spark, "file_name string, position int, line string", lines), folder
    )
    Path(folder, "a b/empty %41é").touch()
    expected = [
        ("a b/ü+%20.gz", b"first\nsecond\n"),
        ("c", b"\n"),
        ("a b/empty %41é", b""),
    ]
    assert_rows_equal(
        read_files(spark, folder).select("file_name", "content"), expected
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    lines = create_df(
        spark, "file_name string, position int, line string", [("../escaped", 0, "x")]
    )
    with pytest.raises(Exception, match="not a path below"):
        write_files(lines, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped").exists()


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint(spark.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*")) and str(tmp_path) in new_scratch_path(
        spark, "trial"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
