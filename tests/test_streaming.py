"""Test each streaming query with randomly assigned micro-batches, a mid-batch failure and a restart."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelreach.plans.study import Study
from parcelreach.sources.tables import stream_table
from parcelreach.streaming import parcels, replies
from tests.support.brute_force import MODES, group_rows, total
from tests.support.frames import assert_rows_equal


@pytest.fixture
def replay(spark, data_dir, tmp_path, warehouse, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def fail_after_second_write(table_name, *args, extend=warehouse.extend, **kwargs):
        extend(table_name, *args, **kwargs)
        if warehouse.next_version(table_name) == 2:
            raise InterruptedError("stopped for the test")

    def replay_table(name, start_query):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        batch_keys = (
            table["file_name"].to_pylist()
            if name == "roll_lines"
            else range(len(table))
        )
        batch_ids = [random.Random(key).randrange(3) for key in batch_keys]
        for batch in range(3):
            pq.write_table(
                table.filter([batch_id == batch for batch_id in batch_ids]),
                landing_dir / f"{batch}.parquet",
            )
        stream = stream_table(spark, str(landing_dir), name, files_per_batch=1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(warehouse, "extend", fail_after_second_write)
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return replay_table


@pytest.fixture
def requests(truth):
    keyed_replies = [
        reply
        for reply in truth.replies
        if None not in (reply.unitid_ipeds, reply.opeid8)
    ]
    return group_rows(
        keyed_replies,
        lambda r: (
            r.provider,
            r.unitid_ipeds,
            r.opeid8,
            r.travel_mode,
            r.travel_minutes,
        ),
    )


def test_requests(spark, replay, requests, warehouse):
    replay(
        "provider_responses", lambda stream: replies.track_requests(stream, warehouse)
    )
    expected = [
        (
            *request_key,
            len(rows),
            *next(((r.response_id, r.geom) for r in rows if r.geom), (None, None)),
        )
        for request_key, rows in requests.items()
    ]
    assert_rows_equal(replies.read_current_requests(warehouse), expected)
    state_metadata = spark.read.load(
        warehouse.path(f"streams/{replies.REQUESTS}"), "state-metadata"
    )
    assert_rows_equal(state_metadata.select("operatorName"), [("dedupe",)])


def test_provider_health(replay, truth, warehouse):
    replay(
        "provider_responses",
        lambda stream: replies.track_provider_health(stream, warehouse),
    )
    windows = group_rows(
        truth.replies,
        lambda reply: (reply.provider, reply.received_at.replace(minute=0, second=0)),
    )
    expected = [
        (
            *window_key,
            len(rows),
            len(rows) - statuses.count(200),
            statuses.count(429),
            sum(bool(r.geom) for r in rows),
        )
        for window_key, rows in windows.items()
        for statuses in [[reply.http_status for reply in rows]]
    ]
    assert_rows_equal(replies.read_current_provider_health(warehouse), expected)


def test_retry_sessions(replay, requests, warehouse):
    replay(
        "provider_responses",
        lambda stream: replies.track_retry_sessions(stream, warehouse),
    )
    expected = []
    for key, rows in requests.items():
        sessions = []
        for reply in rows:
            if not sessions or reply.received_at - sessions[-1][
                -1
            ].received_at > timedelta(seconds=600):
                sessions.append([])
            sessions[-1].append(reply)
        expected += [
            (*key, s[0].received_at, s[-1].received_at, len(s), any(r.geom for r in s))
            for s in sessions
        ]
    assert_rows_equal(replies.read_current_retry_sessions(warehouse), expected)


def test_accounts(spark, data_dir, replay, truth, warehouse):
    replay(
        "roll_lines",
        lambda stream: parcels.track_accounts(
            stream, Study(spark, data_dir), warehouse
        ),
    )
    accounts = group_rows(
        [record for record in truth.home_records if record.tax_id],
        lambda r: (r.src, r.tax_id),
    )
    expected = [
        (*key, len(rows), sum(r.units for r in rows), rows[0].use_code)
        for key, rows in accounts.items()
    ]
    assert_rows_equal(parcels.read_current_accounts(warehouse), expected)


def test_tract_land(spark, data_dir, replay, truth, warehouse):
    study = Study(spark, data_dir)
    replay(
        "parcel_shapes", lambda stream: parcels.track_parcels(stream, study, warehouse)
    )
    tracts = group_rows(truth.residents, lambda parcel: parcel.tract)
    expected = [
        (tract, len(homes), total(p.area for p in homes))
        for tract, homes in tracts.items()
    ]
    assert_rows_equal(parcels.read_current_tract_land(warehouse), expected)


def test_people_by_count(spark, data_dir, replay, truth, warehouse):
    study, expected = Study(spark, data_dir), []
    replay(
        "isochrone_files", lambda stream: parcels.track_access(stream, study, warehouse)
    )
    for mode in MODES:
        reach = truth.reach(mode)
        buckets = group_rows(
            truth.residents,
            lambda parcel, reachable=reach: len(reachable[parcel.shape_id]),
        )
        expected += [
            (mode, count, len(homes), total(p.people for p in homes))
            for count, homes in buckets.items()
        ]
    assert_rows_equal(
        parcels.read_current_people_by_count(study.residents, warehouse), expected
    )
