"""Tests for streaming jobs with out-of-order input, multiple micro-batches and crash recovery."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_same_rows, run_sql, tuples
from visitmart.functions.sql import time_of
from visitmart.sources.inputs import DELIVERIES_TABLE, read_entity
from visitmart.sources.warehouse import Warehouse
from visitmart.streaming import consumers, loads, reports, sql
from visitmart.streaming.runner import read_delivery_stream, await_queries

# Streaming job -> [output table, *lookup entities].
STREAMS = {
    loads.stream_web_activity: [loads.ARRIVED_ACTIVITY.name],
    loads.stream_new_devices: [loads.NEW_DEVICES.name, "devices"],
    reports.stream_monthly_visits: [reports.MONTHLY_VISITS_TABLE],
    reports.stream_device_brands: [reports.BRAND_VISITS_TABLE, "devices"],
    reports.stream_hourly_traffic: [reports.HOURLY_TRAFFIC_TABLE],
    consumers.stream_sessions: [consumers.SESSIONS_TABLE],
    consumers.stream_consumer_state: [consumers.CONSUMER_STATE_TABLE],
}


class CrashingWarehouse(Warehouse):
    """Fails once before it commits the second batch, and once after it commits the third."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.crashes = {1: "before", 2: "after"}

    def commit(self, replace=(), append=(), load=None):
        crash_point = self.crashes.pop(load.batch, None) if load else None
        if crash_point != "before":
            super().commit(replace, append, load)
        if crash_point:
            raise InterruptedError


@pytest.fixture(scope="module")
def filled(spark, awkward_dir, tmp_path_factory):
    """Map each job to a future of its warehouse after four files, three added while stopped."""
    rows = made_up.generate_edge_case_tables()[DELIVERIES_TABLE]
    random.Random(1).shuffle(rows)

    def run_job(job, base_dir):
        warehouse = CrashingWarehouse(spark, str(base_dir / "warehouse"))
        lookups = [read_entity(spark, awkward_dir, name) for name in STREAMS[job][1:]]

        def process_available_files():
            deliveries = read_delivery_stream(
                spark, str(base_dir / "inbox"), files_per_batch=1
            )
            await_queries(job(deliveries, *lookups, warehouse))

        for file_index in range(4):
            made_up.write_file(
                DELIVERIES_TABLE,
                rows[file_index::4],
                base_dir / "inbox" / f"{file_index}.parquet",
            )
            if file_index == 0:
                process_available_files()
        while warehouse.crashes:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                process_available_files()
        process_available_files()
        return warehouse

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("stream"))
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_batching_and_crashes_do_not_change_the_result(filled, awkward_dir, job):
    actual = (
        filled[job].result().read(STREAMS[job][0]).drop("activity_id", "email_time")
    )
    assert_same_rows(
        actual.toArrow(), run_sql(getattr(sql, job.__name__.upper()), awkward_dir)
    )


def test_activity_ids_are_contiguous_across_restarts(filled):
    activity = filled[loads.stream_web_activity].result().read("arrived_activity")
    ids = sorted(row[0] for row in tuples(activity.select("activity_id")))
    assert ids == list(range(1, len(ids) + 1))


def test_late_and_invalid_timestamp_rows_are_quarantined_once(filled, awkward_dir):
    expected_sql = f"""
        SELECT * EXCLUDE time, if(time IS NULL, 'no readable time', 'late') AS reason
        FROM (SELECT *, {time_of("datetime")} AS time FROM visit_deliveries)
        WHERE time IS NULL OR received_at > time + INTERVAL 1 DAY"""
    actual = (
        filled[reports.stream_hourly_traffic].result().read(reports.QUARANTINE_TABLE)
    )
    assert_same_rows(actual.toArrow(), run_sql(expected_sql, awkward_dir))
