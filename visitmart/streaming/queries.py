"""Queries that run a streaming job over all available deliveries in a data directory.

Each query writes to a new warehouse in the shared scratch directory and returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitmart.sources.inputs import DELIVERIES_TABLE, read_entity, table_path
from visitmart.sources.warehouse import Warehouse
from visitmart.streaming import consumers, loads, reports
from visitmart.streaming.runner import read_delivery_stream, await_queries


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., list[StreamingQuery]],
    *lookups: str,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    deliveries = read_delivery_stream(spark, table_path(data_dir, DELIVERIES_TABLE))
    await_queries(
        job(
            deliveries,
            *(read_entity(spark, data_dir, name) for name in lookups),
            warehouse,
        )
    )
    return warehouse


def stream_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered page views, each loaded once and assigned an ID."""
    return _run_streaming_job(spark, data_dir, loads.stream_web_activity).read(
        loads.ARRIVED_ACTIVITY.name
    )


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered devices that are missing from the devices table."""
    warehouse = _run_streaming_job(spark, data_dir, loads.stream_new_devices, "devices")
    return warehouse.read(loads.NEW_DEVICES.name)


def stream_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts per month."""
    warehouse = _run_streaming_job(spark, data_dir, reports.stream_monthly_visits)
    return warehouse.read(reports.MONTHLY_VISITS_TABLE)


def stream_device_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts per arrival date and device brand."""
    warehouse = _run_streaming_job(
        spark, data_dir, reports.stream_device_brands, "devices"
    )
    return warehouse.read(reports.BRAND_VISITS_TABLE)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late visit counts per hour and category."""
    warehouse = _run_streaming_job(spark, data_dir, reports.stream_hourly_traffic)
    return warehouse.read(reports.HOURLY_TRAFFIC_TABLE)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions built from the delivered visits."""
    return _run_streaming_job(spark, data_dir, consumers.stream_sessions).read(
        consumers.SESSIONS_TABLE
    )


def stream_consumer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each consumer in the deliveries."""
    warehouse = _run_streaming_job(spark, data_dir, consumers.stream_consumer_state)
    return warehouse.read(consumers.CONSUMER_STATE_TABLE).drop("email_time")
