"""Streaming ingestion of page views and devices."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from visitmart.operators.skew import salted_join
from visitmart.plans import entities
from visitmart.schema import DEVICES, WEB_ACTIVITY, Field, Table
from visitmart.sources.scratch import materialize
from visitmart.sources.tables import create_table, insert_select
from visitmart.sources.warehouse import LoadId, Warehouse
from visitmart.streaming.runner import filter_by_batch_keys, start

ARRIVED_ACTIVITY = replace(
    WEB_ACTIVITY,
    name="arrived_activity",
    fields=(*WEB_ACTIVITY.fields, Field("received_at", "timestamp_ntz")),
)
NEW_DEVICES = Table("new_devices", (*DEVICES.fields, Field("id_known", "boolean")))


def stream_web_activity(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append incoming page views to ``ARRIVED_ACTIVITY`` with sequential IDs starting at 1."""
    create_table(warehouse, ARRIVED_ACTIVITY)
    page_views = entities.extract_page_views(deliveries, "received_at")
    append = partial(insert_select, warehouse, ARRIVED_ACTIVITY)
    return [start(page_views, warehouse, ARRIVED_ACTIVITY.name, append, every=every)]


def stream_new_devices(
    deliveries: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each distinct (device ID, type) pair missing from ``devices`` to ``NEW_DEVICES``.

    ``id_known`` flags a known ID with a new type. Batches are deduplicated against the target
    table, so the streaming query is stateless.
    """
    create_table(warehouse, NEW_DEVICES)

    def insert_new_devices(batch_df: DataFrame, load: LoadId) -> None:
        incoming = materialize(entities.devices(batch_df))
        known_devices = filter_by_batch_keys(
            devices.select(*DEVICES.columns), incoming, "device_id"
        )
        already_inserted = filter_by_batch_keys(
            warehouse.read(NEW_DEVICES.name), incoming, "device_id"
        )
        new_devices = incoming.subtract(
            known_devices.union(already_inserted.drop("id_known")).distinct()
        )
        known_ids = known_devices.select(
            "device_id", lit(True).alias("id_known")
        ).distinct()
        flagged = salted_join(
            new_devices, known_ids, "device_id", "left", skewed_like=incoming
        )
        insert_select(warehouse, NEW_DEVICES, flagged.fillna({"id_known": False}), load)

    device_stream = deliveries.select("deviceid", "devicetype")
    return [
        start(
            device_stream, warehouse, NEW_DEVICES.name, insert_new_devices, every=every
        )
    ]
