"""Streaming reports that update incrementally as visits arrive.

No watermark is used, so late visits are always counted. The aggregation state holds one row per
month or per hour and category.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from visitmart.functions.dates import hour_start
from visitmart.plans.entities import parse_visit_time
from visitmart.plans.reports import device_brand_sessions, count_visits_by_month
from visitmart.sources.scratch import materialize
from visitmart.sources.warehouse import LoadId, Warehouse
from visitmart.streaming.runner import filter_by_batch_keys, start

MONTHLY_VISITS_TABLE = "arrived_per_month"
BRAND_VISITS_TABLE = "arrived_per_brand"
HOURLY_TRAFFIC_TABLE = "hourly_traffic"
QUARANTINE_TABLE = "late_or_untimed_deliveries"


def stream_monthly_visits(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain visit counts per event-time month in ``MONTHLY_VISITS_TABLE``."""
    report = count_visits_by_month(deliveries.select(parse_visit_time()))
    warehouse.create(MONTHLY_VISITS_TABLE, report.schema)
    overwrite = partial(warehouse.replace, MONTHLY_VISITS_TABLE)
    return [
        start(report, warehouse, MONTHLY_VISITS_TABLE, overwrite, "complete", every)
    ]


def stream_device_brands(
    deliveries: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain visit counts per arrival date and stored device brand in ``BRAND_VISITS_TABLE``."""
    schema = "received_date date, device_brand string, session_count bigint"
    warehouse.create(BRAND_VISITS_TABLE, schema)

    def update_brand_counts(batch_df: DataFrame, load: LoadId) -> None:
        incoming = materialize(batch_df)
        known_devices = filter_by_batch_keys(devices, incoming, "device_id")
        report = (
            warehouse.read(BRAND_VISITS_TABLE)
            .unionByName(
                device_brand_sessions(incoming, known_devices, "received_date")
            )
            .groupBy("received_date", "device_brand")
            .agg(F.sum("session_count").alias("session_count"))
        )
        warehouse.replace(BRAND_VISITS_TABLE, report, load)

    visits = deliveries.selectExpr(
        "date(received_at) AS received_date", "deviceid AS device_id"
    )
    return [
        start(visits, warehouse, BRAND_VISITS_TABLE, update_brand_counts, every=every)
    ]


def stream_hourly_traffic(
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    late_hours: int = 24,
) -> list[StreamingQuery]:
    """Maintain on-time and late visit counts per event-time hour and category.

    Lateness is based on each row's ``received_at`` rather than stream progress, so batch boundaries
    do not affect the counts. Late rows and rows without a parseable timestamp are also written to
    ``QUARANTINE_TABLE``.
    """
    visits = deliveries.select("*", parse_visit_time()).withColumn(
        "late", expr(f"received_at - activity_timestamp > INTERVAL {late_hours} HOURS")
    )
    counts = (
        visits.where("activity_timestamp IS NOT NULL")
        .groupBy(
            hour_start(col("activity_timestamp")).alias("hour_start"),
            col("pagelevelcategory1").alias("category"),
        )
        .agg(
            expr("count_if(late IS NOT TRUE) AS visits"),
            expr("count_if(late) AS late_visits"),
        )
    )
    quarantined = visits.where("late OR activity_timestamp IS NULL").selectExpr(
        *deliveries.columns, "IF(late, 'late', 'no readable time') AS reason"
    )
    warehouse.create(
        HOURLY_TRAFFIC_TABLE, counts.schema, key=["hour_start", "category"]
    )
    warehouse.create(QUARANTINE_TABLE, quarantined.schema)
    upsert = partial(warehouse.upsert, HOURLY_TRAFFIC_TABLE)
    return [
        start(counts, warehouse, HOURLY_TRAFFIC_TABLE, upsert, "update", every),
        start(
            quarantined,
            warehouse,
            QUARANTINE_TABLE,
            partial(warehouse.append, QUARANTINE_TABLE),
            every=every,
        ),
    ]
