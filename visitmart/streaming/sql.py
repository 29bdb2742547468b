"""DuckDB reference queries for each streaming job's final output, run over a data directory."""

from __future__ import annotations

from visitmart.functions.sql import BRAND_CASE_TEMPLATE, time_of
from visitmart.plans.sql import page_views_sql

_DELIVERED = f"(SELECT *, {time_of('datetime')} AS time FROM visit_deliveries)"

STREAM_WEB_ACTIVITY = page_views_sql("visit_deliveries", extra=", received_at")

STREAM_NEW_DEVICES = """
SELECT *, device_id IN (SELECT device_id FROM wh_devices) AS id_known
FROM (SELECT deviceid AS device_id, devicetype AS device_type FROM visit_deliveries
      EXCEPT FROM wh_devices)
WHERE device_id IS NOT NULL"""

STREAM_MONTHLY_VISITS = f"""
SELECT date_trunc('month', time)::TIMESTAMP AS activity_date, count(*) AS total_visits
FROM {_DELIVERED} GROUP BY ALL"""

STREAM_DEVICE_BRANDS = f"""
SELECT received_at::DATE AS received_date, {BRAND_CASE_TEMPLATE.format("device_type")} AS device_brand,
       count(*) AS session_count
FROM visit_deliveries JOIN wh_devices ON deviceid = device_id GROUP BY ALL"""

STREAM_HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', time) AS hour_start, pagelevelcategory1 AS category,
       count(*) FILTER (received_at <= time + INTERVAL 24 HOURS) AS visits,
       count(*) FILTER (received_at > time + INTERVAL 24 HOURS) AS late_visits
FROM {_DELIVERED} WHERE time IS NOT NULL GROUP BY ALL"""

STREAM_SESSIONS = f"""
WITH minutes AS (
    SELECT agrid20, time, count(*) AS visits,
           coalesce(time - lag(time) OVER journey > INTERVAL 30 MINUTES, true) AS opens
    FROM {_DELIVERED} WHERE agrid20 IS NOT NULL AND time IS NOT NULL GROUP BY agrid20, time
    WINDOW journey AS (PARTITION BY agrid20 ORDER BY time))
SELECT agrid20, min(time) AS session_start, max(time) AS session_end, sum(visits)::BIGINT AS visits
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agrid20 ORDER BY time) AS nth
      FROM minutes)
GROUP BY agrid20, nth"""

STREAM_CONSUMER_STATE = f"""
SELECT agrid20, count(*) AS visits, min(time) AS first_visit, max(time) AS last_visit,
       first(email ORDER BY time DESC, email) FILTER (time IS NOT NULL AND email IS NOT NULL)
       AS email
FROM (SELECT DISTINCT * EXCLUDE received_at FROM {_DELIVERED})
WHERE agrid20 IS NOT NULL GROUP BY ALL"""
