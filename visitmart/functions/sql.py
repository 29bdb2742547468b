"""DuckDB reference SQL for the conversion queries, run against the tables in a data directory."""

from __future__ import annotations

_YEAR_PATTERN = r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})"


def _read(text: str, pattern: str, fmt: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_strptime({trimmed}, '{fmt}'), NULL)"


def date_of(text: str) -> str:
    """Return SQL that parses an address date."""
    parse_exprs = (
        _read(text, rf"{_YEAR_PATTERN}-\d\d?-\d\d?", "%Y-%m-%d"),
        _read(text, rf"\d\d?/\d\d?/{_YEAR_PATTERN}", "%m/%d/%Y"),
        _read(text, rf"\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}", "%d-%b-%Y"),
    )
    return f"coalesce({', '.join(parse_exprs)})::DATE"


def compact_date_of(number: str) -> str:
    """Return SQL that parses an ownership date."""
    return _read(f"{number}::TEXT", rf"{_YEAR_PATTERN}\d{{4}}", "%Y%m%d") + "::DATE"


def time_of(text: str) -> str:
    """Return SQL that parses a visit timestamp."""
    return _read(text, rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d?", "%m/%d/%Y %H:%M")


def _conversion_sql(table: str, column: str, select_exprs: str) -> str:
    return f"""
    SELECT value, {select_exprs}, row_count
    FROM (SELECT {column} AS value, count(*) AS row_count FROM {table} GROUP BY ALL)"""


def _visit_timestamp_conversion_sql(select_exprs: str) -> str:
    return _conversion_sql("wh_web_activity", "activity_timestamp", select_exprs)


BRAND_CASE_TEMPLATE = (
    "CASE {0} WHEN 'IDFA' THEN 'Apple' WHEN 'GAID' THEN 'Android' ELSE 'Other' END"
)

CAST_TEXT = _conversion_sql("visit_feed", "geopostalcode", "value::TEXT AS converted")
CAST_INT = _conversion_sql(
    "visit_feed", "demo_lengthofresidence", "round(value)::BIGINT AS converted"
)
CAST_DECIMAL = _conversion_sql(
    "visit_feed", "prop_purchase_price", "round(value, 2)::DECIMAL(15, 2) AS converted"
)
DECIMAL_TO_DOUBLE = _conversion_sql(
    "wh_geo_location", "geo_lat", "value::DOUBLE AS converted"
)
FLAG_TO_BOOLEAN = _conversion_sql(
    "visit_feed", "il_vin", "value IS NOT DISTINCT FROM 1 AS converted"
)
BOOLEAN_TO_YN = _conversion_sql(
    "wh_interests", "il_veterans", "if(value, 'Y', 'N') AS converted"
)
DEVICE_BRAND = _conversion_sql(
    "wh_devices", "device_type", f"{BRAND_CASE_TEMPLATE.format('value')} AS converted"
)
PARSE_DATE = _conversion_sql(
    "visit_feed", "update_date", f"{date_of('value')} AS converted"
)
PARSE_COMPACT_DATE = _conversion_sql(
    "visit_feed",
    "prop_ownership_start_date",
    f"{compact_date_of('value')} AS converted",
)
PARSE_TIMESTAMP = _conversion_sql(
    "visit_feed", "datetime", f"{time_of('value')} AS converted"
)
CAST_DATE = _visit_timestamp_conversion_sql("value::DATE AS converted")
DATE_KEY = _visit_timestamp_conversion_sql(
    "strftime(value, '%Y%m%d')::BIGINT AS converted"
)
DATE_PARTS = _visit_timestamp_conversion_sql(
    "year(value) AS year, month(value) AS month, quarter(value) AS quarter"
)
DAY_OF_WEEK = _visit_timestamp_conversion_sql("dayofweek(value) AS converted")
MONTH_START = _visit_timestamp_conversion_sql(
    "date_trunc('month', value)::TIMESTAMP AS converted"
)
