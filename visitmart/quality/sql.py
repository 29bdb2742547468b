"""DuckDB reference queries for the data quality checks and audits on a data directory."""

from __future__ import annotations

from visitmart.functions.sql import compact_date_of, date_of, time_of
from visitmart.plans.sql import FROM_FEED, FROM_STORED
from visitmart.quality.audits import DRIFT_COLUMNS
from visitmart.quality.quarantine import NUMBER_TYPES
from visitmart.schema import CONSUMERS, ENTITY_TABLES, FEED_COLUMNS, TABLES, Table

_union_all = " UNION ALL ".join

CHECK_PRIMARY_KEYS = _union_all(
    f"""
    SELECT 'wh_{name}' AS table_name, {table.key}::TEXT AS key_value, count(*) AS row_count,
           count(DISTINCT whole) AS distinct_rows
    FROM wh_{name} whole GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL"""
    for name, table in ENTITY_TABLES.items()
)

CHECK_FOREIGN_KEYS = _union_all(
    f"""
    SELECT 'wh_{name}' AS child_table, '{column}' AS key_column, {column}::TEXT AS key_value,
           count(*) AS orphan_rows
    FROM wh_{name} ANTI JOIN wh_{parent} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}"""
    for name, table in ENTITY_TABLES.items()
    for column, parent in table.parents.items()
)

CHECK_TEXT_LENGTHS = _union_all(
    f"""
    SELECT 'wh_{name}' AS table_name, '{column}' AS column_name, {limit}::BIGINT AS max_length,
           count(*) AS violations
    FROM wh_{name} WHERE length({column}) > {limit}"""
    for name, table in ENTITY_TABLES.items()
    for column, limit in table.limits.items()
)


def _violation_summary_sql(table: Table) -> str:
    orphan_exprs = [
        f"(SELECT count({column}) FROM {table.name} ANTI JOIN {parent} USING ({column}))"
        for column, parent in table.parents.items()
    ]
    too_long_exprs = [
        f"count(*) FILTER (length({name}) > {limit})"
        for name, limit in table.limits.items()
    ]
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
           count(*) FILTER (holders > 1 OR {table.key} IS NULL) AS key_violations,
           {" + ".join(orphan_exprs) or 0} AS orphan_values, {" + ".join(too_long_exprs) or 0} AS long_values
    FROM (SELECT *, count(*) OVER (PARTITION BY {table.key}) AS holders FROM {table.name})"""


STRICT_WAREHOUSE_BUILD = f"""{FROM_FEED}
SELECT *, sum(key_violations + orphan_values + long_values) OVER () = 0 AS published
FROM ({_union_all(map(_violation_summary_sql, TABLES.values()))})"""


def _outcome_cte(table: Table) -> str:
    is_too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in table.limits.items()
    )
    is_orphan = " OR ".join(
        f"""{key} IS NOT NULL
            AND {key} NOT IN (SELECT {key} FROM judged_{parent} WHERE outcome = 'kept')"""
        for key, parent in table.parents.items()
    )
    return f"""judged_{table.name} AS (
    SELECT *, row_number() OVER (PARTITION BY {table.key}, fault ORDER BY missing) AS nth,
           coalesce(fault, if(nth = 1, 'kept', 'duplicate_key')) AS outcome
    FROM (SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in table.columns)} AS missing,
                 CASE WHEN {table.key} IS NULL THEN 'null_key' WHEN {is_too_long} THEN 'too_long'
                      WHEN {is_orphan or "false"} THEN 'orphan' END AS fault
          FROM wh_{table.name}))"""


ENFORCE_CONSTRAINTS = f"WITH {', '.join(map(_outcome_cte, ENTITY_TABLES.values()))}" + _union_all(
    f"""
    SELECT 'wh_{name}' AS table_name, outcome, count(*) AS row_count,
           count(DISTINCT {table.key}) AS distinct_keys, sum(missing)::BIGINT AS null_values
    FROM judged_{name} GROUP BY outcome""" for name, table in ENTITY_TABLES.items()
)


def _parse_number_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    is_number = rf"regexp_full_match({trimmed}, '[+-]?\d+(\.\d+)?')"
    if NUMBER_TYPES[column] == "boolean":
        is_one = f"try_cast({trimmed} AS DECIMAL(38, 30)) IS NOT DISTINCT FROM 1"
        return (
            f"CASE WHEN {column} IS NULL THEN false WHEN {is_number} THEN {is_one} END"
        )
    return (
        f"CASE WHEN {is_number} THEN try_cast({trimmed} AS {NUMBER_TYPES[column]}) END"
    )


_INVALID_COLUMN_EXPRS = ", ".join(
    f"if({name} IS NOT NULL AND {_parse_number_sql(name)} IS NULL, '{name}', NULL)"
    for name in sorted(NUMBER_TYPES)
)
QUARANTINE_BAD_NUMBERS = f"""
SELECT agrid20, received_at, {", ".join(f"{_parse_number_sql(name)} AS {name}" for name in NUMBER_TYPES)},
       nullif(concat_ws(',', {_INVALID_COLUMN_EXPRS}), '') AS bad_columns
FROM visit_deliveries"""

_DATE_PARSERS = {
    "load_date": date_of,
    "update_date": date_of,
    "ncoa_date": date_of,
    "prop_ownership_start_date": compact_date_of,
    "datetime": time_of,
}
DATE_PARSE_AUDIT = _union_all(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS missing_rows,
           count(day) AS parsed_rows, count(raw) - count(day) AS unreadable_rows,
           min(day) AS earliest, max(day) AS latest
    FROM (SELECT {name} AS raw, {parser(name)}::DATE AS day FROM visit_feed)"""
    for name, parser in _DATE_PARSERS.items()
)

FEED_COLUMN_PROFILE = _union_all(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values,
           max(length({name}::TEXT)) FILTER (typeof({name}) = 'VARCHAR') AS longest
    FROM visit_feed""" for name in FEED_COLUMNS)


def _hash_status_sql(algorithm: str) -> str:
    return f"""
    CASE WHEN {algorithm}_email IS NULL THEN 'missing'
         WHEN coalesce(trim(email, ' '), '') = '' THEN 'no_email'
         WHEN lower({algorithm}_email) = {algorithm}(lower(trim(email, ' '))) THEN 'match'
         ELSE 'mismatch' END AS {algorithm}_status"""


EMAIL_HASH_AUDIT = f"""
SELECT {_hash_status_sql("md5")}, {_hash_status_sql("sha256")}, count(*) AS row_count
FROM wh_consumers GROUP BY ALL"""

FEED_CHANGE_REPORT = f"""
WITH fed AS (SELECT {", ".join(CONSUMERS.columns)} FROM visit_feed),
differences AS (
    SELECT agrid20,
           (SELECT count(*) FROM (FROM fed EXCEPT FROM wh_consumers) extra
            WHERE extra.agrid20 = ids.agrid20) AS only_in_feed,
           (SELECT count(*) FROM (FROM wh_consumers EXCEPT FROM fed) extra
            WHERE extra.agrid20 = ids.agrid20) AS only_in_store
    FROM (SELECT agrid20 FROM fed UNION SELECT agrid20 FROM wh_consumers) ids
    WHERE agrid20 IS NOT NULL)
SELECT agrid20,
       CASE WHEN (agrid20 IN (SELECT agrid20 FROM wh_consumers)) IS NOT TRUE THEN 'new'
            WHEN (agrid20 IN (SELECT agrid20 FROM fed)) IS NOT TRUE THEN 'absent'
            WHEN only_in_feed + only_in_store = 0 THEN 'unchanged'
            ELSE 'changed' END AS status,
       only_in_feed, only_in_store
FROM differences"""

FEED_DRIFT_REPORT = FROM_FEED + _union_all(f"""
    SELECT '{name}' AS column_name, count(*) - count(was) AS new_values,
           count(*) - count(now) AS absent_values,
           sum(abs(coalesce(now, 0) - coalesce(was, 0))) / 2 AS distance
    FROM (SELECT {name} AS a, count(*) / sum(count(*)) OVER () AS was
          FROM wh_web_activity GROUP BY a)
    FULL JOIN (SELECT {name} AS b, count(*) / sum(count(*)) OVER () AS now
               FROM web_activity GROUP BY b)
    ON a IS NOT DISTINCT FROM b""" for name in DRIFT_COLUMNS)

GEO_MATCH_AUDIT = f"""{FROM_FEED}
SELECT CASE WHEN found = 1 THEN 'single' WHEN found > 1 THEN 'shared_minute'
            WHEN agrid20 IS NULL THEN 'no_consumer' WHEN device_id IS NULL THEN 'no_device'
            ELSE 'no_time' END AS outcome,
       count(*) AS feed_rows, coalesce(sum(found), 0)::BIGINT AS location_rows
FROM web_activity
NATURAL LEFT JOIN (SELECT activity_id, count(*) AS found FROM geo_location GROUP BY ALL)
GROUP BY ALL"""

_JOINED_TABLES = (
    "web_activity",
    "consumers",
    "dim_consumer",
    "geo_location",
    "dim_geography",
    "dim_source",
    "properties",
)
FACT_JOIN_AUDIT = FROM_STORED + _union_all(
    f"""
    SELECT {step}::BIGINT AS step, '{table}' AS matched_table,
           coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS activities,
           coalesce(max(n), 0) AS max_rows_per_activity
    FROM (SELECT count(*) AS n FROM step_{step} GROUP BY activity_id)"""
    for step, table in enumerate(_JOINED_TABLES)
)
