"""DuckDB reference queries for the loads, builds and reports, run on a data directory's tables.

The queries are written for simplicity, not scalability. Surrogate keys that are assigned
non-deterministically are omitted.
"""

from __future__ import annotations

from collections.abc import Iterable

from visitmart.functions.sql import (
    BRAND_CASE_TEMPLATE,
    compact_date_of,
    date_of,
    time_of,
)
from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.schema import (
    ADDRESSES,
    CONSUMERS,
    ENTITY_TABLES,
    IDENTITY_COLUMNS,
    INTEREST_LISTS,
    STAR_TABLES,
    TABLES,
    Table,
)


def page_views_sql(feed_table: str, extra: str = "") -> str:
    """Return SQL that selects page views from a raw feed table."""
    return f"""
    SELECT agrid20, deviceid AS device_id, {time_of("datetime")} AS activity_timestamp, domain,
           page, query AS query_string, ipaddress AS ip_address,
           pagelevelcategory1 AS page_level_cat1, pagelevelcategory2 AS page_level_cat2 {extra}
    FROM {feed_table}"""


def _addresses_sql(feed_table: str) -> str:
    return f"""
    SELECT DISTINCT agrid20, address AS street_address, city, state, zip, zip4::TEXT AS zip4,
           barcode::TEXT AS barcode, dpv, {date_of("load_date")} AS load_date,
           {date_of("update_date")} AS update_date, {date_of("ncoa_date")} AS ncoa_date
    FROM {feed_table}"""


def _surrogate_key_sql(key_column: str, subquery: str) -> str:
    return f"MATERIALIZED (SELECT row_number() OVER (ORDER BY t) AS {key_column}, * FROM ({subquery}) t)"


_IDENTITY_COLUMNS = ", ".join(CONSUMERS.columns)
_INTEREST_FLAGS = ", ".join(
    f"{flag} IS NOT DISTINCT FROM 1 AS {flag}" for flag in INTEREST_LISTS
)

_LOADED_ENTITY_CTES = f"""
staging AS (FROM visit_feed),
consumers AS (SELECT {_IDENTITY_COLUMNS} FROM staging GROUP BY ALL),
devices AS (
    SELECT deviceid AS device_id, devicetype AS device_type FROM staging
    WHERE deviceid IS NOT NULL GROUP BY ALL),
addresses AS {_surrogate_key_sql("address_id", _addresses_sql("staging"))},
demographics AS (
    SELECT agrid20, demo_estimatedincomecode AS estimated_income_code,
           demo_homeownerprobabilitymodel AS homeowner_probability,
           round(demo_lengthofresidence)::BIGINT AS length_of_residence,
           demo_presenceofchildren AS presence_of_children,
           demo_personmaritalstatus AS marital_status
    FROM staging GROUP BY ALL),
properties AS (
    SELECT agrid20, {compact_date_of("prop_ownership_start_date")} AS ownership_start_date,
           round(prop_purchase_price, 2)::DECIMAL(15, 2) AS purchase_price,
           prop_residential_props_owned AS residential_props_owned,
           prop_commercial_props_owned AS commercial_props_owned
    FROM staging GROUP BY ALL),
interests AS (SELECT DISTINCT agrid20, {_INTEREST_FLAGS} FROM staging),
web_activity AS {_surrogate_key_sql("activity_id", page_views_sql("staging"))},
visit_places AS (
    SELECT agrid20, deviceid AS device_id, {time_of("datetime")} AS activity_timestamp,
           geocity AS geo_city, geopostalcode::TEXT AS geo_postal_code,
           round(geolat, 8)::DECIMAL(10, 8) AS geo_lat,
           round(geolong, 8)::DECIMAL(11, 8) AS geo_long
    FROM staging),
geo_location AS (
    SELECT row_number() OVER () AS geo_id, activity_id, COLUMNS('^geo_')
    FROM web_activity NATURAL JOIN visit_places)"""

_STORED_ENTITY_CTES = ", ".join(f"{name} AS (FROM wh_{name})" for name in ENTITY_TABLES)

_STAR_CTES = f"""
dim_date AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id, day AS full_date, year(day) AS year,
           month(day) AS month, quarter(day) AS quarter, dayofweek(day) AS day_of_week
    FROM (SELECT activity_timestamp::DATE AS day FROM web_activity GROUP BY ALL)),
profiles AS (
    SELECT first_name, last_name, email, estimated_income_code AS income_code, marital_status,
           if(il_veterans, 'Y', 'N') AS is_veteran
    FROM consumers NATURAL LEFT JOIN demographics NATURAL LEFT JOIN interests GROUP BY ALL),
places AS (
    SELECT geo_city AS city, state, geo_postal_code AS zip, geo_lat::DOUBLE AS latitude,
           geo_long::DOUBLE AS longitude
    FROM geo_location NATURAL JOIN web_activity NATURAL JOIN addresses GROUP BY ALL),
sites AS (SELECT domain, page_level_cat1 AS category FROM web_activity GROUP BY ALL),
dim_consumer AS {_surrogate_key_sql("consumer_id", "FROM profiles")},
dim_geography AS {_surrogate_key_sql("geo_id", "FROM places")},
dim_source AS {_surrogate_key_sql("source_id", "FROM sites")},
step_0 AS (
    SELECT activity_id, agrid20, activity_timestamp, domain, page_level_cat1 AS category
    FROM web_activity),
step_1 AS (FROM step_0 NATURAL JOIN (SELECT agrid20, email FROM consumers)),
step_2 AS (FROM step_1 NATURAL JOIN dim_consumer),
step_3 AS (
    FROM step_2
    NATURAL JOIN (SELECT activity_id, geo_city AS city, geo_postal_code AS zip FROM geo_location)),
step_4 AS (FROM step_3 NATURAL JOIN dim_geography),
step_5 AS (FROM step_4 NATURAL JOIN dim_source),
step_6 AS (FROM step_5 NATURAL LEFT JOIN properties),
fact_marketing AS (SELECT row_number() OVER () AS fact_id, * FROM step_6)"""

# WITH clauses that define the entities and star schema, from the feed or the stored entities.
FROM_FEED = f"WITH {_LOADED_ENTITY_CTES}, {_STAR_CTES}"
FROM_STORED = f"WITH {_STORED_ENTITY_CTES}, {_STAR_CTES}"


def _row_counts_sql(tables: Iterable[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
        for table in tables
    )


STAGE_SNAPSHOT = "FROM visit_feed"
NORMALIZE_FEED = f"{FROM_FEED} {_row_counts_sql(['staging', *ENTITY_TABLES])}"
BUILD_STAR_SCHEMA = f"{FROM_STORED} {_row_counts_sql(STAR_TABLES)}"
BUILD_WAREHOUSE = (
    f"{FROM_FEED} {_row_counts_sql(['staging', *ENTITY_TABLES, *STAR_TABLES])}"
)
RESUME_WAREHOUSE_BUILD = f"""
SELECT *, table_name NOT IN {tuple(STAR_TABLES)} AS reused FROM ({BUILD_WAREHOUSE})"""

LOAD_CONSUMERS = f"{FROM_FEED} FROM consumers"
LOAD_DEVICES = f"{FROM_FEED} FROM devices"
LOAD_ADDRESSES = f"{FROM_FEED} FROM addresses"
LOAD_DEMOGRAPHICS = f"{FROM_FEED} FROM demographics"
LOAD_PROPERTIES = f"{FROM_FEED} FROM properties"
LOAD_INTERESTS = f"{FROM_FEED} FROM interests"
LOAD_WEB_ACTIVITY = page_views_sql("visit_feed")
LOAD_GEO_LOCATION = (
    f"{FROM_FEED} SELECT visit_places.* FROM web_activity NATURAL JOIN visit_places"
)

DIM_DATE = f"{FROM_STORED} FROM dim_date"
DIM_CONSUMER = f"{FROM_STORED} FROM dim_consumer"
DIM_GEOGRAPHY = f"{FROM_STORED} FROM dim_geography"
DIM_SOURCE = f"{FROM_STORED} FROM dim_source"
FACT_MARKETING = f"""{FROM_STORED}
SELECT consumer_id, geo_id, source_id, purchase_price::DOUBLE AS purchase_price,
       activity_timestamp AS visit_timestamp, activity_id, agrid20, email, income_code, city, state,
       zip, domain, category
FROM fact_marketing"""

VISIT_GRAIN_FACT = """
SELECT activity_id, agrid20, strftime(activity_timestamp, '%Y%m%d')::BIGINT AS date_id,
       activity_timestamp AS visit_timestamp, domain, page_level_cat1 AS category,
       geo_city AS city, geo_postal_code AS zip, purchase_price
FROM wh_web_activity
NATURAL LEFT JOIN (SELECT DISTINCT ON (activity_id) * FROM wh_geo_location ORDER BY geo_id)
NATURAL LEFT JOIN (
    SELECT DISTINCT ON (agrid20) * FROM wh_properties WHERE purchase_price IS NOT NULL
    ORDER BY ownership_start_date DESC NULLS LAST, purchase_price DESC)"""

_ROLLUP = """
SELECT (4 - bit_count(grouping(year, quarter, state, category)))::BIGINT AS level,
       year, quarter, state, category, count(*) AS fact_rows,
       count(DISTINCT consumer_id) AS profiles, count(DISTINCT geo_id) AS places
FROM (SELECT *, year(activity_timestamp) AS year, quarter(activity_timestamp) AS quarter
      FROM fact_marketing)
GROUP BY ROLLUP (year, quarter, state, category) HAVING count(*) > 0"""
STAR_ROLLUP = FROM_STORED + _ROLLUP
STORED_STAR_ROLLUP = FROM_FEED + _ROLLUP

_REPORT_CTES = f""",
incomes AS (
    SELECT estimated_income_code, count(agrid20) AS consumer_count FROM demographics
    WHERE estimated_income_code IS NOT NULL GROUP BY ALL),
months AS (
    SELECT date_trunc('month', activity_timestamp)::TIMESTAMP AS activity_date,
           count(*) AS total_visits
    FROM web_activity GROUP BY ALL),
brands AS (
    SELECT {BRAND_CASE_TEMPLATE.format("device_type")} AS device_brand, count(*) AS session_count
    FROM web_activity NATURAL JOIN devices GROUP BY ALL),
cities AS (SELECT city, state, count(agrid20) AS resident_count FROM addresses GROUP BY ALL),
states AS (SELECT state, sum(resident_count)::BIGINT AS resident_count FROM cities GROUP BY ALL),
top_cities AS (
    SELECT *, row_number() OVER (ORDER BY -resident_count, city, state) AS position
    FROM cities QUALIFY position <= 10),
top_states AS (
    SELECT *, row_number() OVER (ORDER BY -resident_count, state) AS position
    FROM states QUALIFY position <= 10)"""

_ALL_REPORTS = f"""{_REPORT_CTES}
SELECT 'income_distribution' AS report, estimated_income_code AS label, NULL::TEXT AS state,
       row_number() OVER (ORDER BY estimated_income_code) AS position, consumer_count AS total
FROM incomes
UNION ALL
SELECT 'monthly_visits', strftime(activity_date, '%Y-%m'), NULL,
       row_number() OVER (ORDER BY activity_date), total_visits
FROM months
UNION ALL SELECT 'device_brand_sessions', device_brand, NULL, NULL, session_count FROM brands
UNION ALL SELECT 'top_states', state, NULL, position, resident_count FROM top_states
UNION ALL SELECT 'top_cities', city, state, position, resident_count FROM top_cities"""

INCOME_DISTRIBUTION = f"{FROM_STORED}{_REPORT_CTES} FROM incomes ORDER BY ALL"
MONTHLY_VISITS = f"{FROM_STORED}{_REPORT_CTES} FROM months ORDER BY ALL"
DEVICE_BRAND_SESSIONS = f"{FROM_STORED}{_REPORT_CTES} FROM brands"
TOP_STATES = f"{FROM_STORED}{_REPORT_CTES} SELECT * EXCLUDE position FROM top_states ORDER BY position"
TOP_CITIES = f"{FROM_STORED}{_REPORT_CTES} SELECT * EXCLUDE position FROM top_cities ORDER BY position"
PUBLISH_REPORTS = FROM_STORED + _ALL_REPORTS
FEED_TO_REPORTS = FROM_FEED + _ALL_REPORTS

SURROGATE_KEYS = """
SELECT row_number() OVER (ORDER BY agrid20, deviceid, datetime, domain, page) AS visit_key,
       agrid20, deviceid, datetime, domain, page
FROM visit_feed"""

VISIT_RANK = """
SELECT activity_id, agrid20, activity_timestamp, row_number() OVER visits AS user_visit_rank
FROM wh_web_activity WHERE agrid20 IS NOT NULL
WINDOW visits AS (PARTITION BY agrid20 ORDER BY activity_timestamp, activity_id)"""

_PROFILE_COLUMNS = (
    "first_name, last_name, email, income_code, marital_status, is_veteran"
)
CONSUMER_HISTORY = f"""
WITH sightings AS (
    SELECT agrid20, {time_of("datetime")} AS valid_from, first_name, last_name, email,
           demo_estimatedincomecode AS income_code, demo_personmaritalstatus AS marital_status,
           if(il_veterans = 1, 'Y', 'N') AS is_veteran
    FROM visit_feed WHERE agrid20 IS NOT NULL AND valid_from IS NOT NULL),
chosen AS (
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY agrid20, valid_from ORDER BY {_PROFILE_COLUMNS}) = 1),
starts AS (
    FROM chosen WINDOW visits AS (PARTITION BY agrid20 ORDER BY valid_from)
    QUALIFY [{_PROFILE_COLUMNS}] IS DISTINCT FROM lag([{_PROFILE_COLUMNS}]) OVER visits)
SELECT agrid20, row_number() OVER visits AS version, {_PROFILE_COLUMNS}, valid_from,
       lead(valid_from) OVER visits AS valid_to
FROM starts WINDOW visits AS (PARTITION BY agrid20 ORDER BY valid_from)"""


def _latest_known_join_sql(*columns: str) -> str:
    return f"""
    NATURAL LEFT JOIN (
        SELECT DISTINCT ON (agrid20) agrid20, {", ".join(columns)} FROM visit_feed
        WHERE trim({columns[0]}, ' ') <> ''
        ORDER BY {time_of("datetime")} DESC, {" DESC, ".join(columns)} DESC)"""


GOLDEN_CONSUMERS = f"""
FROM (SELECT DISTINCT agrid20 FROM visit_feed WHERE agrid20 IS NOT NULL)
{_latest_known_join_sql("agrid15")} {_latest_known_join_sql("first_name")} {_latest_known_join_sql("last_name")}
{_latest_known_join_sql("email", "md5_email", "sha256_email")}"""


def _row_count_after_append_sql(table: Table) -> str:
    columns = ", ".join(table.given_columns)
    new_rows_sql = f"SELECT {columns} FROM {table.name}"
    if "activity_id" not in table.columns:
        new_rows_sql += f" EXCEPT SELECT {columns} FROM wh_{table.name}"
    return f"""
    SELECT '{table.name}' AS table_name,
           count(*) + (SELECT count(*) FROM wh_{table.name}) AS row_count
    FROM ({new_rows_sql})"""


APPEND_FEED = FROM_FEED + " UNION ALL ".join(
    map(_row_count_after_append_sql, ENTITY_TABLES.values())
)

_NEW_ACTIVITY_ID_EXPR = """activity_id + (
    SELECT coalesce(max(activity_id), 0)
    FROM (FROM wh_web_activity UNION ALL BY NAME FROM wh_geo_location))"""


def _appended_table_cte(table: Table) -> str:
    columns = ", ".join(
        table.columns if table.name == "web_activity" else table.given_columns
    )
    existing_rows_sql = f"SELECT {columns} FROM wh_{table.name}"
    if "activity_id" in table.columns:
        new_rows_sql = f"SELECT {columns.replace('activity_id', _NEW_ACTIVITY_ID_EXPR)} FROM {table.name}"
    else:
        new_rows_sql = f"SELECT {columns} FROM {table.name} EXCEPT {existing_rows_sql}"
    return f"{table.name} AS ({existing_rows_sql} UNION ALL (WITH {_LOADED_ENTITY_CTES} {new_rows_sql}))"


APPEND_FACT_ROWS = f"""
WITH before AS (
    {FROM_STORED}
    SELECT [agrid20, activity_timestamp::TEXT] AS moment, email, count(*) AS fact_rows,
           count(DISTINCT consumer_id) AS had
    FROM step_6 GROUP BY ALL),
{", ".join(map(_appended_table_cte, ENTITY_TABLES.values()))}, {_STAR_CTES},
kept AS (
    SELECT moment, sum(fact_rows // had * least(had, has))::BIGINT AS kept
    FROM before JOIN (SELECT email, count(*) AS has FROM profiles GROUP BY ALL) USING (email)
    GROUP BY ALL),
ranked AS (
    SELECT *, [agrid20, activity_timestamp::TEXT] AS moment,
           activity_id IN (SELECT activity_id FROM wh_web_activity) AS earlier,
           row_number() OVER (PARTITION BY agrid20 ORDER BY activity_timestamp) AS place
    FROM step_6)
SELECT agrid20, activity_timestamp AS visit_timestamp, coalesce(max(kept), 0) AS kept_rows,
       count(*) FILTER (earlier) - kept_rows AS gained_rows,
       count(*) FILTER (NOT earlier) AS feed_rows, count(purchase_price) AS priced_rows,
       count(DISTINCT consumer_id) AS profiles, count(DISTINCT geo_id) AS places,
       min(place) AS first_rank, max(place) AS last_rank
FROM ranked LEFT JOIN kept USING (moment) GROUP BY agrid20, activity_timestamp"""

_REMAINING_ENTITY_CTES = "".join(
    f"{name} AS (FROM wh_{name} ANTI JOIN erased USING (agrid20)), "
    for name, table in ENTITY_TABLES.items()
    if "agrid20" in table.columns
)
ERASE_CONSUMERS = f"""
WITH before AS ({FROM_STORED} {_row_counts_sql(TABLES)}),
erased AS (
    FROM wh_web_activity
    WHERE agrid20 IN (SELECT agrid20 FROM wh_web_activity WHERE device_id = '{OPT_OUT_DEVICE}')),
{_REMAINING_ENTITY_CTES}
geo_location AS (FROM wh_geo_location ANTI JOIN erased USING (activity_id)),
unused AS (FROM erased ANTI JOIN web_activity USING (device_id)),
devices AS (FROM wh_devices ANTI JOIN unused USING (device_id)),
{_STAR_CTES}
SELECT table_name, before.row_count AS rows_before, rows_before - after.row_count AS rows_erased,
       after.row_count AS rows_after
FROM before JOIN ({_row_counts_sql(TABLES)}) after USING (table_name)"""

APPEND_WEB_ACTIVITY = f"""
SELECT * RENAME (activity_id AS previous_id) FROM wh_web_activity
UNION ALL SELECT NULL, * FROM ({LOAD_WEB_ACTIVITY})"""

MERGE_ADDRESSES = f"""
SELECT * RENAME (address_id AS previous_id) FROM wh_addresses
UNION ALL
SELECT NULL, *
FROM ({_addresses_sql("visit_feed")}
      EXCEPT SELECT {", ".join(ADDRESSES.given_columns)} FROM wh_addresses)"""

EXTEND_DIM_SOURCE = f"""{FROM_STORED}
SELECT *, false AS is_new FROM sites
UNION ALL
SELECT *, true FROM (SELECT domain, pagelevelcategory1 FROM visit_feed EXCEPT FROM sites)"""

UPSERT_CONSUMERS = f"""
WITH latest AS (
    SELECT {_IDENTITY_COLUMNS} FROM visit_deliveries WHERE agrid20 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agrid20 ORDER BY received_at DESC, {", ".join(IDENTITY_COLUMNS)}) = 1)
SELECT *, 'kept' AS action FROM wh_consumers ANTI JOIN latest USING (agrid20)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN wh_consumers USING (agrid20)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN wh_consumers USING (agrid20)"""

REFRESH_MONTHLY_VISITS = f"""
SELECT date_trunc('month', activity_timestamp)::TIMESTAMP AS activity_date,
       count(*) FILTER (stored) AS visits_before, count(*) FILTER (NOT stored) AS visits_added,
       count(*) AS total_visits
FROM (SELECT activity_timestamp, true AS stored FROM wh_web_activity
      UNION ALL SELECT {time_of("datetime")}, false FROM visit_deliveries)
GROUP BY ALL"""

REFRESH_VISIT_RANKS = f"""
SELECT activity_id, ranked.agrid20, user_visit_rank AS old_rank,
       user_visit_rank + count(*) AS new_rank
FROM ({VISIT_RANK}) ranked
JOIN ({page_views_sql("visit_deliveries")}) delivered
  ON delivered.agrid20 = ranked.agrid20
 AND delivered.activity_timestamp < coalesce(ranked.activity_timestamp, 'infinity')
GROUP BY activity_id, ranked.agrid20, user_visit_rank"""

CREATE_TABLE = f"""{FROM_STORED} {_row_counts_sql(ENTITY_TABLES)} UNION ALL SELECT unnest({list(STAR_TABLES)}), 0"""
INSERT_SELECT = (
    f"{_addresses_sql('visit_feed')} UNION ALL {_addresses_sql('visit_deliveries')}"
)
PROJECT_RENAME = LOAD_WEB_ACTIVITY
FILTER_NOT_NULL = (
    "SELECT deviceid, devicetype FROM visit_feed WHERE deviceid IS NOT NULL"
)
DISTINCT_ROWS = "SELECT DISTINCT * FROM wh_consumers"
JOIN_INNER = """
SELECT device_id, activity_id, device_type FROM wh_web_activity NATURAL JOIN wh_devices"""
JOIN_LEFT = """
SELECT agrid20, activity_id, purchase_price FROM wh_web_activity NATURAL LEFT JOIN wh_properties"""
JOIN_COMPOSITE = f"""{FROM_STORED}
SELECT geo_city, geo_postal_code, activity_id, state, latitude, longitude
FROM geo_location JOIN places ON geo_city = city AND geo_postal_code = zip"""
JOIN_COMPUTED_KEY = f"""{FROM_FEED}
SELECT agrid20, device_id, activity_timestamp, page, geo_city
FROM web_activity NATURAL JOIN visit_places"""
JOIN_STAR = f"""{FROM_STORED}
SELECT activity_id, agrid20, domain, category AS page_level_cat1, email, income_code,
       city AS geo_city, zip AS geo_postal_code, state, purchase_price
FROM step_6"""
GROUP_COUNT = f"{FROM_STORED}{_REPORT_CTES} FROM cities"
GROUP_BY_EXPRESSION = """
SELECT dayofweek(activity_timestamp) AS day_of_week, count(*) AS total_visits
FROM wh_web_activity GROUP BY ALL"""
SORT_ASCENDING = (
    "SELECT activity_timestamp, activity_id FROM wh_web_activity ORDER BY ALL"
)
TOP_K = """
SELECT domain, count(*) AS visits FROM wh_web_activity
GROUP BY ALL ORDER BY visits DESC, domain LIMIT 10"""
