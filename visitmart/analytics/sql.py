"""DuckDB reference queries for the analyses, run on the tables in a data directory.

The queries favour simplicity over scalability. Those prefixed with ``EXACT_`` compute the exact
values that the sketch-based analyses estimate.
"""

from __future__ import annotations

from visitmart.functions.text import OPT_OUT_DEVICE

_CURRENT_ADDRESSES = """(
    SELECT DISTINCT ON (agrid20) agrid20, city, state FROM wh_addresses
    ORDER BY update_date DESC NULLS LAST, address_id DESC)"""
_TIMESTAMPED_VISITS = """(
    SELECT *, activity_timestamp AS time, page_level_cat1 AS category FROM wh_web_activity
    WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL)"""
_JOURNEY_WINDOW = "WINDOW journey AS (PARTITION BY agrid20 ORDER BY time, activity_id)"
_STEPS_CTE = f"""steps AS (
    SELECT agrid20, category, time, row_number() OVER journey AS nth
    FROM {_TIMESTAMPED_VISITS} WHERE category IS NOT NULL {_JOURNEY_WINDOW})"""

CONSUMER_PROFILE = f"""
SELECT agrid20, emails, city, state, coalesce(visits, 0) AS visits, coalesce(devices, 0) AS devices,
       first_visit, last_visit, top_category
FROM (SELECT agrid20, count(DISTINCT email) AS emails FROM wh_consumers GROUP BY ALL)
NATURAL LEFT JOIN {_CURRENT_ADDRESSES}
NATURAL LEFT JOIN (
    SELECT agrid20, count(*) AS visits, count(DISTINCT device_id) AS devices,
           min(activity_timestamp) AS first_visit, max(activity_timestamp) AS last_visit
    FROM wh_web_activity GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT DISTINCT ON (agrid20) agrid20, page_level_cat1 AS top_category FROM wh_web_activity
    WHERE page_level_cat1 IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, top_category)
WHERE agrid20 IS NOT NULL"""

HOUSEHOLD_SUMMARY = """
SELECT agrid15, count(DISTINCT agrid20) AS consumers,
       count(DISTINCT agrid20) FILTER (il_vin) AS vehicle_owners,
       count(DISTINCT activity_id) AS visits, max(activity_timestamp) AS last_visit
FROM wh_consumers NATURAL LEFT JOIN wh_interests NATURAL LEFT JOIN wh_web_activity
WHERE agrid15 IS NOT NULL AND agrid20 IS NOT NULL GROUP BY ALL"""

RESIDENTS_PER_STATE = f"""
SELECT nullif(upper(trim(state, ' ')), '') AS state, count(*) AS residents
FROM {_CURRENT_ADDRESSES} WHERE agrid20 IS NOT NULL GROUP BY ALL"""

PRICE_BY_INCOME = """
SELECT income_code, count(*) AS consumers, avg(purchase_price) AS mean_price,
       median(purchase_price::DOUBLE) AS median_price
FROM (SELECT DISTINCT ON (agrid20) * FROM wh_properties
      WHERE agrid20 IS NOT NULL AND purchase_price > 0
      ORDER BY ownership_start_date DESC NULLS LAST, purchase_price DESC)
NATURAL LEFT JOIN (
    SELECT agrid20, max(estimated_income_code) AS income_code FROM wh_demographics GROUP BY ALL)
GROUP BY ALL"""

INTEREST_LIST_AFFINITY = """
WITH visited AS (
    SELECT DISTINCT agrid20, page_level_cat1 AS category
    FROM wh_web_activity SEMI JOIN wh_interests USING (agrid20)),
listed AS (
    SELECT DISTINCT agrid20, list_name
    FROM (UNPIVOT wh_interests ON COLUMNS('^il_') INTO NAME list_name VALUE is_member)
    SEMI JOIN visited USING (agrid20) WHERE is_member)
SELECT list_name, category, members, visitors,
       visitors / members / (everyone / (SELECT count(DISTINCT agrid20) FROM visited)) AS affinity
FROM (SELECT list_name, category, count(*) AS visitors
      FROM listed NATURAL JOIN visited GROUP BY ALL)
NATURAL JOIN (SELECT list_name, count(*) AS members FROM listed GROUP BY ALL)
NATURAL JOIN (SELECT category, count(*) AS everyone FROM visited GROUP BY ALL)"""

EXPORT_AUDIENCE = """
SELECT lower(sha256_email) AS sha256_email, count(DISTINCT agrid20) AS consumers,
       max(activity_timestamp) AS last_visit
FROM wh_web_activity NATURAL JOIN wh_interests NATURAL JOIN wh_consumers
WHERE activity_timestamp >= '2024-01-01' AND page_level_cat1 IN ('financing', 'quote') AND il_vin
  AND regexp_full_match(sha256_email, '[[:xdigit:]]{64}')
GROUP BY ALL"""

TOP_DOMAINS_PER_STATE = f"""
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY -consumers, -visits, domain) AS position,
       domain, consumers, visits
FROM (SELECT state, lower(domain) AS domain, count(DISTINCT agrid20) AS consumers,
             count(*) AS visits
      FROM wh_web_activity NATURAL JOIN {_CURRENT_ADDRESSES}
      WHERE state IS NOT NULL AND domain IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5"""

DAILY_TRAFFIC_TREND = """
WITH dated AS (SELECT *, activity_timestamp::DATE AS visit_date FROM wh_web_activity),
calendar AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE
           AS visit_date
    FROM dated),
daily AS (
    SELECT visit_date, count(activity_id) AS visits, count(DISTINCT agrid20) AS consumers
    FROM calendar NATURAL LEFT JOIN dated GROUP BY ALL)
SELECT *, if(count(*) OVER week = 7, avg(visits) OVER week, NULL) AS baseline,
       coalesce(visits > 2 * baseline, false) AS surge
FROM daily WINDOW week AS (ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def _query_parameter_sql(name: str) -> str:
    first_match = (
        f"[piece FOR piece IN pieces IF split_part(piece, '=', 1) = '{name}'][1]"
    )
    return f"nullif(substr({first_match}, {len(name) + 2}), '')"


CAMPAIGN_TRAFFIC = f"""
SELECT {_query_parameter_sql("utm_source")} AS source, {_query_parameter_sql("utm_campaign")} AS campaign, count(*) AS visits,
       count(DISTINCT agrid20) AS consumers
FROM (SELECT agrid20, split(regexp_replace(lower(query_string), '^[?]', ''), '&') AS pieces
      FROM wh_web_activity)
GROUP BY ALL"""

DOMAIN_AFFINITY = """
WITH visitors AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS reach
    FROM (SELECT DISTINCT agrid20, lower(domain) AS domain FROM wh_web_activity
          WHERE agrid20 IS NOT NULL AND domain IS NOT NULL))
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_consumers,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT agrid20) FROM visitors) / (a.reach * b.reach) AS lift
FROM visitors a JOIN visitors b ON a.agrid20 = b.agrid20 AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.reach, b.reach HAVING count(*) >= 3"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT agrid20, date_trunc('month', min(time))::DATE AS cohort_month
    FROM {_TIMESTAMPED_VISITS} GROUP BY agrid20)
SELECT cohort_month, datediff('month', cohort_month, time::DATE) AS months_since,
       count(DISTINCT agrid20) AS active_consumers, cohort_size,
       count(DISTINCT agrid20) / cohort_size AS retention
FROM {_TIMESTAMPED_VISITS} NATURAL JOIN cohorts
NATURAL JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
GROUP BY cohort_month, months_since, cohort_size"""

VISIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(time - lag(time) OVER journey > INTERVAL 30 MINUTES, true) AS opens
    FROM {_TIMESTAMPED_VISITS} {_JOURNEY_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER journey AS session_no FROM marked {_JOURNEY_WINDOW})
SELECT agrid20, session_no, min(time) AS session_start, max(time) AS session_end,
       count(*) AS visits, count(DISTINCT domain) AS domains,
       first(domain ORDER BY time, activity_id) AS entry_domain,
       last(domain ORDER BY time, activity_id) AS exit_domain
FROM numbered GROUP BY ALL"""

CATEGORY_TRANSITIONS = f"""
WITH {_STEPS_CTE}
SELECT a.category AS from_category, b.category AS to_category, count(*) AS transitions,
       count(DISTINCT a.agrid20) AS consumers, avg(epoch(b.time - a.time)) / 60 AS mean_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS share
FROM steps a JOIN steps b ON a.agrid20 = b.agrid20 AND a.nth + 1 = b.nth
GROUP BY a.category, b.category"""

FREQUENT_JOURNEYS = f"""
WITH {_STEPS_CTE},
ends AS (SELECT agrid20, category, min(nth) AS low, max(nth) AS high FROM steps GROUP BY ALL),
pairs AS (
    SELECT agrid20, ends.category AS step_1, steps.category AS step_2, nth
    FROM ends JOIN steps USING (agrid20) WHERE low < nth),
patterns AS (
    SELECT agrid20, step_1, step_2, NULL AS step_3 FROM pairs
    UNION
    SELECT agrid20, step_1, step_2, category FROM pairs NATURAL JOIN ends WHERE nth < high),
everyone AS (SELECT count(DISTINCT agrid20) FROM steps)
SELECT step_1, step_2, step_3, count(*) AS consumers, count(*) / (FROM everyone) AS support
FROM patterns GROUP BY step_1, step_2, step_3 HAVING count(*) * 20 >= (FROM everyone)"""

QUOTE_FUNNEL = f"""
WITH RECURSIVE {_STEPS_CTE},
stages(stage, category) AS (
    VALUES (1, 'research'), (2, 'listings'), (3, 'financing'), (4, 'quote')),
reached AS (
    SELECT 1 AS stage, agrid20, min(nth) AS nth, min(time) AS time, min(time) AS began
    FROM steps WHERE category = 'research' GROUP BY agrid20
    UNION ALL
    SELECT stages.stage, steps.agrid20, min(steps.nth), min(steps.time), min(began)
    FROM reached JOIN stages ON stages.stage = reached.stage + 1
    JOIN steps ON steps.agrid20 = reached.agrid20 AND steps.category = stages.category
    WHERE steps.nth > reached.nth GROUP BY ALL)
SELECT stage::BIGINT AS stage, category, count(agrid20) AS consumers,
       avg(epoch(time - began)) / 3600 AS mean_hours
FROM stages NATURAL LEFT JOIN reached GROUP BY ALL"""

QUOTE_ATTRIBUTION = f"""
WITH touches AS (
    SELECT touch.domain, count(*) OVER (PARTITION BY won.activity_id) AS n,
           row_number() OVER (PARTITION BY won.activity_id ORDER BY touch.time, touch.activity_id)
           AS nth
    FROM {_TIMESTAMPED_VISITS} won JOIN {_TIMESTAMPED_VISITS} touch USING (agrid20)
    WHERE won.category = 'quote' AND touch.category IS DISTINCT FROM 'quote'
      AND touch.domain IS NOT NULL
      AND touch.time < won.time AND touch.time >= won.time - INTERVAL 168 HOURS)
SELECT domain, count(*) FILTER (nth = 1) AS first_touch, count(*) FILTER (nth = n) AS last_touch,
       sum(1 / n) AS linear_credit
FROM touches GROUP BY ALL"""

ADDRESS_AT_VISIT = """
SELECT DISTINCT ON (activity_id)
       activity_id, address_id, coalesce(update_date, load_date) AS effective_date, city, state
FROM wh_web_activity visit LEFT JOIN wh_addresses home
  ON home.agrid20 = visit.agrid20 AND coalesce(update_date, load_date) <= activity_timestamp::DATE
ORDER BY effective_date DESC, address_id DESC"""

STATE_MOVES = """
WITH homes AS (
    SELECT agrid20, address_id, upper(trim(state, ' ')) AS to_state,
           coalesce(update_date, load_date) AS since
    FROM wh_addresses WHERE agrid20 IS NOT NULL AND to_state <> '' AND since IS NOT NULL)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT agrid20) AS consumers
FROM (SELECT *, lag(to_state) OVER (PARTITION BY agrid20 ORDER BY since, address_id) AS from_state
      FROM homes)
WHERE from_state <> to_state GROUP BY ALL"""

TRAVEL_BETWEEN_VISITS = f"""
WITH points AS (
    SELECT DISTINCT ON (activity_id) activity_id, radians(geo_lat) AS lat, radians(geo_long) AS lon
    FROM wh_geo_location
    WHERE abs(geo_lat) <= 90 AND abs(geo_long) <= 180 AND (geo_lat <> 0 OR geo_long <> 0)
    ORDER BY geo_id),
hops AS (
    SELECT agrid20,
           sin((lat - lag(lat) OVER journey) / 2) ** 2
           + cos(lat) * cos(lag(lat) OVER journey) * sin((lon - lag(lon) OVER journey) / 2) ** 2
           AS haversine
    FROM {_TIMESTAMPED_VISITS} NATURAL JOIN points {_JOURNEY_WINDOW})
SELECT agrid20, count(*) AS hops, sum(km) AS total_km, max(km) AS longest_km
FROM (SELECT agrid20, 2 * 6371 * asin(sqrt(least(haversine, 1))) AS km
      FROM hops WHERE haversine IS NOT NULL)
GROUP BY ALL"""

VISIT_HOTSPOTS = """
WITH RECURSIVE cells AS (
    SELECT [floor(geo_lat * 10)::BIGINT, floor(geo_long * 10)::BIGINT] AS cell,
           count(DISTINCT activity_id) AS visits
    FROM wh_geo_location
    WHERE geo_lat IS NOT NULL AND geo_long IS NOT NULL AND (geo_lat <> 0 OR geo_long <> 0)
    GROUP BY ALL),
dense AS (FROM cells WHERE visits >= (SELECT avg(visits) FROM cells)),
reach AS (
    SELECT cell, cell AS other FROM dense
    UNION
    SELECT reach.cell, dense.cell FROM reach JOIN dense
    ON abs(dense.cell[1] - other[1]) <= 1 AND abs(dense.cell[2] - other[2]) <= 1)
SELECT cell[1] AS cell_lat, cell[2] AS cell_long, visits, name[1] AS hotspot_lat,
       name[2] AS hotspot_long, sum(visits) OVER (PARTITION BY name)::BIGINT AS hotspot_visits
FROM dense NATURAL JOIN (SELECT cell, min(other) AS name FROM reach GROUP BY ALL)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT agrid20, 'email ' || nullif(lower(trim(email, ' ')), '') AS mark FROM wh_consumers
    UNION
    SELECT agrid20, 'device ' || nullif(nullif(device_id, ''), '{OPT_OUT_DEVICE}')
    FROM wh_web_activity),
ties AS (
    SELECT DISTINCT a.agrid20 AS near, b.agrid20 AS far FROM marks a JOIN marks b USING (mark)
    WHERE near <> far),
reach AS (
    SELECT agrid20, agrid20 AS near FROM marks WHERE agrid20 IS NOT NULL
    UNION
    SELECT agrid20, far FROM reach NATURAL JOIN ties)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT agrid20, min(near) AS cluster_id FROM reach GROUP BY ALL)"""

APPROX_FREQUENT_PAGES = """
SELECT domain, page, count(*) AS visits FROM wh_web_activity
WHERE domain IS NOT NULL AND page IS NOT NULL
GROUP BY domain, page QUALIFY count(*) * 10000 >= 6 * sum(count(*)) OVER ()"""

EXACT_REACH = """
SELECT date_trunc('month', activity_timestamp)::DATE AS visit_month, page_level_cat1 AS category,
       count(*) AS visits, count(DISTINCT agrid20) AS consumers,
       count(DISTINCT device_id) AS devices
FROM wh_web_activity GROUP BY ALL"""

EXACT_AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT page_level_cat1 AS category, list(DISTINCT agrid20) AS ids FROM wh_web_activity
    WHERE agrid20 IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT a.category AS category_a, b.category AS category_b,
       list_unique(a.ids || b.ids)::BIGINT AS either_consumers,
       len(list_intersect(a.ids, b.ids)) AS both_consumers
FROM audiences a JOIN audiences b ON a.category < b.category"""

EXACT_PRICES_BY_STATE = f"""
SELECT state, list(purchase_price ORDER BY purchase_price) AS prices
FROM wh_properties NATURAL LEFT JOIN {_CURRENT_ADDRESSES} WHERE purchase_price > 0 GROUP BY ALL"""

SCREEN_VISITS = f"""
WITH plain AS (
    SELECT visit_id, agrid20 AS consumer, nullif(device_id, '{OPT_OUT_DEVICE}') AS device,
        ip_address AS ip, date_trunc('minute', activity_timestamp) AS seen,
        upper(geo_city) AS city, domain, page
    FROM unscreened_visits
), pooled AS (
    SELECT DISTINCT kind, [consumer, device, ip][kind] AS id
    FROM plain, range(1, 4) kinds(kind) WHERE seen IS NOT NULL
    GROUP BY kind, id, seen::DATE
    HAVING count(DISTINCT [device, ip, consumer][kind]) > 3
        AND count(DISTINCT [ip, consumer, device][kind]) > 3
), sighted AS (
    SELECT * REPLACE (
        if(consumer IN (SELECT id FROM pooled WHERE kind = 1), NULL, consumer) AS consumer,
        if(device IN (SELECT id FROM pooled WHERE kind = 2), NULL, device) AS device,
        if(ip IN (SELECT id FROM pooled WHERE kind = 3), NULL, ip) AS ip)
    FROM plain
), trails AS (
    SELECT *, [[consumer, device], [consumer, ip], [device, ip]][kind] AS trail
    FROM sighted, range(1, 4) kinds(kind) WHERE seen IS NOT NULL AND list_count(trail) > 0
), paused AS (
    SELECT *, seen - lag(seen) OVER (PARTITION BY kind, trail ORDER BY seen) AS pause FROM trails
), stints AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 4 HOUR)
            OVER (PARTITION BY kind, trail ORDER BY seen) AS stint,
        count(DISTINCT (consumer, device, ip, city, domain, page))
            OVER (PARTITION BY kind, trail, seen) AS pace
    FROM paused
), per_stint AS (
    SELECT visit_id, max(pace) OVER own AS peak,
        count(DISTINCT date_trunc('hour', seen)) OVER own AS hours,
        count(DISTINCT consumer) OVER own AS consumers, count(DISTINCT device) OVER own AS devices,
        count(DISTINCT city) OVER own AS cities
    FROM stints WINDOW own AS (PARTITION BY kind, trail, stint)
), signals AS (
    SELECT visit_id, coalesce(max(peak), 0) AS peak_per_minute,
        coalesce(max(hours), 0) AS active_hours, coalesce(max(consumers), 0) AS consumers,
        coalesce(max(devices), 0) AS devices, coalesce(max(cities), 0) AS cities
    FROM sighted LEFT JOIN per_stint USING (visit_id) GROUP BY visit_id
), rated AS (
    SELECT *, (seen, city, domain, page) AS viewed,
        [peak_per_minute / 6, active_hours / 10, consumers / 3, devices / 3, cities / 3] AS rates
    FROM signals JOIN sighted USING (visit_id)
), judged AS (
    SELECT *, count(DISTINCT viewed) FILTER (list_max(rates) > 1) OVER own
        / greatest(count(DISTINCT viewed) FILTER (seen IS NOT NULL) OVER own, 1) AS scripted_share,
        list_append(rates, scripted_share / 0.5) AS excess
    FROM rated WINDOW own AS (PARTITION BY consumer, device, ip)
)
SELECT visit_id, peak_per_minute, active_hours, consumers, devices, cities, scripted_share,
    list_max(excess) ** 2 / (1 + list_max(excess) ** 2) AS score, list_max(excess) > 1 AS flagged,
    nullif(array_to_string(list_where(
        ['peak_per_minute', 'active_hours', 'consumers', 'devices', 'cities', 'scripted_share'],
        [rate > 1 FOR rate IN excess]), ','), '') AS reasons
FROM judged
"""
