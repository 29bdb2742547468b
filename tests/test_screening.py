"""Tests for visit-level bot screening. All users, bots and IDs in the scenarios are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col

from tests import made_up
from visitmart.analytics.screening import screen_visits
from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.plans.current import get_first_locations
from visitmart.sources.inputs import UNSCREENED_TABLE, read_entity

EVENING = datetime(2024, 3, 9, 22)


def make_page_views(
    count: int, minutes_apart: float | None, id_template: str, city="Elm", page="/{}"
) -> list[dict]:
    """Build page views from ``"consumer device ip"``; ``{}`` is the row index and ``-`` is null."""
    rows = []
    for i in range(count):
        values = (
            None if value == "-" else value
            for value in id_template.format(i, i).split()
        )
        row = dict(zip(("agrid20", "device_id", "ip_address"), values))
        if minutes_apart is not None:
            row["activity_timestamp"] = EVENING + timedelta(minutes=i * minutes_apart)
        rows.append(row | {"geo_city": city.format(i), "page": page.format(i)})
    return rows


# Scenario name -> (visits, expected first flag reason or None).
VISITORS = {
    "reader": (make_page_views(20, 3, "ann phone home"), None),
    "burst under the reader's id": (
        make_page_views(12, 0.05, "ann bot1 host1"),
        "peak_per_minute",
    ),
    "burst at the reader's home": (
        make_page_views(12, 0.05, f"- {OPT_OUT_DEVICE} home"),
        "peak_per_minute",
    ),
    "round the clock": (make_page_views(30, 90, "- - host2"), "active_hours"),
    "its visits without a time": (
        make_page_views(2, None, "- - host2"),
        "scripted_share",
    ),
    "changing devices": (make_page_views(5, 20, "bob fake{} host3"), "devices"),
    "changing consumers": (make_page_views(5, 20, "fake{} bot4 host4"), "consumers"),
    "changing cities": (
        make_page_views(5, 20, "cy bot5 proxy{}", city="City {}"),
        "cities",
    ),
    "every evening for months": (make_page_views(90, 24 * 60, "di tablet flat"), None),
    "a tour of many cities": (
        make_page_views(9, 12 * 60, "ed laptop hotel{}", city="City {}"),
        None,
    ),
    "one view delivered often": (
        make_page_views(10, 0, "flo pad loft", page="/"),
        None,
    ),
    "a carrier's customers": (make_page_views(200, 7, "user{} mobile{} carrier"), None),
    "those who opted out": (
        make_page_views(40, 30, f"private{{}} {OPT_OUT_DEVICE} carrier"),
        None,
    ),
    "those without any id": (make_page_views(40, 0.01, "- - -"), None),
}


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_flags_bots_but_not_humans_sharing_their_ids(request, session):
    labelled_rows = [
        (name, row) for name, (rows, _) in VISITORS.items() for row in rows
    ]
    rows = [
        row | {"visit_id": visit_id} for visit_id, (_, row) in enumerate(labelled_rows)
    ]
    visits = made_up.table(request.getfixturevalue(session), UNSCREENED_TABLE, rows)
    screened = screen_visits(visits).collect()
    assert sorted(row.visit_id for row in screened) == list(range(len(rows)))
    assert all(
        row.flagged == (row.score > 0.5) == bool(row.reasons) for row in screened
    )
    actual_reasons = {
        (labelled_rows[row.visit_id][0], row.reasons and row.reasons.split(",")[0])
        for row in screened
    }
    assert actual_reasons == {(name, reason) for name, (_, reason) in VISITORS.items()}


def test_flag_rate_is_low_on_sample_data(spark, large_sample_dir):
    cities = get_first_locations(
        read_entity(spark, large_sample_dir, "geo_location"), "geo_city"
    )
    visits = read_entity(spark, large_sample_dir, "web_activity")
    visits_with_city = visits.join(cities, "activity_id", "left")
    screened = screen_visits(
        visits_with_city.withColumnRenamed("activity_id", "visit_id")
    )
    assert screened.agg(avg(col("flagged").cast("int"))).first()[0] < 0.002
