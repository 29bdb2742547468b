"""Test identity resolution and automated traffic detection. All people and visits are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, product

from tests import made_up
from tests.compare import in_order, tuples
from visitmart.analytics import automation, queries
from visitmart.analytics.identity import match_consumers
from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.sources.scratch import materialize


def resolve_person_ids(spark, records: list[tuple]) -> dict[str, str]:
    columns = ("agrid20", "first_name", "last_name", "email", "street_address", "zip")
    rows = [dict(zip(columns, record, strict=True)) for record in records]
    tables = (
        made_up.table(spark, name, rows) for name in ("wh_consumers", "wh_addresses")
    )
    return {
        consumer: person_id
        for consumer, person_id, _ in tuples(match_consumers(*tables))
    }


def test_matches_spelling_variants_but_not_relatives_or_namesakes(spark):
    records = [
        ("a1", "Zoë", "de Vale", "zoe@x.example", "1 Elm Street", "00501"),
        ("a2", " ZOE ", "DeVale", None, "1 elm st.", "501"),
        ("a3", "Zoey", "de Vale", " ZOE@x.example", None, None),
        ("a4", "Zoe", "de Vale", "other@x.example", "1 Elms St", "501"),
        ("a5", "Zoe", "de Vale", "others@x.example", None, "501"),
        ("a6", "Zoe", "de Vale", None, "1 Elm St", "501"),
        ("a6", "Zoe", "de Vale", None, "9 New Rd", "99999"),
        ("b1", "Max", "de Vale", "zoe@x.example", "1 Elm Street", "00501"),
        ("c1", "Zoë", "de Vale", "far@x.example", "1 Elm Street", "76701"),
        ("d1", None, None, "", None, None),
        ("d2", None, None, "", None, None),
        (None, "Zoë", "de Vale", "zoe@x.example", "1 Elm Street", "00501"),
    ]
    expected = {
        record[0]: "a1" if record[0] < "b" else record[0] for record in records[:-1]
    }
    assert resolve_person_ids(spark, records * 2) == expected


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def test_matching_equals_pairwise_name_comparison(spark):
    rng = random.Random(4)
    names = {
        f"{n:02}": "".join(rng.choices("abc", k=rng.randint(3, 6))) for n in range(60)
    }
    person_ids = {consumer: consumer for consumer in names}
    for left, right in combinations(names, 2):
        if is_within_one_edit(names[left], names[right]):
            min_id, max_id = sorted((person_ids[left], person_ids[right]))
            person_ids = {
                consumer: min_id if label == max_id else label
                for consumer, label in person_ids.items()
            }
    records = [
        (consumer, name, "Vale", None, "1 Elm St", "501")
        for consumer, name in names.items()
    ]
    assert 5 < len(set(person_ids.values())) < 50
    assert resolve_person_ids(spark, records) == person_ids


def test_matching_uses_all_name_and_address_combinations_per_consumer(splitting_spark):
    rng = random.Random(6)
    surnames = [
        "adams",
        "adam",
        "young",
        "younge",
        "zimmer",
        "miller",
        "stone",
        "ortiz",
    ]
    names = {f"{n:02}": rng.sample(surnames, rng.randint(1, 3)) for n in range(50)}
    zips = {
        consumer: rng.sample(range(100, 150), rng.randint(1, 3)) for consumer in names
    }
    person_ids = {consumer: consumer for consumer in names}
    for left, right in combinations(names, 2):
        names_match = any(
            is_within_one_edit(*pair) for pair in product(names[left], names[right])
        )
        if names_match and set(zips[left]) & set(zips[right]):
            min_id, max_id = sorted((person_ids[left], person_ids[right]))
            person_ids = {
                consumer: min_id if label == max_id else label
                for consumer, label in person_ids.items()
            }
    records = [
        (consumer, "Mary", name, None, None, None)
        for consumer in names
        for name in names[consumer]
    ]
    records += [
        (consumer, None, None, None, "1 Elm St", str(code))
        for consumer in zips
        for code in zips[consumer]
    ]
    assert 5 < len(set(person_ids.values())) < 45
    assert resolve_person_ids(splitting_spark, records) == person_ids


def test_consumers_are_not_flagged_for_shared_ip_opt_out_or_long_history(spark):
    noon = datetime(2023, 3, 5, 12)
    day = timedelta(days=1)
    visits = [("pool", f"p{n}", "192.0.2.1", noon) for n in range(15)]
    visits += [
        ("resident", f"phone{n // 9}", "192.0.2.1", noon + n * day) for n in range(300)
    ]
    visits += [(f"guest{n}", "kiosk", "192.0.2.2", noon + n * day) for n in range(40)]
    visits += [(f"shy{n}", OPT_OUT_DEVICE, None, noon) for n in range(12)]
    columns = (
        "activity_id",
        "agrid20",
        "device_id",
        "ip_address",
        "activity_timestamp",
    )
    rows = [
        dict(zip(columns, (row_id, *visit), strict=True))
        for row_id, visit in enumerate(visits)
    ]
    activity = made_up.table(spark, "wh_web_activity", rows)
    empty_tables = (
        made_up.table(spark, name, []) for name in ("wh_geo_location", "wh_devices")
    )
    flags = materialize(automation.flag_automated_traffic(activity, *empty_tables))
    assert in_order(flags.where("flagged").select("visitor")) == [
        (OPT_OUT_DEVICE,),
        ("pool",),
    ]
    assert (
        automation.exclude_flagged_visits(activity, flags).count() == len(visits) - 15
    )


def test_each_signal_flags_only_the_expected_visitor(spark):
    noon = datetime(2024, 3, 5, 12)
    minute = timedelta(minutes=1)
    visits = [("person", "d0", noon + 9 * step * minute, 40) for step in range(30)]
    visits += [("burst", "d1", noon, 40)] * 21
    visits += [("sleepless", "d2", noon.replace(hour=hour), 40) for hour in range(24)]
    visits += [
        ("hopper", "d3", noon + 30 * step * minute, 30 + step % 2 * 15)
        for step in range(8)
    ]
    visits += [
        ("pool", f"p{step}", time, None) for step in range(11) for time in (noon, None)
    ]
    visits += [(None, None, noon, 40)]
    rows = [
        {
            "activity_id": row_id,
            "geo_id": row_id,
            "agrid20": consumer,
            "device_id": device,
        }
        | {
            "activity_timestamp": time,
            "geo_lat": lat and Decimal(lat),
            "geo_long": Decimal(-100),
        }
        for row_id, (consumer, device, time, lat) in enumerate(visits)
    ]
    activity = made_up.table(spark, "wh_web_activity", rows)
    devices = made_up.table(
        spark, "wh_devices", [{"device_id": f"d{n % 4}"} for n in range(8)]
    )
    locations = made_up.table(spark, "wh_geo_location", rows)
    flags = materialize(automation.flag_automated_traffic(activity, locations, devices))
    consumers = flags.where("kind = 'consumer'").collect()
    assert {row.visitor: row.reasons for row in consumers} == {
        "person": None,
        "burst": "peak_per_minute",
        "sleepless": "most_hours_in_day",
        "hopper": "far_apart_hours",
        "pool": "devices,unknown_devices",
    }
    assert all(
        0 <= row.score < 1 and row.flagged == (row.score > 0.5) for row in consumers
    )
    unflagged_counts = (
        automation.exclude_flagged_visits(activity, flags).groupBy("agrid20").count()
    )
    assert dict(tuples(unflagged_counts)) == {"person": 30, None: 1}
    monthly_visits = automation.monthly_human_visits(activity, flags)
    assert in_order(monthly_visits) == [(datetime(2024, 3, 1), 95, 31), (None, 11, 0)]


def test_sample_pooled_ids_are_flagged_and_flag_rate_is_low(spark, large_sample_dir):
    flags = (
        queries.flag_automated_traffic(spark, large_sample_dir).toArrow().to_pandas()
    )
    flagged = flags[flags.flagged]
    top_consumer = flags[flags.kind == "consumer"].nlargest(1, "visits").visitor.item()
    assert {top_consumer, OPT_OUT_DEVICE} <= set(flagged.visitor)
    assert len(flagged) < 0.03 * len(flags)
