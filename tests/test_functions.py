"""Edge case tests for the column functions. Malformed dates and numbers are synthetic."""

from __future__ import annotations

import random
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, struct

from tests.made_up import create_df
from visitmart.functions import dates, geo, numbers, text

MARCH_5 = date(2024, 3, 5)


def converted(spark, column_fn, input_type: str, values) -> dict:
    df = create_df(spark, f"value {input_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_conversions(spark, column_fn, input_type: str, expected: dict) -> None:
    assert converted(spark, column_fn, input_type, expected) == expected


def test_parse_date_accepts_three_default_formats(spark):
    valid = [
        "2024-03-05",
        "2024-3-5",
        "03/05/2024",
        " 3/5/2024 ",
        "05-MAR-2024",
        "5-mAr-2024",
    ]
    invalid = [
        "2022-02-30",
        "202403",
        "2024-03-05 junk",
        "3/5/24",
        "5-Mär-2024",
        "5-XYZ-2024",
    ]
    invalid += ["0000-01-01", "12024-03-05", "2024-03-05\n", "\t2024-03-05", "", None]
    assert_conversions(
        spark,
        dates.parse_date,
        "string",
        dict.fromkeys(valid, MARCH_5) | dict.fromkeys(invalid),
    )


def test_parse_date_formats_can_be_overridden(spark):
    parse_day_first = partial(dates.parse_date, formats=["d.M.yyyy"])
    assert_conversions(
        spark,
        parse_day_first,
        "string",
        {"5.3.2024": MARCH_5, "5x3x2024": None, "2024-03-05": None},
    )


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    invalid = ["20240300", "2024035", "0", "20230229", "202403051", "-0240305", None]
    assert_conversions(
        spark,
        dates.parse_compact_date,
        "string",
        {"20240305": MARCH_5} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_timestamp_requires_minute_precision(spark, policy):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    valid = ["03/05/2024 07:05", "3/5/2024 7:5", "  3/5/2024 7:05 "]
    invalid = [
        "02/30/2024 10:00",
        "03/05/2024 24:00",
        "03/05/2024 7:60",
        "03/05/2024 07:05:09",
    ]
    invalid += [
        "3/5/24 7:05",
        "3/5/2024",
        "3/5/2024  7:05",
        "003/5/2024 7:05",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, datetime(2024, 3, 5, 7, 5)) | dict.fromkeys(invalid)
    assert_conversions(session, dates.parse_timestamp, "string", expected)


@pytest.mark.parametrize(
    "zone", ["America/Los_Angeles", "Pacific/Apia", "Asia/Kathmandu"]
)
def test_values_in_time_zone_gaps_are_preserved(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_conversions(
        session, dates.parse_timestamp, "string", {"3/10/2024 2:30": dst_gap_time}
    )
    assert_conversions(
        session, dates.parse_date, "string", {"30-DEC-2011": date(2011, 12, 30)}
    )
    assert_conversions(
        session,
        dates.hour_start,
        "timestamp_ntz",
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    assert_conversions(
        session,
        dates.epoch_seconds,
        "timestamp_ntz",
        {dst_gap_time: Decimal(1710037800)},
    )


def mutate_strings(originals: list[str], alphabet: str, count: int = 4000) -> set[str]:
    """Return variants of the originals with up to three characters inserted, deleted or replaced."""
    rng, variants = random.Random(8), set()
    for value in rng.choices(originals, k=count):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(["", *alphabet])
                + value[pos + rng.randint(0, 1) :]
            )
        variants.add(value)
    return variants


def reference_parse_datetime(value: str, formats: list[str]) -> datetime | None:
    stripped = value.strip(" ")
    for fmt in formats:
        if stripped.count(" ") == fmt.count(" "):
            with suppress(ValueError):
                return datetime.strptime(stripped, fmt)
    return None


def test_fuzzed_timestamp_and_date_parsing_matches_strptime(spark):
    timestamp_strings = mutate_strings(
        ["2/29/2024 9:05", "12/31/0001 23:59", "10/10/1582 0:0"], "0123469/: -+"
    )
    expected = {
        value: reference_parse_datetime(value, ["%m/%d/%Y %H:%M"])
        for value in timestamp_strings
    }
    assert_conversions(spark, dates.parse_timestamp, "string", expected)
    date_strings = mutate_strings(
        ["1900-02-28", "4/30/9999", "31-May-2000", "1-SEP-1582"], "012349/- +rtyJ"
    )
    parsed = {
        value: reference_parse_datetime(value, ["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y"])
        for value in date_strings
    }
    assert_conversions(
        spark,
        dates.parse_date,
        "string",
        {value: dt and dt.date() for value, dt in parsed.items()},
    )


def test_fuzzed_number_parsing_matches_python_decimal(spark):
    def reference_parse_latitude(value: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", value):
            return None
        rounded = Decimal(value).quantize(
            Decimal("1e-8"), ROUND_HALF_UP, Context(prec=99)
        )
        return rounded if abs(rounded) < 100 else None

    inputs = mutate_strings(
        ["-99.999999994", "0.000000004" + "9" * 40, "7"], "0459.-+ e"
    )
    parse_latitude = partial(numbers.try_number, sql_type="decimal(10,8)")
    assert_conversions(
        spark,
        parse_latitude,
        "string",
        {value: reference_parse_latitude(value) for value in inputs},
    )


def test_calendar_parts(spark):
    last_minute = datetime(2024, 12, 30, 23, 59)
    assert_conversions(
        spark, dates.date_key, "timestamp_ntz", {last_minute: 20241230, None: None}
    )
    assert_conversions(
        spark, dates.month_start, "timestamp_ntz", {last_minute: datetime(2024, 12, 1)}
    )
    assert_conversions(
        spark, dates.day_of_week, "date", {date(2024, 3, 3): 0, date(2024, 3, 9): 6}
    )


def test_casts_round_half_away_from_zero(spark):
    assert_conversions(
        spark,
        numbers.cast_int,
        "string",
        {"2.5": 3, "-2.5": -3, "2.4999999999": 2, None: None},
    )
    cast_amount = partial(numbers.cast_decimal, precision=15, scale=2)
    assert_conversions(
        spark,
        cast_amount,
        "string",
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", ["abc", "", "100.0", "99.999999995"])
def test_strict_casts_raise_regardless_of_ansi_mode(spark, ansi, value):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="Not a number that fits"):
        converted(
            session,
            partial(numbers.cast_decimal, precision=10, scale=8),
            "string",
            [value],
        )


def test_cast_text_formats_codes_as_plain_strings(spark):
    assert_conversions(
        spark,
        numbers.cast_text,
        "double",
        {20240305.0: "20240305", 1.5: "1.5", None: None},
    )
    assert_conversions(spark, numbers.cast_text, "string", {"00501": "00501", "Y": "Y"})


def test_flag_to_boolean_is_true_only_for_one(spark):
    assert_conversions(
        spark,
        numbers.flag_to_boolean,
        "bigint",
        {1: True, 0: False, 2: False, None: False},
    )
    assert_conversions(
        spark, numbers.flag_to_boolean, "string", {"1.0": True, "1.4": False}
    )


def test_try_number_accepts_only_plain_decimal_notation(spark):
    max_bigint = 2**63 - 1
    bigint_cases = {
        " +7 ": 7,
        "0" * 50 + "2.5": 3,
        f"{max_bigint}.4": max_bigint,
        f"{max_bigint}.5": None,
    }
    bigint_cases |= dict.fromkeys(["1e3", "1.", ".5", "2,5", "$5", "7\n", "", None])
    assert_conversions(
        spark, partial(numbers.try_number, sql_type="bigint"), "string", bigint_cases
    )
    boolean_cases = {
        "01.00": True,
        "1." + "0" * 45 + "1": False,
        "-1": False,
        "Y": None,
        None: False,
    }
    assert_conversions(
        spark, partial(numbers.try_number, sql_type="boolean"), "string", boolean_cases
    )


def test_label_mapping_and_street_normalization(spark):
    brands = {
        "IDFA": "Apple",
        "GAID": "Android",
        "idfa": "Other",
        "IDFA ": "Other",
        None: "Other",
    }
    assert_conversions(spark, text.device_brand, "string", brands)
    assert_conversions(
        spark, text.boolean_to_yn, "boolean", {True: "Y", False: "N", None: "N"}
    )
    streets = {
        "1 Élm Street, Apt. 2": "1elmstapt2",
        "1 Streeter Rd": "1streeterrd",
        " - ": None,
    }
    assert_conversions(spark, text.plain_street, "string", streets)


def test_great_circle_distance(spark):
    points = [
        (10.5, 20.25, 10.5, 20.25),
        (0.0, 0.0, 90.0, 0.0),
        (30.0, 170.0, -30.0, -10.0),
    ]
    df = create_df(
        spark, "lat double, long double, to_lat double, to_long double", points
    )
    destination = expr("struct(to_lat AS lat, to_long AS long)")
    distances = [
        row[0]
        for row in df.select(geo.great_circle_km(struct("*"), destination)).collect()
    ]
    assert distances[0] == 0
    assert distances[1:] == pytest.approx([10007.543, 20015.087], abs=0.001)
