"""Small input tables for tests. All names, emails, addresses and invalid values are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.schema import ENTITY_TABLES, FEED_COLUMNS, INTEREST_LISTS
from visitmart.sources.inputs import (
    DELIVERIES_TABLE,
    ENTITY_PREFIX,
    FEED_TABLE,
    UNSCREENED_TABLE,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}
_FEED_NUMERIC_TYPES = {
    **dict.fromkeys(("zip4", "barcode", "geopostalcode", *INTEREST_LISTS), pa.int64()),
    "demo_lengthofresidence": pa.decimal128(5, 1),
    "prop_ownership_start_date": pa.int64(),
    "prop_purchase_price": pa.decimal128(15, 3),
    "prop_residential_props_owned": pa.int64(),
    "prop_commercial_props_owned": pa.int64(),
    "geolat": pa.decimal128(11, 9),
    "geolong": pa.decimal128(12, 9),
}
SCHEMAS = {
    FEED_TABLE: pa.schema(
        (name, _FEED_NUMERIC_TYPES.get(name, pa.string())) for name in FEED_COLUMNS
    ),
    DELIVERIES_TABLE: pa.schema(
        [
            *((name, pa.string()) for name in FEED_COLUMNS),
            ("received_at", pa.timestamp("us")),
        ]
    ),
    UNSCREENED_TABLE: pa.schema(
        {
            "visit_id": pa.int64(),
            **dict.fromkeys(("agrid20", "device_id"), pa.string()),
            "activity_timestamp": pa.timestamp("us"),
            **dict.fromkeys(("domain", "page", "ip_address", "geo_city"), pa.string()),
        }
    ),
    **{
        ENTITY_PREFIX
        + name: pa.schema(
            (field.name, _ARROW_TYPES[field.type]) for field in table.fields
        )
        for name, table in ENTITY_TABLES.items()
    },
}


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id bigint, name string"``."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    schema = from_arrow_schema(SCHEMAS[name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]), schema)


def write_file(name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_tables(
    tables: dict[str, list[dict]], data_dir: Path, num_files: int = 3
) -> str:
    """Write each table round-robin across Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(num_files):
            rows = tables.get(name, [])[part::num_files]
            write_file(name, rows, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


# The two non-ASCII IDs sort differently by UTF-16 code unit than by code point.
_CONSUMER_IDS = [f"c{number:02}" for number in range(36)] + [
    "C00",
    "",
    "～",
    "\U0001f697",
    None,
    None,
]
_SKEWED_CONSUMER_ID = "c07"
_CATEGORIES = ["research", "listings", "financing", "quote"] * 4 + [
    "Quote",
    "start",
    "",
    None,
]
_DOMAINS = [f"site{number}.example" for number in range(14)] + [
    "SITE1.example",
    "",
    None,
]
_QUERY_STRINGS = [
    "utm_source=A&utm_campaign=x=y",
    "?UTM_SOURCE=a&utm_source=b",
    "??utm_source=a",
    "utm_source&utm_source=late&utm_campaign=",
    "x_utm_source=no&q=1&utm_campaign=two\nlines ",
    "q=?utm_source=no",
    "",
    None,
]
_DATES = [
    "2022-3-5",
    "03/05/2022",
    " 5-mAr-2022 ",
    "2011-12-30",
    "2022-02-30",
    "3/5/22",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    "2/30/2024 1:00",
    "3/5/2024 24:00",
    "3/5/2024  7:05",
    "3/5/2024 7:05\n",
    "",
    None,
]
_NUMERIC_STRINGS = ["1", "+1.0", " 2.5 ", "-2.5", "0", "99.999999995", None] * 6 + [
    "",
    "1e3",
    "1.",
    ".5",
    "2,5",
    "1\n",
    "١",
    "9223372036854775807.5",
    "1.0000000000000000001",
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate all input tables with consumer skew, duplicates, nulls, ties and unusual strings."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_consumer_id() -> str | None:
        return _SKEWED_CONSUMER_ID if rng.random() < 1 / 3 else pick(_CONSUMER_IDS)

    def random_timestamp() -> datetime:
        # The first day includes a daylight saving gap. The offsets land exactly on the session
        # timeout and attribution window boundaries.
        days = [datetime(2024, 3, 10)] * 4 + [
            datetime(2024, 3, 17),
            datetime(2023, 12, 31, 22),
        ]
        return pick(days) + timedelta(
            minutes=30 * rng.randrange(9) + pick([0, 0, 0, 1])
        )

    def make_identity(agrid20: str | None) -> dict:
        email = pick(
            [f"{agrid20}@x.example"] * 5
            + [f" {pick(_CONSUMER_IDS)}@X.example", " ", None]
        )
        email_bytes = (email or "").strip().lower().encode()
        sha256 = hashlib.sha256(email_bytes).hexdigest()
        return {
            "agrid20": agrid20,
            "agrid15": pick(["h1", "h2", "h3", None]),
            "first_name": pick(
                ["Zoë", "ZOE", "Zoey", "Ann", "é" * 100, "é" * 101, None]
            ),
            "last_name": pick(["Vale", "Vale", "Dale", None]),
            "email": email,
            "md5_email": pick(
                [hashlib.md5(email_bytes).hexdigest().upper(), "0x" + "0" * 32, None]
            ),
            "sha256_email": pick([sha256, sha256.upper(), sha256 + "\n", None]),
        }

    def random_device_id(agrid20: str | None) -> str | None:
        return pick(
            [f"d-{agrid20}"] * 60
            + [f"d-{pick(_CONSUMER_IDS)}"]
            + [OPT_OUT_DEVICE, "", None] * 3
        )

    def make_profile(agrid20: str | None) -> dict:
        return make_identity(agrid20) | {
            "address": pick(["1 Elm St", None]),
            "city": pick(["Reno", "reno", None]),
            "state": pick([*"ABCDEFGHIJKLM", None]),
            "zip4": pick([7, None]),
            **{
                name: pick(_DATES) for name in ("load_date", "update_date", "ncoa_date")
            },
            "demo_estimatedincomecode": pick(["A", "B", "", None]),
            "demo_lengthofresidence": pick(
                [Decimal("2.5"), Decimal("-2.5"), Decimal(3), None]
            ),
            "prop_ownership_start_date": pick(
                [20190305, 20190300, 2019035, 0, -1010101, None]
            ),
            "prop_purchase_price": pick([Decimal("1.005"), Decimal("1.01"), None]),
            **{name: pick([1, 1, 0, 2, None]) for name in INTEREST_LISTS},
        }

    profiles = {
        agrid20: [make_profile(agrid20), make_profile(agrid20)]
        for agrid20 in _CONSUMER_IDS
    }

    def make_feed_row(time: datetime) -> dict:
        agrid20 = random_consumer_id()
        unpadded = f" {time.month}/{time.day}/{time.year} {time.hour}:{time.minute}"
        return pick(profiles[agrid20]) | {
            "deviceid": random_device_id(agrid20),
            "devicetype": pick(["IDFA", "IDFA", "GAID", "idfa", None]),
            "datetime": pick(
                [f"{time:%m/%d/%Y %H:%M}", unpadded] * 25 + _INVALID_TIMESTAMPS
            ),
            "domain": pick([*_DOMAINS, "new.example"]),
            "page": pick(["/", "/a", None]),
            "pagelevelcategory1": pick(_CATEGORIES),
            "geocity": pick([*"PQRSTUVW", None]),
            "geopostalcode": pick([501, 502, 503, 89501, None]),
            "geolat": pick([Decimal("39.123456785"), Decimal("-39.123456785"), None]),
        }

    def make_delivery() -> dict:
        time = random_timestamp()
        row = {
            key: None if value is None else str(value)
            for key, value in make_feed_row(time).items()
        }
        numeric_cols = (
            "demo_lengthofresidence",
            "prop_purchase_price",
            "il_vin",
            "geolat",
            "geolong",
        )
        delay = timedelta(minutes=pick([-5, 0, 10, 24 * 60, 24 * 60 + 1]))
        return (
            row
            | {name: pick(_NUMERIC_STRINGS) for name in numeric_cols}
            | {"received_at": time + delay}
        )

    def make_activity() -> dict:
        agrid20 = random_consumer_id()
        return {
            "agrid20": agrid20,
            "device_id": random_device_id(agrid20),
            "activity_timestamp": random_timestamp() if rng.random() > 0.05 else None,
            "domain": pick(_DOMAINS),
            "page": pick(["/", "/a", "", None]),
            "query_string": pick(_QUERY_STRINGS),
            "ip_address": pick([f"192.0.2.{len(agrid20 or '')}", None]),
            "page_level_cat1": pick(_CATEGORIES),
        }

    def make_address() -> dict:
        days = [
            date(2023, 1, 1),
            date(2024, 3, 10),
            date(2024, 3, 11),
            date(2025, 1, 1),
            None,
        ]
        return {
            "agrid20": random_consumer_id(),
            "street_address": pick(
                ["1 Elm St", "1 ELM Street", "1 Elms St", "9 Oak Rd", None]
            ),
            "city": pick(["Reno", "reno", "Waco", None]),
            "state": pick(["NV", " nv", "TX", "Texas", "", None]),
            "zip": pick(["00501", "501", "76701", None]),
            "load_date": pick(days),
            "update_date": pick(days),
        }

    def random_coordinate() -> Decimal | None:
        return pick(
            [Decimal(rng.randrange(-12, 12)) / 20] * 8 + [Decimal(0), Decimal(95), None]
        )

    def make_location() -> dict:
        return {
            "activity_id": rng.randrange(-4, 520) * 3,
            "geo_city": pick([*"PQRSTUVW", None]),
            "geo_postal_code": pick(["501", "502", "503", "89501", None]),
            "geo_lat": random_coordinate(),
            "geo_long": random_coordinate(),
        }

    def make_demographics() -> dict:
        return {
            "agrid20": pick(_CONSUMER_IDS),
            "estimated_income_code": pick(["A", "B", "a", "", None]),
            "length_of_residence": pick([-3, 0, 12, None]),
            "marital_status": pick(["M", "S?", None]),
        }

    def make_property() -> dict:
        return {
            "agrid20": pick(_CONSUMER_IDS),
            "ownership_start_date": pick([date(2001, 1, 1), date(2019, 3, 5), None]),
            "purchase_price": pick(
                [rng.randrange(-1, 9) * Decimal("100.01")] * 5 + [None]
            ),
        }

    def make_interests() -> dict:
        return {
            "agrid20": pick(_CONSUMER_IDS),
            **{name: rng.random() < 0.5 for name in INTEREST_LISTS},
        }

    def make_device() -> dict:
        return {
            "device_id": f"d-{pick(_CONSUMER_IDS)}",
            "device_type": pick(["IDFA", "GAID", "CTV", None]),
        }

    def make_unscreened_visit() -> dict:
        visit_time = datetime(2024, 3, 9) + timedelta(seconds=rng.randrange(3 * 86_400))
        return make_activity() | {
            "activity_timestamp": pick([visit_time] * 9 + [None]),
            "ip_address": pick([*"abcdefghijkl", "", None]),
            "geo_city": pick([*"PQRSp", None]),
            **pick(
                [
                    {},
                    {},
                    {
                        "agrid20": None,
                        "device_id": OPT_OUT_DEVICE,
                        "ip_address": "busy",
                    },
                ]
            ),
        }

    def make_rows(
        factory, count: int, duplicates: int = 2, key: str | None = None
    ) -> list[dict]:
        rows = [factory() for _ in range(count)]
        rows += rows[:5] + rows[5:6] * duplicates
        rng.shuffle(rows)
        return [row | {key: 3 * i - 9} for i, row in enumerate(rows)] if key else rows

    deliveries = make_rows(make_delivery, 200, duplicates=60)
    redeliveries = [
        row | {"received_at": datetime(2024, 6, 1)} for row in deliveries[:12]
    ]
    return {
        FEED_TABLE: make_rows(
            lambda: make_feed_row(random_timestamp()), 260, duplicates=12
        ),
        DELIVERIES_TABLE: deliveries + redeliveries,
        "wh_consumers": make_rows(lambda: make_identity(pick(_CONSUMER_IDS)), 60)
        + [profiles[_SKEWED_CONSUMER_ID][0]],
        "wh_addresses": make_rows(make_address, 90, key="address_id"),
        "wh_demographics": make_rows(make_demographics, 50),
        "wh_properties": make_rows(make_property, 70),
        "wh_interests": make_rows(make_interests, 50),
        "wh_devices": make_rows(make_device, 50),
        "wh_web_activity": make_rows(
            make_activity, 450, duplicates=60, key="activity_id"
        ),
        "wh_geo_location": make_rows(make_location, 600, key="geo_id"),
        UNSCREENED_TABLE: make_rows(
            make_unscreened_visit, 300, duplicates=40, key="visit_id"
        ),
    }
