"""Required feed columns and schema definitions for the thirteen warehouse tables.

Primary keys, foreign keys and length limits are declared here but not enforced on load;
``visitmart.quality.constraints`` finds the rows that violate them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from visitmart.functions.numbers import cast_number, cast_text

IDENTITY_COLUMNS = (
    "agrid15",
    "first_name",
    "last_name",
    "email",
    "md5_email",
    "sha256_email",
)
INTEREST_LISTS = ("il_vin", "il_veterans", "il_voters", "il_landline", "il_cell_phone")

# The feed columns that the loads read. agrid20 is the consumer id and agrid15 the household id.
FEED_COLUMNS = (
    "agrid20",
    *IDENTITY_COLUMNS,
    "deviceid",
    "devicetype",
    "address",
    "city",
    "state",
    "zip",
    "zip4",
    "barcode",
    "dpv",
    "load_date",
    "update_date",
    "ncoa_date",
    "demo_estimatedincomecode",
    "demo_homeownerprobabilitymodel",
    "demo_lengthofresidence",
    "demo_presenceofchildren",
    "demo_personmaritalstatus",
    "prop_ownership_start_date",
    "prop_purchase_price",
    "prop_residential_props_owned",
    "prop_commercial_props_owned",
    *INTEREST_LISTS,
    "datetime",
    "domain",
    "page",
    "query",
    "ipaddress",
    "pagelevelcategory1",
    "pagelevelcategory2",
    "geocity",
    "geopostalcode",
    "geolat",
    "geolong",
)

STAGING = "staging"


class Field(NamedTuple):
    """A column definition: name, Spark type and, for strings, an optional maximum length."""

    name: str
    type: str = "string"
    limit: int | None = None

    def converted(self) -> Column:
        """Cast the column to its declared type. Numeric casts round, and fail on overflow."""
        column = col(self.name)
        if self.type.startswith(("bigint", "decimal", "double")):
            return cast_number(column, self.type).alias(self.name)
        if self.type == "string":
            return cast_text(column).alias(self.name)
        return column.cast(self.type).alias(self.name)


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    generated_key: bool = False
    parents: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def given_columns(self) -> list[str]:
        """The input columns that a load supplies, excluding any generated surrogate key."""
        return self.columns[1:] if self.generated_key else self.columns

    @property
    def limits(self) -> dict[str, int]:
        return {column.name: column.limit for column in self.fields if column.limit}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    def conform(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Select the schema's columns, or the given subset, and cast to the declared types."""
        fields_by_name = {column.name: column for column in self.fields}
        input_types = dict(df.dtypes)
        selected_fields = (fields_by_name[name] for name in columns or self.columns)
        return df.select(
            *(
                f.name if input_types.get(f.name) == f.type else f.converted()
                for f in selected_fields
            )
        )


_CONSUMER_ID = Field("agrid20", limit=50)
_DEVICE_ID = Field("device_id", limit=100)
_CONSUMER_FOREIGN_KEY = {"agrid20": "consumers"}

CONSUMERS = Table(
    "consumers",
    (
        _CONSUMER_ID,
        Field("agrid15", limit=50),
        Field("first_name", limit=100),
        Field("last_name", limit=100),
        Field("email", limit=255),
        Field("md5_email", limit=32),
        Field("sha256_email", limit=64),
    ),
)
DEVICES = Table("devices", (_DEVICE_ID, Field("device_type", limit=50)))
ADDRESSES = Table(
    "addresses",
    (
        Field("address_id", "bigint"),
        _CONSUMER_ID,
        Field("street_address", limit=255),
        Field("city", limit=100),
        Field("state", limit=2),
        Field("zip", limit=10),
        Field("zip4", limit=10),
        Field("barcode", limit=50),
        Field("dpv", limit=10),
        Field("load_date", "date"),
        Field("update_date", "date"),
        Field("ncoa_date", "date"),
    ),
    generated_key=True,
    parents=_CONSUMER_FOREIGN_KEY,
)
DEMOGRAPHICS = Table(
    "demographics",
    (
        _CONSUMER_ID,
        Field("estimated_income_code", limit=10),
        Field("homeowner_probability", limit=10),
        Field("length_of_residence", "bigint"),
        Field("presence_of_children", limit=1),
        Field("marital_status", limit=1),
    ),
    parents=_CONSUMER_FOREIGN_KEY,
)
PROPERTIES = Table(
    "properties",
    (
        _CONSUMER_ID,
        Field("ownership_start_date", "date"),
        Field("purchase_price", "decimal(15,2)"),
        Field("residential_props_owned", "bigint"),
        Field("commercial_props_owned", "bigint"),
    ),
    parents=_CONSUMER_FOREIGN_KEY,
)
INTERESTS = Table(
    "interests",
    (_CONSUMER_ID, *(Field(name, "boolean") for name in INTEREST_LISTS)),
    parents=_CONSUMER_FOREIGN_KEY,
)
WEB_ACTIVITY = Table(
    "web_activity",
    (
        Field("activity_id", "bigint"),
        _CONSUMER_ID,
        _DEVICE_ID,
        Field("activity_timestamp", "timestamp_ntz"),
        Field("domain", limit=255),
        Field("page"),
        Field("query_string"),
        Field("ip_address", limit=45),
        Field("page_level_cat1", limit=100),
        Field("page_level_cat2", limit=100),
    ),
    generated_key=True,
    parents={**_CONSUMER_FOREIGN_KEY, "device_id": "devices"},
)
GEO_LOCATION = Table(
    "geo_location",
    (
        Field("geo_id", "bigint"),
        Field("activity_id", "bigint"),
        Field("geo_city", limit=100),
        Field("geo_postal_code", limit=10),
        Field("geo_lat", "decimal(10,8)"),
        Field("geo_long", "decimal(11,8)"),
    ),
    generated_key=True,
    parents={"activity_id": "web_activity"},
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", "bigint"),
        Field("full_date", "date"),
        Field("year", "bigint"),
        Field("month", "bigint"),
        Field("quarter", "bigint"),
        Field("day_of_week", "bigint"),
    ),
    unique=("full_date",),
)
DIM_CONSUMER = Table(
    "dim_consumer",
    (
        Field("consumer_id", "bigint"),
        Field("first_name"),
        Field("last_name"),
        Field("email"),
        Field("income_code"),
        Field("marital_status"),
        Field("is_veteran", limit=1),
    ),
    generated_key=True,
)
DIM_GEOGRAPHY = Table(
    "dim_geography",
    (
        Field("geo_id", "bigint"),
        Field("city"),
        Field("state"),
        Field("zip"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    generated_key=True,
)
DIM_SOURCE = Table(
    "dim_source",
    (Field("source_id", "bigint"), Field("domain"), Field("category")),
    generated_key=True,
)
FACT_MARKETING = Table(
    "fact_marketing",
    (
        Field("fact_id", "bigint"),
        Field("consumer_id", "bigint"),
        Field("geo_id", "bigint"),
        Field("source_id", "bigint"),
        Field("purchase_price", "double"),
        Field("visit_timestamp", "timestamp_ntz"),
        Field("user_visit_rank", "bigint"),
    ),
    generated_key=True,
)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


ENTITY_TABLES = _index_by_name(
    CONSUMERS,
    DEVICES,
    ADDRESSES,
    DEMOGRAPHICS,
    PROPERTIES,
    INTERESTS,
    WEB_ACTIVITY,
    GEO_LOCATION,
)
STAR_TABLES = _index_by_name(
    DIM_DATE, DIM_CONSUMER, DIM_GEOGRAPHY, DIM_SOURCE, FACT_MARKETING
)
TABLES = ENTITY_TABLES | STAR_TABLES
