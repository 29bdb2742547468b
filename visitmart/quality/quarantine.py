"""Quarantine delivered rows whose numeric values would fail the strict loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from visitmart.functions.numbers import try_number
from visitmart.schema import INTEREST_LISTS
from visitmart.session import run_concurrently
from visitmart.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_deliveries"
QUARANTINED_TABLE = "quarantined_deliveries"

# Feed columns that the loads cast strictly, mapped to their target types.
NUMBER_TYPES = {
    "demo_lengthofresidence": "bigint",
    "prop_purchase_price": "decimal(15,2)",
    "prop_residential_props_owned": "bigint",
    "prop_commercial_props_owned": "bigint",
    **dict.fromkeys(INTEREST_LISTS, "boolean"),
    "geolat": "decimal(10,8)",
    "geolong": "decimal(11,8)",
}


def cast_numeric_columns(deliveries: DataFrame) -> DataFrame:
    """Cast the numeric columns to their target types; invalid values become null."""
    return deliveries.withColumns(
        {
            name: try_number(col(name), sql_type)
            for name, sql_type in NUMBER_TYPES.items()
        }
    )


def quarantine_bad_numbers(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Write every row to exactly one of two tables, replacing both in a single commit.

    ``ACCEPTED_TABLE`` gets the valid rows after casting. ``QUARANTINED_TABLE`` gets the rest
    unchanged, with the failing column names in ``bad_columns``. ``deliveries`` is read once per
    table, so a source that is not file-based should be staged first.
    """
    invalid_columns = (
        when(isnotnull(name) & try_number(col(name), sql_type).isNull(), name)
        for name, sql_type in sorted(NUMBER_TYPES.items())
    )
    checked = deliveries.withColumn("bad_columns", concat_ws(",", *invalid_columns))
    valid_rows = cast_numeric_columns(
        checked.where("bad_columns = ''").drop("bad_columns")
    )
    snapshots = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(ACCEPTED_TABLE, valid_rows),
        lambda: warehouse.write(QUARANTINED_TABLE, checked.where("bad_columns <> ''")),
    )
    warehouse.commit(replace=snapshots)
