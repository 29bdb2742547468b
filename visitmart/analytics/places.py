"""Geographic analysis of consumer addresses, relocations and visit locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from visitmart.analytics.visits import (
    order_visits_by_consumer,
    select_timestamped_visits,
)
from visitmart.functions.geo import great_circle_km
from visitmart.operators.components import assign_clusters
from visitmart.operators.ordered import asof_join, apply_group_scans, lag_row
from visitmart.plans.current import get_current_addresses, get_first_locations
from visitmart.sources.scratch import materialize

_EFFECTIVE_DATE = "coalesce(update_date, load_date) AS effective_date"

# The feed uses (0, 0) as a sentinel for visits it could not geolocate.
_HAS_COORDINATES = "geo_lat IS NOT NULL AND geo_long IS NOT NULL AND NOT (geo_lat = 0 AND geo_long = 0)"

# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def address_at_visit(web_activity: DataFrame, addresses: DataFrame) -> DataFrame:
    """As-of join each visit to the home address effective on its date, or nulls if none exists."""
    visits = web_activity.selectExpr(
        "activity_id", "agrid20", "date(activity_timestamp) AS day"
    )
    address_history = addresses.selectExpr(
        "agrid20", "address_id", _EFFECTIVE_DATE, "city", "state"
    )
    joined = asof_join(
        visits,
        address_history,
        "agrid20",
        "day",
        "effective_date",
        tie_break="address_id",
    )
    return joined.drop("agrid20", "day")


def residents_per_state(addresses: DataFrame) -> DataFrame:
    """Count current residents per state, normalising case and whitespace in state codes.

    In contrast, ``top_states`` counts address rows, including those superseded by moves or updates.
    """
    state = expr("nullif(upper(trim(state)), '') AS state")
    return (
        get_current_addresses(addresses, "state")
        .groupBy(state)
        .agg(count("*").alias("residents"))
    )


def state_moves(addresses: DataFrame) -> DataFrame:
    """Count moves and distinct consumers per origin and destination state."""
    address_history = addresses.selectExpr(
        "agrid20", "address_id", _EFFECTIVE_DATE, "upper(trim(state)) AS to_state"
    ).where("agrid20 IS NOT NULL AND effective_date IS NOT NULL AND to_state <> ''")
    return (
        apply_group_scans(
            address_history,
            ["agrid20"],
            ["effective_date", "address_id"],
            last=lag_row("to_state"),
        )
        .where("last.to_state <> to_state")
        .groupBy(col("last.to_state").alias("from_state"), "to_state")
        .agg(count("*").alias("moves"), count_distinct("agrid20").alias("consumers"))
    )


def get_visit_coordinates(geo_location: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``long`` of the first valid location for each ``activity_id``."""
    valid_locations = geo_location.where(
        f"{_HAS_COORDINATES} AND abs(geo_lat) <= 90 AND abs(geo_long) <= 180"
    )
    coordinates = valid_locations.selectExpr(
        "*", "double(geo_lat) AS lat", "double(geo_long) AS long"
    )
    return get_first_locations(coordinates, "lat", "long")


def travel_between_visits(
    web_activity: DataFrame, geo_location: DataFrame
) -> DataFrame:
    """Compute the count, sum and maximum of distances between consecutive visits per consumer."""
    visits = materialize(
        select_timestamped_visits(web_activity).join(
            get_visit_coordinates(geo_location), "activity_id"
        )
    )
    return (
        order_visits_by_consumer(visits)
        .scan(before=lag_row("lat", "long"))
        .rows()
        .where("before IS NOT NULL")
        .withColumn("km", great_circle_km(col("before"), struct("lat", "long")))
        .groupBy("agrid20")
        .agg(
            count("*").alias("hops"),
            F.sum("km").alias("total_km"),
            F.max("km").alias("longest_km"),
        )
    )


def visit_hotspots(geo_location: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean visit count into hotspots."""
    cell_exprs = (
        f"bigint(floor(geo_{axis} * {cells_per_degree})) {axis}"
        for axis in ("lat", "long")
    )
    cells = materialize(
        geo_location.where(_HAS_COORDINATES)
        .selectExpr("activity_id", *cell_exprs)
        .groupBy("lat", "long")
        .agg(count_distinct("activity_id").alias("visits"))
    )
    cell_count, total_visits = cells.agg(count("*"), F.sum("visits")).first()
    dense_cells = cells.where(
        col("visits") * cell_count >= (total_visits or 0)
    ).selectExpr("struct(lat, long) AS cell", "visits")
    neighbours_sql = ", ".join(
        f"struct(cell.lat + {lat_offset} AS lat, cell.long + {long_offset} AS long)"
        for lat_offset, long_offset in _NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.selectExpr(
        "cell AS a", f"explode(array({neighbours_sql})) AS b"
    ).join(dense_cells.selectExpr("cell AS b"), "b", "left_semi")
    return assign_clusters(dense_cells, edges, "cell", weight="visits").selectExpr(
        "cell.lat AS cell_lat",
        "cell.long AS cell_long",
        "visits",
        "cluster_id.lat AS hotspot_lat",
        "cluster_id.long AS hotspot_long",
        "cluster_size AS hotspot_visits",
    )
