"""Feed audits: column profiling, data loss in lenient loads, and drift from stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    sha2,
    try_divide,
    when,
)

from visitmart.functions.dates import parse_compact_date, parse_date, parse_timestamp
from visitmart.functions.numbers import cast_text
from visitmart.functions.text import normalize_email
from visitmart.plans.entities import ADDRESS_DATES, VISIT_JOIN_KEYS, extract_page_views
from visitmart.schema import CONSUMERS
from visitmart.sources.scratch import materialize

DRIFT_COLUMNS = ("domain", "page_level_cat1", "page_level_cat2")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` per ``column_name`` and ``value`` (cast to string) in a single pass.

    Every column gets a row for null, even if its count is zero.
    """
    values = ", ".join(f"string(`{column}`)" for column in columns)
    unpivoted = df.selectExpr(
        f"posexplode(array({values})) AS (index, value)", "1 AS rows"
    )
    column_indexes = df.sparkSession.range(len(columns), numPartitions=1)
    return (
        unpivoted.union(column_indexes.selectExpr("int(id)", "string(NULL)", "0"))
        .groupBy("index", "value")
        .agg(F.sum("rows").alias("rows"))
        .select(get(lit(list(columns)), "index").alias("column_name"), "value", "rows")
    )


def _sum_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and, for strings, maximum length."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    max_length = when(col("column_name").isin(string_columns), F.max(length("value")))
    return (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _sum_rows_where(isnull("value")).alias("null_rows"),
            count("value").alias("distinct_values"),
            max_length.cast("long").alias("longest"),
        )
    )


def date_parse_audit(feed: DataFrame) -> DataFrame:
    """Return each date column's missing, parsed and unparseable row counts and its date range."""
    ownership_column = "prop_ownership_start_date"
    visit_column = "datetime"
    name, value = col("column_name"), col("value")
    parsed_date = (
        when(name == ownership_column, parse_compact_date(value))
        .when(name == visit_column, parse_timestamp(value).cast("date"))
        .otherwise(parse_date(value))
    )
    # Dates repeat heavily, so aggregate first and parse each distinct string only once.
    raw_date_counts = value_counts(
        feed.withColumn(ownership_column, cast_text(col(ownership_column))),
        [*ADDRESS_DATES, ownership_column, visit_column],
    )
    return (
        raw_date_counts.withColumn("day", parsed_date)
        .groupBy("column_name")
        .agg(
            _sum_rows_where(value.isNull()).alias("missing_rows"),
            _sum_rows_where(isnotnull("day")).alias("parsed_rows"),
            _sum_rows_where(value.isNotNull() & isnull("day")).alias("unreadable_rows"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def email_hash_audit(consumers: DataFrame) -> DataFrame:
    """Check the delivered MD5 and SHA-256 hashes against the email and count rows per status."""
    email = col("email")

    def check_hash(hash_column: str, expected_digest: Column) -> Column:
        return (
            when(isnull(hash_column), "missing")
            .when(email.isNull(), "no_email")
            .when(lower(hash_column) == expected_digest, "match")
            .otherwise("mismatch")
        )

    return (
        consumers.withColumn("email", normalize_email(email))
        .groupBy(
            check_hash("md5_email", md5(email)).alias("md5_status"),
            check_hash("sha256_email", sha2(email, 256)).alias("sha256_status"),
        )
        .agg(count("*").alias("row_count"))
    )


def feed_change_report(feed: DataFrame, consumers: DataFrame) -> DataFrame:
    """Classify each consumer id as new, changed, unchanged or absent from the feed."""
    consumer_columns = CONSUMERS.columns
    combined = feed.selectExpr(*consumer_columns, "true AS fed").union(
        consumers.selectExpr(*consumer_columns, "false")
    )
    presence_flags = (
        combined.where("agrid20 IS NOT NULL")
        .groupBy(*consumer_columns)
        .agg(expr("bool_or(fed) AS in_feed"), expr("bool_or(NOT fed) AS in_store"))
    )
    in_feed = col("in_feed")
    in_store = col("in_store")
    status = (
        when(~bool_or(in_store), "new")
        .when(~bool_or(in_feed), "absent")
        .when(bool_and(in_feed & in_store), "unchanged")
        .otherwise("changed")
    )
    return presence_flags.groupBy("agrid20").agg(
        status.alias("status"),
        count_if(~in_store).alias("only_in_feed"),
        count_if(~in_feed).alias("only_in_store"),
    )


def geo_match_audit(feed: DataFrame) -> DataFrame:
    """Count ``feed_rows`` and resulting ``location_rows`` per outcome of the location load's join.

    Shows why visits get no location and how much fan-out same-minute visits cause, without running
    the join.
    """
    outcome = (
        when(isnull("agrid20"), "no_consumer")
        .when(isnull("device_id"), "no_device")
        .when(isnull("activity_timestamp"), "no_time")
        .when(col("count") == 1, "single")
        .otherwise("shared_minute")
    )
    is_matched = col("outcome").isin("single", "shared_minute")
    return (
        extract_page_views(feed)
        .groupBy(*VISIT_JOIN_KEYS)
        .count()
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.sum("count").alias("feed_rows"),
            F.sum(when(is_matched, expr("count * count")).otherwise(0)).alias(
                "location_rows"
            ),
        )
    )


def feed_drift(
    feed: DataFrame, web_activity: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure distribution drift between the feed and stored visits for each page view column.

    ``distance`` is the total variation distance: the fraction of feed rows that would have to
    change for the distributions to match, treating null as a value. A spike suggests a problem at
    the supplier.
    """
    stored_counts = value_counts(web_activity, columns).selectExpr("*", "0L AS fed")
    feed_counts = value_counts(extract_page_views(feed), columns).selectExpr(
        "column_name", "value", "0L", "rows"
    )
    counts = materialize(
        stored_counts.union(feed_counts)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("stored"), F.sum("fed").alias("fed"))
    )
    # Each column's value counts sum to the row count of its table.
    totals = counts.agg(F.sum("stored"), F.sum("fed")).first()
    stored_row_count, feed_row_count = (lit(total // len(columns)) for total in totals)
    frequency_diff = try_divide("fed", feed_row_count) - try_divide(
        "stored", stored_row_count
    )
    return counts.groupBy("column_name").agg(
        expr("count_if(fed > 0 AND stored = 0) AS new_values"),
        expr("count_if(fed = 0 AND stored > 0) AS absent_values"),
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
    )
