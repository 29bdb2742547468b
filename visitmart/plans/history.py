"""Track changing consumer attributes as SCD Type 2 history or as a single golden record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim, when

from visitmart.functions.numbers import flag_to_boolean
from visitmart.functions.ordering import sort_key
from visitmart.functions.text import boolean_to_yn
from visitmart.operators.ordered import lead_row, apply_group_scans, lag_row, row_number
from visitmart.plans.entities import parse_visit_time
from visitmart.schema import DIM_CONSUMER
from visitmart.sources.scratch import materialize

_PROFILE_COLUMNS = DIM_CONSUMER.given_columns

# Groups of identity columns that change independently. An email and its hashes change together.
_IDENTITY_COLUMN_GROUPS = (
    ("agrid15",),
    ("first_name",),
    ("last_name",),
    ("email", "md5_email", "sha256_email"),
)


def consumer_history(feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, merging a consumer's consecutive visits with the same profile.

    If several profiles share a minute, the first in sort order is kept. Reverting to an earlier
    profile starts a new version. ``valid_to`` is the next version's start, or null if current.
    """
    profiles_df = feed.select(
        "agrid20",
        parse_visit_time().alias("valid_from"),
        "first_name",
        "last_name",
        "email",
        col("demo_estimatedincomecode").alias("income_code"),
        col("demo_personmaritalstatus").alias("marital_status"),
        boolean_to_yn(flag_to_boolean(col("il_veterans"))).alias("is_veteran"),
    ).dropna(subset=["agrid20", "valid_from"])
    deduplicated_df = (
        profiles_df.groupBy("agrid20", "valid_from")
        .agg(F.min(sort_key(*_PROFILE_COLUMNS)).alias("profile"))
        .select(
            "agrid20",
            "valid_from",
            *(f"profile.{column}" for column in _PROFILE_COLUMNS),
        )
    )
    lagged_df = apply_group_scans(
        materialize(deduplicated_df),
        ["agrid20"],
        ["valid_from"],
        before=lag_row(*_PROFILE_COLUMNS),
    )
    changes_df = lagged_df.where(
        ~col("before").eqNullSafe(struct(*_PROFILE_COLUMNS))
    ).drop("before")
    versions_df = apply_group_scans(
        materialize(changes_df),
        ["agrid20"],
        ["valid_from"],
        version=row_number(),
        after=lead_row("valid_from"),
    )
    return versions_df.select(
        "agrid20",
        "version",
        *_PROFILE_COLUMNS,
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )


def golden_consumers(feed: DataFrame) -> DataFrame:
    """Return one golden record per consumer id, with the latest known attributes.

    Each column group comes from the latest visit that populates it, so blanks never overwrite known
    values. Visits without a parseable timestamp rank as oldest, and ties go to the greater value.
    """
    visits_df = feed.where("agrid20 IS NOT NULL").select("*", parse_visit_time())
    latest_exprs = (
        F.max(when(trim(group[0]) != "", struct("activity_timestamp", *group))).alias(
            group[0]
        )
        for group in _IDENTITY_COLUMN_GROUPS
    )
    identity_fields = (
        f"{group[0]}.{column}" for group in _IDENTITY_COLUMN_GROUPS for column in group
    )
    return (
        visits_df.groupBy("agrid20")
        .agg(*latest_exprs)
        .select("agrid20", *identity_fields)
    )
