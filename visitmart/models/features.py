"""Build one feature row per consumer from entity tables that may have several rows per consumer.

Conflicting values resolve to the maximum, so row order and duplicates do not affect the result.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from visitmart.operators.keys import surrogate_keys
from visitmart.operators.skew import salted_join

# String features are hashed into this many dimensions, regardless of cardinality.
_HASHED_DIMENSIONS = 512

# Reference price. The price feature is the log ratio to this value, clipped to [-2, 2].
_TYPICAL_PRICE = 250_000


def held_out() -> Column:
    """Return whether a consumer is in the holdout set, which is reserved for evaluation."""
    return expr("right(agrid20, 1) IN ('0', '1', '2')")


def build_household_features(
    demographics: DataFrame, properties: DataFrame
) -> DataFrame:
    """Build household features, excluding income, for each consumer in either table."""
    demographic_features = demographics.groupBy("agrid20").agg(
        F.max("homeowner_probability").alias("homeowner"),
        F.max("presence_of_children").alias("children"),
        F.max("marital_status").alias("marital"),
        expr("log1p(greatest(max(length_of_residence), 0)) AS residence"),
    )
    log_price_ratio = f"ln(max(purchase_price) / {_TYPICAL_PRICE}D)"
    property_features = properties.groupBy("agrid20").agg(
        expr(f"double({log_price_ratio} IS NOT NULL) AS has_price"),
        expr(f"least(greatest(coalesce({log_price_ratio}, 0), -2), 2) AS price"),
        expr("log1p(greatest(max(residential_props_owned), 0)) AS homes"),
        expr("log1p(greatest(max(commercial_props_owned), 0)) AS premises"),
    )
    return demographic_features.join(property_features, "agrid20", "full")


def hash_features(df: DataFrame, input_cols: list[str], output_col: str) -> DataFrame:
    """Replace ``input_cols`` with one hashed feature vector, ignoring nulls."""
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol=output_col, numFeatures=_HASHED_DIMENSIONS
    )
    return hasher.transform(df).drop(*input_cols)


def count_category_visits(web_activity: DataFrame) -> DataFrame:
    """Return the visit ``count`` per ``agrid20`` and ``category``."""
    visits = web_activity.selectExpr("agrid20", "page_level_cat1 AS category").dropna()
    return visits.groupBy("agrid20", "category").count()


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML vector from ascending ``indices`` and their ``values``, without a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def compute_category_shares(visit_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each consumer's total ``visits`` and sparse ``shares`` vector, and the vector size.

    The vector has one dimension per category.
    """
    category_indices = surrogate_keys(
        visit_counts.select("category").distinct(), "place", start=0
    )
    num_categories = category_indices.count()
    entry = struct(col("place").cast("int").alias("place"), "count")
    per_consumer = (
        salted_join(visit_counts, category_indices, "category")
        .groupBy("agrid20")
        .agg(
            F.sum("count").alias("visits"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    shares = expr("transform(entries.count, count -> count / visits)")
    vector = sparse_vector(num_categories, col("entries.place"), shares)
    return (
        per_consumer.select("agrid20", "visits", vector.alias("shares")),
        num_categories,
    )
