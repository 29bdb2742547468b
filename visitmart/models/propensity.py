"""Propensity model for vehicle ownership, trained on the vehicle-owner list."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, bool_or, coalesce, col, lit, log1p

from visitmart.models.features import (
    count_category_visits,
    compute_category_shares,
    hash_features,
    held_out,
    build_household_features,
    sparse_vector,
)
from visitmart.plans.current import get_max_income_codes
from visitmart.sources.scratch import materialize


def vehicle_owner_propensity(
    interests: DataFrame,
    demographics: DataFrame,
    properties: DataFrame,
    web_activity: DataFrame,
) -> DataFrame:
    """Return each consumer's predicted probability of owning a vehicle as ``score``.

    The model is a logistic regression on household features and each page category's share of
    visits. ``held_out`` consumers are scored but excluded from training.
    """
    labels = interests.where("agrid20 IS NOT NULL").groupBy("agrid20")
    labels = labels.agg(bool_or("il_vin").alias("is_owner")).withColumn(
        "held_out", held_out()
    )
    household_features = build_household_features(demographics, properties).join(
        get_max_income_codes(demographics), "agrid20", "left"
    )
    shares, num_categories = compute_category_shares(
        materialize(count_category_visits(web_activity))
    )

    df = labels.join(household_features, "agrid20", "left").join(
        shares, "agrid20", "left"
    )
    zero_vector = sparse_vector(num_categories, array(), array())
    df = df.withColumns(
        {"visits": log1p("visits"), "shares": coalesce("shares", zero_vector)}
    )
    df = hash_features(df, [*household_features.columns[1:], "visits"], "details")
    df = VectorSizeHint(
        inputCol="shares", size=num_categories, handleInvalid="optimistic"
    ).transform(df)
    df = VectorAssembler(
        inputCols=["details", "shares"], outputCol="features"
    ).transform(df)
    df = materialize(df.select(*labels.columns, "features"))

    train_df = df.where("NOT held_out").selectExpr(
        "double(is_owner) AS label", "features"
    )
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        fallback_score = 0.5 if positive_rate is None else positive_rate
        return df.select(*labels.columns, lit(fallback_score).alias("score"))
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(train_df)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(df).select(*labels.columns, score)
