"""Impute missing income codes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from visitmart.models.features import hash_features, held_out, build_household_features
from visitmart.operators.keys import surrogate_keys
from visitmart.operators.skew import salted_join
from visitmart.plans.current import get_current_addresses, get_max_income_codes
from visitmart.sources.scratch import materialize


def impute_income_code(
    demographics: DataFrame, properties: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return each consumer's ``known_code``, ``predicted_code`` and coalesced ``income_code``.

    Predictions come from a multinomial logistic regression on property, household and home state
    features. ``held_out`` consumers are excluded from training.
    """
    labels = get_max_income_codes(demographics).toDF("agrid20", "known_code")
    labels = labels.withColumn("held_out", held_out())
    household_features = build_household_features(demographics, properties)
    df = labels.join(household_features, "agrid20", "left")
    df = df.join(get_current_addresses(addresses, "state"), "agrid20", "left")
    df = materialize(
        hash_features(df, [*household_features.columns[1:], "state"], "features")
    )

    labelled_df = df.where("NOT held_out AND known_code IS NOT NULL")
    label_mapping = surrogate_keys(
        labelled_df.select("known_code").distinct(), "label", start=0
    )
    if label_mapping.count() > 1:
        train_df = salted_join(labelled_df, label_mapping, "known_code").select(
            "label", "features"
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=0.002, maxIter=25, tol=1e-4
        )
        df = estimator.fit(train_df).transform(df)
    else:
        df = df.withColumn("prediction", lit(0))

    predictions = materialize(
        df.selectExpr(*labels.columns, "bigint(prediction) AS label")
    )
    decoded = salted_join(
        predictions, label_mapping.toDF("label", "predicted_code"), "label", "left"
    )
    return decoded.selectExpr(
        *labels.columns,
        "predicted_code",
        "coalesce(known_code, predicted_code) AS income_code",
    )
