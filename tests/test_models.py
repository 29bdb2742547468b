"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import run_sql, tuples
from tests.made_up import create_df, table
from visitmart.models import queries
from visitmart.models.features import held_out
from visitmart.models.forecast import forecast_daily_visits
from visitmart.models.income import impute_income_code
from visitmart.models.propensity import vehicle_owner_propensity
from visitmart.models.segments import consumer_segments
from visitmart.sources.inputs import read_entities


def collect_as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def by_consumer(df) -> pd.DataFrame:
    return (
        collect_as_pandas(df).set_index("agrid20", verify_integrity=True).sort_index()
    )


@pytest.fixture(params=["large", "awkward"])
def data(request, spark, splitting_spark, large_sample_dir, awkward_dir):
    return (
        (spark, large_sample_dir)
        if request.param == "large"
        else (splitting_spark, awkward_dir)
    )


def test_propensity_meets_auc_threshold_on_held_out_data(spark, large_sample_dir):
    predictions = by_consumer(queries.vehicle_owner_propensity(spark, large_sample_dir))
    holdout = predictions[predictions.held_out]
    owner_scores, non_owner_scores = (
        holdout.score[holdout.is_owner == label].to_numpy() for label in (True, False)
    )
    assert np.greater.outer(owner_scores, non_owner_scores).mean() >= 0.72


def test_held_out_ownership_labels_do_not_leak_into_scores(spark, awkward_dir):
    entity_names = ("interests", "demographics", "properties", "web_activity")
    interests, *feature_dfs = read_entities(spark, awkward_dir, *entity_names).values()
    relabeled_df = interests.withColumn(
        "il_vin", when(held_out(), False).otherwise(col("il_vin"))
    )
    baseline, rescored = (
        by_consumer(vehicle_owner_propensity(df, *feature_dfs))
        for df in (interests, relabeled_df)
    )
    assert len(baseline) == interests.select("agrid20").dropna().distinct().count()
    assert (baseline.is_owner != rescored.is_owner).any() and baseline.score.between(
        0, 1
    ).all()
    assert rescored.score.to_numpy() == pytest.approx(
        baseline.score.to_numpy(), abs=1e-9
    )
    no_owners_df = vehicle_owner_propensity(
        interests.withColumn("il_vin", lit(False)), *feature_dfs
    )
    assert set(collect_as_pandas(no_owners_df).score) == {0.0}


def test_income_imputation_beats_majority_class_baseline(spark, large_sample_dir):
    predictions = by_consumer(queries.impute_income_code(spark, large_sample_dir))
    assert (
        predictions.income_code
        == predictions.known_code.fillna(predictions.predicted_code)
    ).all()
    labeled = predictions.dropna(subset="known_code")
    majority_code = labeled.known_code[~labeled.held_out].mode()[0]
    holdout = labeled[labeled.held_out]
    accuracy = (holdout.known_code == holdout.predicted_code).mean()
    assert accuracy >= (holdout.known_code == majority_code).mean() + 0.08


def test_held_out_income_codes_do_not_leak_into_predictions(spark, awkward_dir):
    entity_names = ("demographics", "properties", "addresses")
    demographics, *feature_dfs = read_entities(
        spark, awkward_dir, *entity_names
    ).values()

    def predict_codes(label_col) -> list:
        relabeled_df = demographics.withColumn("estimated_income_code", label_col)
        return list(
            by_consumer(impute_income_code(relabeled_df, *feature_dfs)).predicted_code
        )

    code = col("estimated_income_code")
    assert predict_codes(when(held_out(), "Z").otherwise(code)) == predict_codes(code)
    assert set(predict_codes(when(held_out(), "Z").otherwise("A"))) == {"A"}
    assert set(predict_codes(when(held_out(), "Z"))) == {None}


def test_income_imputation_predicts_rarest_of_many_classes(spark):
    rows = [
        {"agrid20": f"{code}-{i}x", "estimated_income_code": f"c{code:02}"}
        | {"marital_status": "M" if code < 69 else "S"}
        for code in range(70)
        for i in range(9 if code < 69 else 5)
    ]
    table_names = ("wh_demographics", "wh_properties", "wh_addresses")
    predictions = by_consumer(
        impute_income_code(*(table(spark, name, rows) for name in table_names))
    )
    assert set(predictions.predicted_code[predictions.known_code == "c69"]) == {"c69"}


def test_segments_separate_groups_differing_only_in_rare_categories(spark):
    visits = [
        (f"wide{n}", f"common{category}") for n in range(30) for category in range(65)
    ]
    visits += [
        (f"fan{category}-{n}", f"rare{category}")
        for category in range(5)
        for n in range(20)
    ]
    activity = create_df(spark, "agrid20 string, page_level_cat1 string", visits)
    segments = collect_as_pandas(consumer_segments(activity))
    assert segments.segment.nunique() == 6 and segments.distance.max() < 1e-12


def test_segments_have_low_inertia_and_exact_centroid_distances(data):
    visits = run_sql(
        "SELECT agrid20, page_level_cat1 FROM wh_web_activity", data[1]
    ).to_pandas()
    shares = pd.crosstab(visits.agrid20, visits.page_level_cat1, normalize="index")
    segments = by_consumer(queries.consumer_segments(*data))
    assert list(segments.index) == list(shares.index) and set(segments.segment) <= set(
        range(6)
    )
    assert list(segments.visits) == list(visits.dropna().groupby("agrid20").size())
    distances = (
        (shares - shares.groupby(segments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert segments.distance.to_numpy() == pytest.approx(
        distances.to_numpy(), abs=1e-12
    )
    assert distances.sum() <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    data, large_sample_dir
):
    interactions = run_sql(
        """SELECT agrid20, lower(domain) FROM wh_web_activity
           WHERE agrid20 IS NOT NULL AND domain IS NOT NULL
           GROUP BY ALL ORDER BY min(activity_id)""",
        data[1],
    )
    visited = defaultdict(list)
    recommendations = defaultdict(list)
    for consumer, domain in tuples(interactions):
        visited[consumer].append(domain)
    holdout = {
        consumer: domains.pop()
        for consumer, domains in visited.items()
        if len(domains) >= 3
    }
    popularity = Counter(domain for domains in visited.values() for domain in domains)
    for consumer, *recommendation in sorted(tuples(queries.recommend_domains(*data))):
        recommendations[consumer].append(recommendation)

    hits = baseline_hits = 0
    popular_domains = [domain for domain, _ in popularity.most_common()]
    for consumer, seen in visited.items():
        ranks, domains, scores = (
            [row[i] for row in recommendations[consumer]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(popularity) - len(seen)) + 1))
        assert len(set(domains) - set(seen)) == len(domains) and all(
            domain in popularity for domain in domains
        )
        assert scores == sorted(scores, reverse=True)
        hits += holdout.get(consumer) in domains
        baseline_domains = [
            domain for domain in popular_domains[: len(seen) + 10] if domain not in seen
        ]
        baseline_hits += holdout.get(consumer) in baseline_domains[:10]
    if data[1] == large_sample_dir:
        assert hits >= 2 * baseline_hits


def test_forecast_beats_historical_mean_baseline(spark, large_sample_dir):
    forecasts = collect_as_pandas(
        queries.forecast_daily_visits(spark, large_sample_dir)
    )
    means = run_sql(
        f"""SELECT page_level_cat1, count(*) / (DATE '{forecasts.visit_date.min()}'
                                                - min(min(activity_timestamp)::DATE) OVER ())
            FROM wh_web_activity
            WHERE activity_timestamp < '{forecasts.visit_date.min()}' AND page_level_cat1 IS NOT NULL
            GROUP BY page_level_cat1""",
        large_sample_dir,
    )
    assert len(forecasts) == 28 * means.num_rows and (forecasts.forecast >= 0).all()
    baseline_error = (
        (forecasts.category.map(dict(tuples(means))) - forecasts.actual_visits)
        .abs()
        .sum()
    )
    assert (
        forecasts.forecast - forecasts.actual_visits
    ).abs().sum() < 0.95 * baseline_error


def test_forecast_handles_trend_seasonality_outage_and_spike_at_scale(spark):
    days = np.arange(364)
    seasonality = np.array([1.1, 1.1, 1.05, 1.0, 1.0, 0.85, 0.9])
    rate = (1 + 0.3 * days / 364) * seasonality[days % 7]
    rate[150:156], rate[325:329] = 0, 4 * rate[325:329]
    counts = np.random.default_rng(0).poisson(np.outer(400 / np.arange(1, 13), rate))
    start = datetime(2023, 4, 1, 12)
    rows = [
        (str(category), start + timedelta(day), n)
        for (category, day), n in np.ndenumerate(counts)
        if n
    ]
    schema = "page_level_cat1 string, activity_timestamp timestamp_ntz, n bigint"
    daily_df = create_df(spark, schema, rows)
    forecasts = collect_as_pandas(
        forecast_daily_visits(daily_df.selectExpr("*", "explode(sequence(1, n))"))
    )
    baseline_error = np.abs(
        counts[:, -28:] - counts[:, :-28].mean(axis=1, keepdims=True)
    ).sum()
    assert counts.sum() >= 500_000
    assert (
        forecasts.forecast - forecasts.actual_visits
    ).abs().sum() <= 0.6 * baseline_error


def test_forecast_trend_includes_earliest_weeks(spark):
    def forecast_total_visits(early_visits: int) -> float:
        visits = spark.range(420).selectExpr(
            "'news' AS page_level_cat1",
            "TIMESTAMP_NTZ '2023-01-02' + make_dt_interval(id) AS activity_timestamp",
            f"explode(sequence(1, IF(id < 70, {early_visits}, 10)))",
        )
        return collect_as_pandas(forecast_daily_visits(visits)).forecast.sum()

    assert forecast_total_visits(8) > forecast_total_visits(12)


@pytest.mark.parametrize("history_days", [3, 70])
def test_forecast_repeats_stable_pattern_regardless_of_held_out_actuals(
    spark, history_days
):
    def get_visit_count(day: int) -> int:
        return 7 if day >= 0 else 60 if history_days > 7 and day % 7 == 5 else 20

    start = datetime(2024, 3, 4, 12)
    days = range(-history_days, 28)
    visits = [
        ("news", start + timedelta(day))
        for day in days
        for _ in range(get_visit_count(day))
    ]
    activity = create_df(
        spark, "page_level_cat1 string, activity_timestamp timestamp_ntz", visits
    )
    forecasts = collect_as_pandas(forecast_daily_visits(activity)).sort_values(
        "visit_date"
    )
    assert list(forecasts.actual_visits) == [7] * 28
    expected = [get_visit_count(day - 28) for day in range(28)]
    assert list(forecasts.forecast) == pytest.approx(expected, rel=0.01)
