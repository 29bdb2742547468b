"""Forecast daily visits per page category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from visitmart.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to fit the trend.
_HALF_LIFE_WEEKS = 26

# Number of reweighted least squares iterations. Each downweights weeks with large residuals in the
# previous fit, making the trend robust to outages and traffic spikes.
_NUM_REFITS = 5

# Ridge penalty added to the variance of the week offsets, so a short history has a near-zero slope.
_SLOPE_DAMPING = 4.0

# Each category's day-of-week seasonality is smoothed towards the global seasonality. This is the
# strength of that prior, as a pseudo-count of visits.
_SEASONALITY_PRIOR_VISITS = 2_000


def forecast_daily_visits(web_activity: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return ``actual_visits`` and ``forecast`` per category for the last ``horizon_days`` days.

    The forecast uses only earlier days. It fits a robust, recency-weighted linear trend to weekly
    totals, then applies day-of-week seasonality.
    """
    daily_visits = materialize(
        web_activity.selectExpr(
            "page_level_cat1 AS category", "unix_date(date(activity_timestamp)) AS day"
        )
        .dropna()
        .groupBy("category", "day")
        .agg(count("*").alias("visits"))
    )
    first_day, last_day = (
        day or 0 for day in daily_visits.agg(F.min("day"), F.max("day")).first()
    )
    cutoff = last_day - horizon_days + 1
    daily_visits = daily_visits.withColumn("ahead", col("day") - cutoff)
    forecasts = _forecast_from_history(
        daily_visits.where("ahead < 0"), cutoff - first_day, horizon_days
    )
    return forecasts.join(daily_visits, ["category", "ahead"], "left").selectExpr(
        "category",
        f"date_from_unix_date(ahead + {cutoff}) AS visit_date",
        "coalesce(visits, 0) AS actual_visits",
        "forecast",
    )


def _fit_trends(history: DataFrame, num_weeks: int) -> DataFrame:
    """Fit each category's weekly trend: ``level`` at the cutoff and slope ``weekly_change``."""
    calendar = (
        history.select("category")
        .distinct()
        .selectExpr(
            "category", f"explode(sequence({-num_weeks}L, -1L)) AS week", "0L AS visits"
        )
    )
    observed = history.selectExpr("category", "floor(ahead / 7) AS week", "visits")
    weekly_visits = (
        calendar.union(observed.where(col("week") >= -num_weeks))
        .groupBy("category", F.expr("week + 0.5D AS x"))
        .agg(F.expr("double(sum(visits)) AS y"))
    )
    recency_weight = F.expr(f"pow(2, x / {_HALF_LIFE_WEEKS})")

    def weighted_mean(expr: str) -> Column:
        # No skew risk: each category has one row per week, regardless of visit volume.
        window = Window.partitionBy("category")
        return F.sum(F.expr(f"weight * {expr}")).over(window) / F.sum("weight").over(
            window
        )

    covariance = weighted_mean("x * y") - weighted_mean("x") * weighted_mean("y")
    slope = covariance / (
        weighted_mean("x * x") - weighted_mean("x") ** 2 + _SLOPE_DAMPING
    )
    weight = recency_weight
    for _ in range(_NUM_REFITS):
        weekly_visits = (
            weekly_visits.withColumn("weight", weight)
            .withColumns(
                {
                    "weekly_change": slope,
                    "mean_x": weighted_mean("x"),
                    "mean_y": weighted_mean("y"),
                }
            )
            .withColumn("level", F.expr("mean_y - weekly_change * mean_x"))
            .withColumn("miss", F.expr("abs(y - level - weekly_change * x)"))
        )
        weight = recency_weight / (
            1 + (col("miss") / (1 + 3 * weighted_mean("miss"))) ** 2
        )
    return weekly_visits.where("x = -0.5").select("category", "level", "weekly_change")


def _forecast_from_history(
    history: DataFrame, history_days: int, horizon_days: int
) -> DataFrame:
    """Return a ``forecast`` for each ``category`` and zero-based day offset ``ahead``."""
    day_offsets = F.expr(f"explode(sequence(0, {horizon_days - 1}))")
    num_weeks = history_days // 7
    if num_weeks < 1:
        mean = F.sum("visits") / max(history_days, 1)
        return (
            history.groupBy("category")
            .agg(mean.alias("forecast"))
            .withColumn("ahead", day_offsets)
        )

    # Estimate seasonality from complete weeks only, so that each weekday is equally represented.
    weekday_sums = [
        f"sum(IF(pmod(ahead, 7) = {day} AND ahead >= {-7 * num_weeks}, visits, 0))"
        for day in range(7)
    ]
    global_counts = [visits + 1 for visits in history.selectExpr(*weekday_sums).first()]
    seasonality_sql = ", ".join(
        f"{weekday_sum} + {_SEASONALITY_PRIOR_VISITS * visits / sum(global_counts)!r}D"
        for weekday_sum, visits in zip(weekday_sums, global_counts, strict=True)
    )
    seasonality = history.groupBy("category").agg(
        F.expr(f"array({seasonality_sql}) AS rhythm")
    )
    models = seasonality.join(_fit_trends(history, num_weeks), "category")
    weekly_trend = "greatest(level + weekly_change * (ahead + 0.5D) / 7, 0)"
    weekday_share = (
        "rhythm[ahead % 7] / aggregate(rhythm, 0D, (total, part) -> total + part)"
    )
    return models.withColumn("ahead", day_offsets).selectExpr(
        "category", "ahead", f"{weekly_trend} * {weekday_share} AS forecast"
    )
