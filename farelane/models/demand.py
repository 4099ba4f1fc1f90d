"""Daily demand models by borough. Each borough's time series has one row per calendar day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lit,
    row_number,
    weekday,
    when,
)

from farelane.models.training import report_metrics
from farelane.operators.days import YOY_LAG_DAYS, borough_days, count_daily_trips
from farelane.settings import LOADED_SPAN, DateSpan
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder

TRAINING_SPAN = DateSpan(LOADED_SPAN.first, date(2020, 1, 31))

# End of the last month before demand collapsed, and so the last day usable for validation.
LAST_BASELINE_DAY = date(2020, 2, 29)

_LEVEL_DAYS = 28

# Pseudo-counts, in trips, that shrink each factor towards 1. Annual seasonality is weaker than the
# day-of-week effect, so it gets a stronger prior.
_WEEKDAY_PRIOR_TRIPS = 50
_SEASON_PRIOR_TRIPS = 500


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    training: DateSpan = TRAINING_SPAN,
    forecast_end: date = LOADED_SPAN.last,
) -> DataFrame:
    """Forecast each borough's daily trips after the training span, alongside the actual counts.

    The forecast is the mean of the last four training weeks times a weekday and a seasonal factor.
    The seasonal factor compares the weeks around the forecast date with those four weeks, both a
    year earlier. ``naive_trips`` repeats the last training week. Neither uses post-training data.
    """
    span = DateSpan(training.first, forecast_end)
    daily_counts = borough_days(
        count_daily_trips(trips, span, ["pickup_location_id"]), zones, span
    )
    day = col("pickup_date")

    def training_counts(
        end: date = training.last, num_days: int = training.days
    ) -> Column:
        return when(day.between(end - timedelta(num_days - 1), end), col("trip_count"))

    borough_window = Window.partitionBy("borough")
    weekday_window = Window.partitionBy("borough", weekday(day))
    start = -YOY_LAG_DAYS - _LEVEL_DAYS // 2
    prior_year_window = borough_window.orderBy(day).rowsBetween(
        start, start + _LEVEL_DAYS - 1
    )

    level = avg(training_counts(num_days=_LEVEL_DAYS)).over(borough_window)
    weekday_factor = _smoothed_ratio(
        avg(training_counts()).over(weekday_window),
        avg(training_counts()).over(borough_window),
        _WEEKDAY_PRIOR_TRIPS / (training.days / 7),
    )
    season_factor = _smoothed_ratio(
        avg(training_counts()).over(prior_year_window),
        avg(training_counts(training.last - timedelta(YOY_LAG_DAYS), _LEVEL_DAYS)).over(
            borough_window
        ),
        _SEASON_PRIOR_TRIPS / _LEVEL_DAYS,
    )
    forecasts = daily_counts.select(
        "borough",
        "pickup_date",
        col("trip_count").alias("actual_trips"),
        (level * weekday_factor * season_factor).alias("forecast_trips"),
        F.max(training_counts(num_days=7)).over(weekday_window).alias("naive_trips"),
        F.sum(training_counts()).over(borough_window).alias("training_trips"),
    )
    return (
        forecasts.filter((day > training.last) & (col("training_trips") > 0))
        .withColumn("lost_trips", expr("forecast_trips - actual_trips"))
        .drop("training_trips")
    )


def forecast_baseline_demand(
    trips: DataFrame,
    zones: DataFrame,
    folder: str,
    training: DateSpan = TRAINING_SPAN,
    validation_end: date = LAST_BASELINE_DAY,
    forecast_end: date = LOADED_SPAN.last,
) -> DataFrame:
    """Save the forecast and estimated lost trips, and report error through ``validation_end``."""
    forecasts = store(
        forecast_demand(trips, zones, training, forecast_end), f"{folder}/forecast"
    )
    errors = forecasts.filter(col("pickup_date") <= validation_end).selectExpr(
        "sum(abs(forecast_trips - actual_trips)) AS absolute_error",
        "sum(abs(naive_trips - actual_trips)) AS baseline_absolute_error",
    )
    report_metrics(errors, folder)
    return forecasts.drop("naive_trips")


def _smoothed_ratio(rate: Column, baseline_rate: Column, prior: float) -> Column:
    return coalesce((rate + prior) / (baseline_rate + prior), lit(1.0))


def demand_change_points(
    trips: DataFrame, zones: DataFrame, span: DateSpan = LOADED_SPAN, min_days: int = 14
) -> DataFrame:
    """Find the date that best splits each borough's daily trips into two constant-mean segments.

    With S trips in the first k of n days and T in total, minimising the squared error is equivalent
    to maximising (nS - kT)^2 / (k(n - k)). That fraction is compared exactly, as an integer
    quotient and a remainder, so that ties go to the earliest date.
    """
    daily_counts = borough_days(
        count_daily_trips(trips, span, ["pickup_location_id"]), zones, span
    )
    borough_window = Window.partitionBy("borough")
    running_total = F.sum("trip_count").over(borough_window.orderBy("pickup_date"))
    splits = daily_counts.select(
        "borough",
        col("pickup_date").alias("change_date"),
        datediff("pickup_date", lit(span.first)).alias("k"),
        (running_total - col("trip_count")).alias("before"),
        F.sum("trip_count").over(borough_window).alias("total"),
    ).filter(col("k").between(min_days, span.days - min_days))

    scored = splits.selectExpr(
        "*",
        f"cast({span.days} * before - k * total AS DECIMAL(16)) AS imbalance",
        f"k * ({span.days} - k) AS divisor",
        "imbalance * imbalance % divisor AS remainder",
        "(imbalance * imbalance - remainder) / divisor AS whole",
        "before / k AS mean_before",
        f"(total - before) / ({span.days} - k) AS mean_after",
    )
    rank_window = borough_window.orderBy(
        desc("whole"), expr("-double(remainder) / divisor"), "k"
    )
    best_splits = scored.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    return best_splits.select("borough", "change_date", "mean_before", "mean_after")


def run_forecast_baseline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's daily trips had demand not collapsed, and estimate the trips lost."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return forecast_baseline_demand(
        trips, zones, new_work_folder(spark, "demand-forecast")
    )


def run_demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each borough's daily trip counts."""
    return demand_change_points(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
