"""Day-ahead forecast of pickups per zone and hour, for cab dispatch.

    forecast = city level x weekday factor x zone's share of the day x hour's share in the zone

The level is exponentially smoothed over recent days, so it adapts to a collapse in demand. The
other three components change slowly and are estimated from the full history, which reduces noise in
low-volume zones. Every estimate uses a window ending on the previous day, so a backtest forecasts
all days at once without data leakage. Trips are aggregated to one row per zone and day as they are
read; each window partition holds at most one row per calendar day.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    month,
    posexplode,
    try_divide,
    year,
)

from farelane.operators.days import explode_dates
from farelane.operators.trips import filter_dates
from farelane.settings import LOADED_SPAN, DateSpan
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.parquet import read_parquet, store
from farelane.sources.publishing import replacing
from farelane.sources.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

COLLAPSE_SPAN = DateSpan(date(2020, 2, 1), date(2020, 6, 30))

_HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]
_BASELINE_WEEKS = 4

# Daily decay factor for the exponentially smoothed city level.
_LEVEL_DECAY = 0.6
_LEVEL_DAYS = 14

# A zone's four-week share is shrunk towards its long-run share, with a prior weighted in trips.
_RECENT_DAYS = 28
_SHARE_PRIOR_TRIPS = 30

# Prior weight, in trips, for shrinking a zone's hourly profile towards the citywide profile.
_PROFILE_PRIOR_TRIPS = 100


def forecast_zone_hours(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    span: DateSpan = COLLAPSE_SPAN,
    history_start: date = LOADED_SPAN.first,
) -> DataFrame:
    """Backtest each day in the span using trips from ``history_start`` through the previous day.

    Overwrites the ``forecasts`` and ``errors`` tables in ``output_dir`` and returns ``forecasts``.
    ``errors`` compares the monthly mean squared error with that of the baseline: the mean of the
    same weekday and hour over the previous four weeks.
    """
    spark = trips.sparkSession
    with replacing(spark, output_dir) as staging:
        forecasts = store(
            _build_forecasts(trips, zones, span, history_start),
            f"{staging.path}/forecasts",
        )
        for row in sorted(
            store(monthly_errors(forecasts), f"{staging.path}/errors").collect()
        ):
            log.info("%d-%02d: mean squared error %.4g, baseline %.4g", *row)
    return read_parquet(spark, f"{output_dir}/forecasts", forecasts.schema)


def forecast_day(
    trips: DataFrame,
    zones: DataFrame,
    day: date,
    history_start: date = LOADED_SPAN.first,
) -> DataFrame:
    """Return ``forecast_trips`` per zone and hour for one day, using only earlier trips."""
    forecasts = _build_forecasts(trips, zones, DateSpan(day, day), history_start)
    return forecasts.select("location_id", "hour_start", "forecast_trips")


def monthly_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the monthly mean squared error of the forecast and the baseline."""
    errors = (
        expr(f"avg(pow({name}_trips - actual_trips, 2)) AS {name}_error")
        for name in ("forecast", "baseline")
    )
    month_keys = year("hour_start").alias("year"), month("hour_start").alias("month")
    return forecasts.groupBy(*month_keys).agg(*errors)


def _build_forecasts(
    trips: DataFrame, zones: DataFrame, span: DateSpan, history_start: date
) -> DataFrame:
    days = materialize(
        _aggregate_zone_days(
            trips, zones, DateSpan(min(history_start, span.first), span.last)
        )
    )
    history = _with_zone_history(days).join(_build_city_history(days), "pickup_date")
    day_total = col("city_forecast") * _zone_share()
    daily = history.filter(col("pickup_date") >= span.first).withColumn(
        "day_total", day_total
    )
    hourly = daily.select(
        "*", posexplode(array(*_HOUR_COLUMNS)).alias("hour", "actual_trips")
    )

    city_profile = "(city_hours[hour] + 1) / (city_alike + 24)"
    prior = _PROFILE_PRIOR_TRIPS
    zone_profile = (
        f"(zone_hours[hour] + {prior} * {city_profile}) / (zone_alike + {prior})"
    )
    return hourly.selectExpr(
        "location_id",
        "to_timestamp_ntz(pickup_date) + make_dt_interval(0, hour) AS hour_start",
        "actual_trips",
        f"last_weeks[hour] / {_BASELINE_WEEKS} AS baseline_trips",
        f"day_total * {zone_profile} AS forecast_trips",
    )


def _aggregate_zone_days(
    trips: DataFrame, zones: DataFrame, span: DateSpan
) -> DataFrame:
    """Count total ``trips`` and trips per hour for every listed zone and day, filling gaps with 0."""
    with_hour = filter_dates(trips, span).withColumn("hour", F.hour("pickup_ts"))
    hour_aggs = (
        count_if(col("hour") == hour).alias(name)
        for hour, name in enumerate(_HOUR_COLUMNS)
    )
    counts = with_hour.groupBy(
        col("pickup_location_id").alias("location_id"), "pickup_date"
    )
    counts = counts.agg(count("*").alias("trips"), *hour_aggs)
    date_spine = zones.select("location_id", explode_dates(span))
    filled = date_spine.join(counts, date_spine.columns, "left").fillna(
        0, ["trips", *_HOUR_COLUMNS]
    )
    weekday = F.weekday("pickup_date")
    return filled.withColumns({"weekday": weekday, "weekend": weekday >= 5})


def _trailing_sum(
    column: Column | str, *partition_keys: str, days: int | None = None
) -> Column:
    """Sum over all preceding days in the partition, or only the last ``days`` of them."""
    frame_start = -days if days else Window.unboundedPreceding
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("pickup_date")
        .rowsBetween(frame_start, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def _trip_history_columns(prefix: str, *keys: str) -> dict[str, Column]:
    """Build trailing trip counts: all-time, recent, and same day type (total and hourly)."""
    return {
        f"{prefix}_all": _trailing_sum("trips", *keys),
        f"{prefix}_recent": _trailing_sum("trips", *keys, days=_RECENT_DAYS),
        f"{prefix}_alike": _trailing_sum("trips", *keys, "weekend"),
        f"{prefix}_hours": array(
            *(_trailing_sum(hour, *keys, "weekend") for hour in _HOUR_COLUMNS)
        ),
    }


def _with_zone_history(days: DataFrame) -> DataFrame:
    hour_sums = (
        _trailing_sum(hour, "location_id", "weekday", days=_BASELINE_WEEKS)
        for hour in _HOUR_COLUMNS
    )
    history_columns = {
        **_trip_history_columns("zone", "location_id"),
        "last_weeks": array(*hour_sums),
    }
    return days.repartition("location_id").withColumns(history_columns)


def _build_city_history(days: DataFrame) -> DataFrame:
    """Compute each day's citywide trailing trip counts and forecast total, ``city_forecast``."""
    totals = (F.sum(name).alias(name) for name in ("trips", *_HOUR_COLUMNS))
    city_days = days.groupBy("pickup_date", "weekday", "weekend").agg(*totals)

    def trailing_mean(*keys: str) -> Column:
        return (_trailing_sum("trips", *keys) + 1) / (_trailing_sum(lit(1), *keys) + 1)

    with_factor = city_days.withColumn(
        "factor", trailing_mean("weekday") / trailing_mean()
    )
    date_window = Window.orderBy("pickup_date")

    def decayed_sum(name: str) -> Column:
        lags = range(1, _LEVEL_DAYS + 1)
        return sum(
            F.lag(name, lag, 0).over(date_window) * _LEVEL_DECAY**lag for lag in lags
        )

    level = coalesce(try_divide(decayed_sum("trips"), decayed_sum("factor")), lit(0.0))
    history_columns = {
        **_trip_history_columns("city"),
        "city_forecast": level * col("factor"),
    }
    return with_factor.withColumns(history_columns).select(
        "pickup_date", *history_columns
    )


def _zone_share() -> Column:
    """Return the zone's long-run share of trips, adjusted for day type and recent trend."""
    long_run_share = expr("zone_all / (city_all + 1)")

    def adjustment_factor(period: str) -> Column:
        observed = col(f"zone_{period}")
        expected = long_run_share * col(f"city_{period}")
        return (observed + _SHARE_PRIOR_TRIPS) / (expected + _SHARE_PRIOR_TRIPS)

    return long_run_share * adjustment_factor("alike") * adjustment_factor("recent")


def run_forecast_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every zone's hourly pickups one day ahead during the 2020 demand collapse."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return forecast_zone_hours(trips, zones, new_work_folder(spark, "dispatch"))
