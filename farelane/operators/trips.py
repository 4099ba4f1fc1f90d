"""Trip filters and derived columns shared by reports and jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from farelane.functions.times import seconds_between
from farelane.operators.cleaning import require_fields, with_column_no_pushdown
from farelane.schema import ROUTE_KEYS
from farelane.settings import (
    LOADED_SPAN,
    MAX_TRIP_SECONDS,
    DEFAULT_PERIOD,
    DateSpan,
    Period,
)


def filter_period(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Filter to the period's months, with partition pruning on tables partitioned by month."""
    return trips.filter(
        col("year").isin(*period.years) & col("month").between(*period.months)
    )


def filter_dates(trips: DataFrame, span: DateSpan = LOADED_SPAN) -> DataFrame:
    """Filter to trips picked up within the span and add ``pickup_date``."""
    return (
        trips.filter(col("year").between(span.first.year, span.last.year))
        .withColumn("pickup_date", to_date("pickup_ts"))
        .filter(col("pickup_date").between(span.first, span.last))
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the trip duration as ``seconds``, or null if it is under one second or over six hours."""
    elapsed = seconds_between(col("pickup_ts"), col("dropoff_ts"))
    valid_duration = expr(
        f"if(seconds >= 1 AND seconds <= {MAX_TRIP_SECONDS}, seconds, NULL)"
    )
    return with_column_no_pushdown(trips, "seconds", elapsed).withColumn(
        "seconds", valid_duration
    )


def timed_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a valid duration, added as ``seconds``."""
    return require_fields(with_duration(trips), ["seconds"])


def filter_has_route(trips: DataFrame) -> DataFrame:
    """Filter to trips with both pickup and dropoff zone IDs, even IDs missing from the lookup."""
    return require_fields(trips, ROUTE_KEYS)


def filter_inter_zone(trips: DataFrame) -> DataFrame:
    """Filter to trips whose pickup and dropoff zones differ."""
    return trips.filter("pickup_location_id <> dropoff_location_id")


def as_first_delivery(raw_trips: DataFrame) -> DataFrame:
    """Align raw trips to the redelivery schema; a null ``delivered_at`` marks the first version."""
    return raw_trips.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


def distinct_source_files(df: DataFrame) -> list[str]:
    """Return the distinct ``source_file`` values in code point order, as in a folder listing."""
    return sorted(
        row.source_file for row in df.select("source_file").distinct().collect()
    )
