"""One transformation per cleaning rule, plus :func:`clean_trips`, which chains them.

None of them shuffles, and all support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnan, isnull, month, year

from farelane.functions.times import parse_dropoff, parse_pickup
from farelane.schema import CHARGE_COLUMNS, CLEAN_COLUMNS
from farelane.settings import DEFAULT_RULES, CleaningRules


def clean_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse timestamps, drop invalid trips, fill missing charges and add year and month.

    Duplicates are retained, as are trips whose dropoff is missing or precedes the pickup. The
    result has ``CLEAN_COLUMNS`` followed by the columns named in ``keep``.
    """
    return (
        raw.transform(filter_distance, rules)
        .transform(filter_passengers, rules)
        .transform(filter_total, rules)
        .transform(parse_times, rules)
        .transform(require_fields)
        .transform(fill_money)
        .transform(add_calendar)
        .selectExpr(*(f"`{name}`" for name in (*CLEAN_COLUMNS, *keep)))
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters don't recompute it.

    The optimizer inlines a projected expression into every filter it pushes down, but does not
    inline generator output. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def parse_times(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts``, which are null where parsing fails."""
    parsed = with_column_no_pushdown(
        raw, "pickup_ts", parse_pickup(formats=rules.pickup_formats)
    )
    return parsed.withColumn("dropoff_ts", parse_dropoff(formats=rules.dropoff_formats))


def preview_parse(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    num_rows: int = 10,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Preview raw and parsed pickup timestamps. Rows are arbitrary unless ``order_by`` is given."""
    sample_df = (raw.orderBy(*order_by) if order_by else raw).limit(num_rows)
    parsed = parse_pickup(formats=rules.pickup_formats)
    return sample_df.select("pickup_text", parsed.alias("pickup_ts"))


def require_fields(
    trips: DataFrame, columns: Sequence[str] = ("pickup_ts", "total_amount")
) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this keeps NaN."""
    return trips.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_distance(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop trips whose distance is out of range, null or NaN."""
    return trips.filter(_is_valid_distance(rules))


def filter_passengers(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop trips whose passenger count is out of range or null."""
    return trips.filter(_is_valid_passenger_count(rules))


def filter_total(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop refunds and trips with a null total. Zero, very large and NaN totals are retained."""
    return trips.filter(_is_valid_total(rules))


def fill_money(
    trips: DataFrame, columns: Sequence[str] = CHARGE_COLUMNS, value: float = 0.0
) -> DataFrame:
    """Fill null charges with ``value``, which defaults to zero."""
    return _fill_nulls(trips, columns, value)


def fill_sentinel(
    trips: DataFrame,
    columns: Sequence[str] = ("trip_distance", "passenger_count"),
    value: int = -1,
) -> DataFrame:
    """Fill null measurements with a sentinel value, for consumers that cannot handle nulls.

    :func:`clean_trips` skips this step: its range filters reject both nulls and the sentinel, and
    filters on the unmodified columns can be pushed down to the scan.
    """
    return _fill_nulls(trips, columns, value)


def add_calendar(trips: DataFrame, time: str = "pickup_ts") -> DataFrame:
    """Add ``year`` and ``month`` from the trip's timestamp, regardless of its source file."""
    return trips.withColumns({"year": year(time), "month": month(time)})


def rejection_conditions(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each rejection reason, in order, to a null-safe predicate on rows with parsed timestamps."""
    return {
        "bad_pickup_time": isnull("pickup_ts"),
        "missing_total": isnull("total_amount"),
        "bad_distance": ~_is_valid_distance(rules).eqNullSafe(True),
        "bad_passengers": ~_is_valid_passenger_count(rules).eqNullSafe(True),
        "negative_total": _is_valid_total(rules).eqNullSafe(False),
    }


def _is_valid_distance(rules: CleaningRules) -> Column:
    miles = col("trip_distance")
    return (miles > rules.distance_above) & (miles <= rules.max_distance)


def _is_valid_passenger_count(rules: CleaningRules) -> Column:
    return col("passenger_count").between(rules.min_passengers, rules.max_passengers)


def _is_valid_total(rules: CleaningRules) -> Column:
    # NaN also passes the comparison, but Parquet statistics exclude it. Without the isnan check,
    # predicate pushdown would skip row groups that contain only NaN and negative totals.
    return (col("total_amount") >= rules.min_total) | isnan("total_amount")


def _fill_nulls(trips: DataFrame, columns: Sequence[str], value: float) -> DataFrame:
    """Replace nulls with ``value``. Unlike ``fillna``, this leaves NaN unchanged."""
    return trips.withColumns(
        {name: expr(f"coalesce(`{name}`, {value})") for name in columns}
    )
