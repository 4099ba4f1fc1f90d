"""Dimensional modelling job: build a star schema from clean trips for reporting tools.

The output holds ``fact_trips`` and the dimensions ``dim_date``, ``dim_zone``, ``dim_vendor``,
``dim_rate`` and ``dim_payment``. Each dimension has a surrogate key (``member_key``), a natural key
(``member``) and a ``label``, and includes a null member so that inner joins drop no trips.

Surrogate keys are stable across runs. Date and code keys are derived from the value. A zone ID can
be any number, so zones get sequential keys when first seen, and ``zone_keys`` retains every key
ever assigned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    month,
    unix_date,
    weekday,
    year,
)

from farelane.functions.labels import PAYMENT_LABELS, payment_label
from farelane.operators.days import build_date_spine
from farelane.operators.joins import join_lookup, join_null_safe
from farelane.operators.ranks import with_row_number
from farelane.schema import CHARGE_COLUMNS
from farelane.session import run_in_parallel
from farelane.settings import LOADED_SPAN, DateSpan
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet, store
from farelane.sources.publishing import replacing
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import new_work_folder, scratch_tables

# The dimension referenced by each foreign key, <role>_key, of the fact table.
DIMENSION_ROLES = {
    "date": "date",
    "pickup_zone": "zone",
    "dropoff_zone": "zone",
    "vendor": "vendor",
    "rate": "rate",
    "payment": "payment",
}

# Sentinel key for a null date or code. It is below the 32-bit range, so no code can collide with it.
NULL_KEY = -(2**32)

_CODE_COLUMNS = {
    "vendor": "vendor_id",
    "rate": "rate_code_id",
    "payment": "payment_type",
}
_MEASURES = (
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_amount",
)
_ZONE_KEYS_SCHEMA = "member bigint, member_key bigint"


def build_trip_warehouse(
    trips: DataFrame, zones: DataFrame, output_dir: str, span: DateSpan = LOADED_SPAN
) -> DataFrame:
    """Overwrite the star schema and return trip count and distance per role and dimension member.

    The totals are computed from the stored tables. The previous tables are replaced only if every
    foreign key matches exactly one dimension member and there is one fact row per trip.
    """
    spark = trips.sparkSession
    with replacing(spark, output_dir) as staging, scratch_tables(spark) as materialize:
        value_counts = materialize(_count_dimension_values(trips))
        members = _build_dimension_members(value_counts, zones, span)
        zone_ids = materialize(members["zone"])
        zone_keys = store(
            _assign_zone_keys(zone_ids, Folder(spark, output_dir)),
            f"{staging.path}/zone_keys",
        )
        members["zone"] = join_null_safe(zone_ids, zone_keys, ["member"])

        tables = {
            f"dim_{name}": _build_dimension_table(name, df, zones)
            for name, df in members.items()
        }
        tables["fact_trips"] = _build_fact_table(trips, zone_keys)
        stored = run_in_parallel(
            spark, lambda name: store(tables[name], f"{staging.path}/{name}"), tables
        )
        totals = _member_totals(dict(zip(tables, stored, strict=True)))
        totals = store(totals, f"{staging.path}/member_totals")
        _check_referential_integrity(
            totals,
            value_counts.filter("dimension = 'date'").agg(F.sum("count")).first()[0],
        )
    return read_parquet(spark, f"{output_dir}/member_totals", totals.schema)


def _count_dimension_values(trips: DataFrame) -> DataFrame:
    """Count occurrences of each value per ``dimension`` in one pass, with dates as epoch days."""
    member_exprs = [
        ("date", "unix_date(date(pickup_ts))"),
        ("zone", "pickup_location_id"),
        ("zone", "dropoff_location_id"),
        *_CODE_COLUMNS.items(),
    ]
    stack_args = ", ".join(
        f"'{dimension}', bigint({expr})" for dimension, expr in member_exprs
    )
    stacked = trips.selectExpr(
        f"stack({len(member_exprs)}, {stack_args}) AS (dimension, member)"
    )
    return stacked.groupBy("dimension", "member").count()


def _build_dimension_members(
    value_counts: DataFrame, zones: DataFrame, span: DateSpan
) -> dict[str, DataFrame]:
    """Return each dimension's members: observed values, null, and reference values even if unused."""
    spark = value_counts.sparkSession
    reference_members = {
        "date": [build_date_spine(spark, span).select(unix_date("pickup_date"))],
        "zone": [zones.select("location_id")],
        "vendor": [],
        "rate": [],
        "payment": [
            create_small_dataframe(spark, zip(PAYMENT_LABELS), "member bigint")
        ],
    }
    null_member = create_small_dataframe(spark, [(None,)], "member bigint")
    return {
        name: reduce(
            DataFrame.union,
            [
                null_member,
                value_counts.filter(col("dimension") == name).select("member"),
                *dfs,
            ],
        ).distinct()
        for name, dfs in reference_members.items()
    }


def _assign_zone_keys(zone_ids: DataFrame, previous_output: Folder) -> DataFrame:
    existing = create_small_dataframe(previous_output.spark, [], _ZONE_KEYS_SCHEMA)
    if previous_output.exists("zone_keys"):
        existing = read_parquet(
            previous_output.spark,
            f"{previous_output.path}/zone_keys",
            _ZONE_KEYS_SCHEMA,
        )
    max_key = existing.agg(F.max("member_key")).first()[0] or 0
    new_zones = join_null_safe(zone_ids, existing, ["member"], "anti").withColumn(
        "after", lit(max_key)
    )
    return existing.union(
        with_row_number(new_zones, ["after"], ["member"]).selectExpr(
            "member", "after + rank"
        )
    )


def _key(column: Column | str) -> Column:
    return coalesce(column, lit(NULL_KEY))


def _date_key(date_col: str) -> Column:
    return _key(year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col))


def _build_dimension_table(
    dimension: str, members: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build a dimension table from its members."""
    label = (
        payment_label("member") if dimension == "payment" else lit(None).cast("string")
    )
    if dimension == "zone":
        column_mapping = {"location_id": "member", "zone_name": "label"}
        return members.join(zones.withColumnsRenamed(column_mapping), "member", "left")
    if dimension == "date":
        return members.selectExpr(
            "date_from_unix_date(int(member)) AS member"
        ).withColumns(
            {
                "member_key": _date_key("member"),
                "label": label,
                "year": year("member"),
                "month": month("member"),
                "weekday": weekday("member") + 1,
            }
        )
    return members.withColumns({"member_key": _key("member"), "label": label})


def _build_fact_table(trips: DataFrame, zone_keys: DataFrame) -> DataFrame:
    for prefix in ("pickup", "dropoff"):
        zone_lookup = zone_keys.toDF(f"{prefix}_location_id", f"{prefix}_zone_key")
        trips = join_lookup(trips, zone_lookup, [f"{prefix}_location_id"])
    code_keys = {f"{role}_key": _key(column) for role, column in _CODE_COLUMNS.items()}
    keyed = trips.withColumns({"date_key": _date_key("pickup_ts"), **code_keys})
    return keyed.select(*(f"{role}_key" for role in DIMENSION_ROLES), *_MEASURES)


def _member_totals(tables: dict[str, DataFrame]) -> DataFrame:
    stack_args = ", ".join(f"'{role}', {role}_key" for role in DIMENSION_ROLES)
    fact_totals = (
        tables["fact_trips"]
        .selectExpr(
            "trip_distance",
            f"stack({len(DIMENSION_ROLES)}, {stack_args}) AS (role, member_key)",
        )
        .groupBy("role", "member_key")
        .agg(
            count("*").alias("trip_count"), F.sum("trip_distance").alias("distance_sum")
        )
    )
    members = (
        tables[f"dim_{name}"].selectExpr(
            f"'{role}' AS role", "string(member) AS member", "member_key", "label"
        )
        for role, name in DIMENSION_ROLES.items()
    )
    totals = reduce(DataFrame.union, members).join(
        fact_totals, ["role", "member_key"], "left"
    )
    measure_cols = ["trip_count", "distance_sum"]
    return totals.select("role", "member", "member_key", "label", *measure_cols).fillna(
        0, measure_cols
    )


def _check_referential_integrity(totals: DataFrame, expected_count: int | None) -> None:
    """Check that each role has unique keys and that its trip counts sum to ``expected_count``.

    With unique keys, the counts reconcile only if every fact row matched a dimension member.
    """
    is_unique = count("*") == count_distinct("member_key")
    is_complete = F.sum("trip_count") == (expected_count or 0)
    for role, is_valid in totals.groupBy("role").agg(is_unique & is_complete).collect():
        if not is_valid:
            raise RuntimeError(f"not every trip has exactly one {role} member")


def run_build_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips as a star schema and count trips per dimension member."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return build_trip_warehouse(trips, zones, new_work_folder(spark, "warehouse"))
