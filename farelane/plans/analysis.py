"""Analysis job: build the monthly reports and chart data from clean Parquet."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelane.estimates.bootstrap import passenger_bar_intervals
from farelane.reports import charts, monthly
from farelane.session import run_in_parallel
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips
from farelane.sources.exports import CONTENTS_TABLE, export_reports
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_clean_parquet, read_parquet, write_parquet
from farelane.sources.workspace import checkpoint, new_work_folder

CHARTS = (
    "payment_type",
    "tip_amount",
    "total_amount",
    "passenger_distribution",
    "trip_distance",
)
CHART_SCHEMA = (
    "chart string, series string, x string, value double, median_distance double"
)


def analyze_clean_trips(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = DEFAULT_PERIOD,
    file_format: str = "parquet",
    error_bars: bool = False,
) -> DataFrame:
    """Export four reports and five chart tables, and return a listing of the exported tables.

    Three aggregations run in parallel, each reading only the trip columns it needs. All nine
    tables are derived from those small results. ``error_bars`` adds a tenth table with 95%
    confidence intervals for the three bar charts.
    """
    Folder(spark, source).require_apart_from(target)
    trips = read_clean_parquet(spark, source)
    payments, passengers, distances = run_in_parallel(
        spark,
        lambda agg_func: checkpoint(agg_func(trips, period)),
        [monthly.payment_mix, monthly.passenger_months, monthly.distance_stats],
    )

    tables = {
        "reports/payment_mix": payments,
        "reports/tip_total_by_passengers": monthly.tip_total_by_passengers(passengers),
        "reports/trips_by_passengers": monthly.trips_by_passengers(passengers),
        "reports/distance_stats": distances,
    }
    for name, points in build_chart_tables(payments, passengers, distances).items():
        tables[f"charts/{name}"] = points.select(lit(name).alias("chart"), "*")
    if error_bars:
        tables["charts/error_bars"] = passenger_bar_intervals(passengers)
    return export_reports(tables, target, file_format)


def build_chart_tables(
    payments: DataFrame, passengers: DataFrame, distances: DataFrame
) -> dict[str, DataFrame]:
    """Build each chart's data points in a common schema that any plotting tool can use."""
    bar_cols = ("year", "passenger_count")
    points = (
        _select_chart_points(
            charts.payment_series(payments), "payment_label", "year_month", "trip_count"
        ),
        _select_chart_points(
            charts.yearly_tip_by_passengers(passengers), *bar_cols, "mean_monthly_tip"
        ),
        _select_chart_points(
            charts.yearly_total_by_passengers(passengers),
            *bar_cols,
            "mean_monthly_total",
        ),
        _select_chart_points(
            charts.yearly_trips_by_passengers(passengers),
            *bar_cols,
            "mean_monthly_trips",
        ),
        _select_chart_points(
            distances, "year", "month", "avg_distance", median="median_distance"
        ),
    )
    return dict(zip(CHARTS, points, strict=True))


def read_charts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the data points of all charts from a completed Parquet export."""
    Folder(spark, f"{export_dir}/{CONTENTS_TABLE}").require_finished()
    tables = (
        read_parquet(spark, f"{export_dir}/charts/{name}", CHART_SCHEMA)
        for name in CHARTS
    )
    return reduce(DataFrame.unionByName, tables)


def _select_chart_points(
    df: DataFrame, series: str, x: str, value: str, median: str = "NULL"
) -> DataFrame:
    return df.filter(f"{value} IS NOT NULL").selectExpr(
        f"string({series}) AS series",
        f"string({x}) AS x",
        f"double({value}) AS value",
        f"double({median}) AS median_distance",
    )


def run_analyze_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips, export the reports and charts, and read back the chart points."""
    work_dir = new_work_folder(spark, "analysis")
    write_parquet(read_trips(spark, data_dir), f"{work_dir}/clean")
    analyze_clean_trips(spark, f"{work_dir}/clean", f"{work_dir}/analysis")
    return read_charts(spark, f"{work_dir}/analysis")
