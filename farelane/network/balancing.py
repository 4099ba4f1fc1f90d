"""Route matrix balancing: a year's expected route counts if only the zone totals had changed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from farelane.operators.trips import filter_period, filter_has_route
from farelane.operators.years import rename_year_columns, trips_per_year
from farelane.schema import ROUTE_KEYS
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import checkpoint

_PASSES_PER_CHECKPOINT = 5


def balance_route_matrix(
    trips: DataFrame, period: Period = DEFAULT_PERIOD, passes: int = 20
) -> DataFrame:
    """Scale the first year's route counts to the second year's zone totals.

    Uses iterative proportional fitting: each pass rescales by pickup zone and then by dropoff zone.
    A large deviation from the expected count indicates a route-specific change. Each window
    partition holds one row per route of a zone, so its size is independent of trip volume.
    """
    by_route = filter_has_route(filter_period(trips, period)).groupBy(*ROUTE_KEYS)
    counts = checkpoint(by_route.agg(*trips_per_year(period)))
    matrix = counts.withColumn("expected_after", col("trips_before").cast("double"))

    scaling_exprs = []
    for zone_key in ROUTE_KEYS:
        window = Window.partitionBy(zone_key)
        factor = try_divide(
            F.sum("trips_after").over(window), F.sum("expected_after").over(window)
        )
        scaling_exprs.append(col("expected_after") * coalesce(factor, lit(0.0)))

    for pass_index in range(passes):
        if pass_index and pass_index % _PASSES_PER_CHECKPOINT == 0:
            matrix = checkpoint(matrix)
        for scaling_expr in scaling_exprs:
            matrix = matrix.withColumn("expected_after", scaling_expr)
    return rename_year_columns(matrix, period)


def run_balance_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale one year's route matrix to the next year's zone totals."""
    return balance_route_matrix(read_trips(spark, data_dir))
