"""Release job: generalize trip times and locations to k-anonymity for external use.

Passenger count, distance and total are released unmasked. Anyone who already knows those values
for a trip can still re-identify it and learn its generalized time and location.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from farelane.functions.times import hour_start
from farelane.operators.joins import join_lookup
from farelane.schema import ROUTE_KEYS
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.parquet import read_parquet, store, write_parquet
from farelane.sources.publishing import replacing
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import Materializer, new_work_folder, scratch_tables

log = logging.getLogger(__name__)

_DAY = "to_timestamp_ntz(date(hour))"
_MONTH = "to_timestamp_ntz(trunc(date(hour), 'month'))"

# Ordered from finest to coarsest: (time truncation expression, whether zone IDs are included).
MASKING_LEVELS = {
    "zone_hour": ("hour", True),
    "zone_day": (_DAY, True),
    "borough_day": (_DAY, False),
    "borough_month": (_MONTH, False),
}

_CELL_KEYS = ("hour", "from_zone", "to_zone")
_QUASI_IDENTIFIERS = (
    "level",
    "period_start",
    *ROUTE_KEYS,
    "pickup_borough",
    "dropoff_borough",
)
_MEASURES = ("passenger_count", "trip_distance", "total_amount")


def release_masked_trips(
    trips: DataFrame, zones: DataFrame, output_dir: str, min_group: int = 5
) -> DataFrame:
    """Overwrite the ``trips`` and ``report`` tables in ``output_dir`` and return the stored trips.

    Each trip is released at the finest level where at least ``min_group`` trips share its
    quasi-identifiers, excluding trips released at a finer level. Otherwise it is suppressed. The
    report counts released and suppressed trips. Nothing is published unless every stored group has
    the minimum size and the released and suppressed counts reconcile with the input.
    """
    spark = trips.sparkSession
    keyed = trips.select(hour_start("pickup_ts"), *ROUTE_KEYS, *_MEASURES).toDF(
        *_CELL_KEYS, *_MEASURES
    )
    with replacing(spark, output_dir) as staging, scratch_tables(spark) as materialize:
        cells = keyed.groupBy(*_CELL_KEYS).agg(count("*").alias("trips"))
        for zone_col, borough_col in (
            ("from_zone", "pickup_borough"),
            ("to_zone", "dropoff_borough"),
        ):
            boroughs = zones.select("location_id", "borough").toDF(
                zone_col, borough_col
            )
            cells = join_lookup(cells, boroughs, [zone_col])
        cells = materialize(cells)
        masks, suppressed = _choose_masks(cells, min_group, materialize)

        masked = join_lookup(keyed, materialize(masks), _CELL_KEYS, "inner").select(
            *_QUASI_IDENTIFIERS, *_MEASURES
        )
        # Shuffle and sort: in input order, adjacent rows would leak the masked hour.
        shuffled = masked.hint("rebalance", *masked.columns).sortWithinPartitions(
            *masked.columns
        )
        released = store(shuffled, f"{staging.path}/trips")
        report = _validate_group_sizes(released, min_group) | {
            "withheld": _total(suppressed)
        }
        if sum(report.values()) != _total(cells):
            raise RuntimeError(f"{report} does not add up to all trips")
        log.info("trips by level: %s", report)
        report_df = create_small_dataframe(
            spark, report.items(), "level string, trip_count bigint"
        )
        write_parquet(report_df, f"{staging.path}/report")
    return read_parquet(spark, f"{output_dir}/trips", released.schema)


def _choose_masks(
    cells: DataFrame, min_group: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the generalized quasi-identifiers of each released cell, and the suppressed cells.

    A cell is an (hour, route) group. All its trips are masked identically, so the levels are
    evaluated on per-cell counts and the trips themselves are joined only once.
    """
    masks = []
    for level, (period_expr, include_zones) in MASKING_LEVELS.items():
        masked_cols = {"level": lit(level), "period_start": expr(period_expr)}
        for name, zone_col in zip(ROUTE_KEYS, _CELL_KEYS[1:], strict=True):
            masked_cols[name] = when(lit(include_zones), col(zone_col))
        cells = cells.withColumns(masked_cols)
        group_sizes = cells.groupBy(*_QUASI_IDENTIFIERS).agg(
            F.sum("trips").alias("group_size")
        )
        eligible_groups = materialize(
            group_sizes.filter(col("group_size") >= min_group)
        )
        cells = materialize(join_lookup(cells, eligible_groups, _QUASI_IDENTIFIERS))
        masks.append(
            cells.filter("group_size IS NOT NULL").select(
                *_CELL_KEYS, *_QUASI_IDENTIFIERS
            )
        )
        cells = cells.filter("group_size IS NULL").drop("group_size")
    return reduce(DataFrame.union, masks), cells


def _validate_group_sizes(released: DataFrame, min_group: int) -> dict[str, int]:
    counts = dict.fromkeys(MASKING_LEVELS, 0)
    by_level = released.groupBy(*_QUASI_IDENTIFIERS).count().groupBy("level")
    for level, trip_count, min_size in by_level.agg(
        F.sum("count"), F.min("count")
    ).collect():
        if min_size < min_group:
            raise RuntimeError(
                f"a group at the level {level} has only {min_size} trips"
            )
        counts[level] = trip_count
    return counts


def _total(cells: DataFrame) -> int:
    return cells.agg(F.sum("trips")).first()[0] or 0


def run_release_masked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release trips with time and location generalized into groups of at least five."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return release_masked_trips(trips, zones, new_work_folder(spark, "release"))
