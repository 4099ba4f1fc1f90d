"""Helpers for comparing two years.

Reports use columns suffixed with ``_before`` and ``_after``, and replace the suffixes with the
actual years, such as ``trips_2019``, as their last step.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from farelane.settings import Period


def comparison_years(period: Period) -> dict[str, int]:
    """Map ``before`` and ``after`` to the period's two years."""
    if len(period.years) != 2:
        raise ValueError(f"this report compares exactly two years, got {period.years}")
    return {"before": period.years[0], "after": period.years[1]}


def agg_per_year(
    period: Period,
    prefix: str,
    agg_func: Callable[[Column], Column],
    value: Column | str,
) -> list[Column]:
    """Return ``<prefix>_before`` and ``<prefix>_after``, each aggregating one year's values."""
    value = col(value) if isinstance(value, str) else value
    return [
        agg_func(when(col("year") == year, value)).alias(f"{prefix}_{suffix}")
        for suffix, year in comparison_years(period).items()
    ]


def trips_per_year(period: Period) -> list[Column]:
    """Return the row count aggregates ``trips_before`` and ``trips_after``."""
    return agg_per_year(period, "trips", count, lit(1))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def rename_year_columns(report: DataFrame, period: Period) -> DataFrame:
    """Replace the ``_before`` and ``_after`` column suffixes with the corresponding years."""
    return report.withColumnsRenamed(
        {
            name: f"{name.removesuffix(suffix)}{year}"
            for suffix, year in comparison_years(period).items()
            for name in report.columns
            if name.endswith(f"_{suffix}")
        }
    )
