"""Detect distribution drift between source files.

A file can have a valid header but shifted columns, and reading by position can load tolls into the
tip column without failing any cleaning rule. Both problems show up in the value distributions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, sqrt, try_divide
from pyspark.sql.types import NumericType

from farelane.functions.times import parse_pickup
from farelane.schema import TRIP_SCHEMA
from farelane.sources.archive import restore_download_folder
from farelane.sources.csv_files import read_trips_csv
from farelane.sources.workspace import new_work_folder

_NUMERIC_FIELDS = [
    field.name for field in TRIP_SCHEMA if isinstance(field.dataType, NumericType)
]

# Log-scale bins, each about 1/8 wider than the last: every small code gets its own bin, and the
# full double range needs fewer than 12,000. Null, NaN and the infinities also get their own bins.
_BIN_EXPR = "signum(value) * rint(8 * log1p(abs(value)))"


def compute_file_drift(
    raw_df: DataFrame, file: str = "source_file", threshold: float = 0.3
) -> DataFrame:
    """Compute drift per file and numeric ``field`` against a baseline of all other files' trips.

    ``drift`` is the total variation distance: the fraction of the file's rows that would have to
    move to another bin for the two distributions to match. It is null if no other file has trips.
    ``noise`` estimates the sampling noise for a valid file of this size, and a field ``is_suspect``
    if its drift exceeds the noise by more than ``threshold``. Only rows with a parseable pickup
    time count towards the baseline, so a zone lookup file in the folder does not distort it.

    Trips are aggregated to bin counts as they are read, so the windows process only those counts.
    """
    double_cols = (col(name).cast("double") for name in _NUMERIC_FIELDS)
    numeric_df = raw_df.select(
        file, parse_pickup().isNotNull().alias("is_trip"), *double_cols
    )
    bin_counts = (
        numeric_df.unpivot([file, "is_trip"], _NUMERIC_FIELDS, "field", "value")
        .groupBy(file, "field", expr(_BIN_EXPR).alias("bin"))
        .agg(count("*").alias("n"), count_if("is_trip").alias("trips"))
    )

    def sum_over(value: Column | str, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("field", *keys))

    baseline_count = sum_over("trips") - sum_over("trips", file)
    baseline_share = try_divide(sum_over("trips", "bin") - col("trips"), baseline_count)
    pooled_share = try_divide(sum_over("trips", "bin"), sum_over("trips"))
    bin_stats = bin_counts.withColumns(
        {
            "excess": col("n") / sum_over("n", file) - baseline_share,
            # The bin's standard deviation, divided by the number of files that contain the bin.
            "deviation": sqrt(pooled_share * (1 - pooled_share))
            / sum_over(lit(1), "bin"),
            "scale": sqrt(1 / sum_over("n", file) + try_divide(lit(1), baseline_count)),
        }
    )
    return (
        bin_stats.withColumn("noise", sum_over("deviation") * col("scale") / 2)
        .groupBy(file, "field")
        .agg(
            F.sum("n").alias("row_count"),
            expr("sum(if(excess < 0, 0, excess))").alias("drift"),
            F.max("noise").alias("noise"),
        )
        .withColumn(
            "is_suspect", (col("drift") > threshold + col("noise")).eqNullSafe(True)
        )
    )


def run_csv_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV files whose distributions drift from the other files when read by position."""
    download_dir = restore_download_folder(
        spark, data_dir, new_work_folder(spark, "drift")
    )
    return compute_file_drift(read_trips_csv(spark, download_dir), file="file_name")
