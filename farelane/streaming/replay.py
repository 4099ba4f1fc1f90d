"""Backfill a streaming job by replaying historical data in order of source file month."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod

from farelane.functions.times import file_month
from farelane.schema import RAW_SCHEMA, TRIP_FIELDS
from farelane.sources.folders import FILE_STREAM_OPTIONS, Folder
from farelane.sources.parquet import partitioned_writer
from farelane.streaming.jobs import RunningJob

# Cap the file size, since a batch of a few huge files would limit parallelism.
_ROWS_PER_FILE = 500_000


def stream_raw_trips(spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
    """Stream raw trips from Parquet files as they arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(
        **FILE_STREAM_OPTIONS, **options
    )
    return reader.parquet(source_dir)


def replay(
    raw: DataFrame,
    start_job: Callable[[DataFrame, str], RunningJob],
    work_dir: str,
    columns: Sequence[str] = TRIP_FIELDS,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a table through a streaming job in batches and return the job's final output.

    The job stops after each batch and resumes from its checkpoint, as in scheduled runs. Only
    ``columns`` are copied to its source folder, so list every column it reads; the rest are null.
    """
    spark = raw.sparkSession
    source_dir = f"{work_dir}/inbox"
    for _ in deliver_in_batches(
        raw.select(*columns, "source_file"),
        f"{work_dir}/waves",
        source_dir,
        num_batches,
    ):
        result_df = start_job(
            stream_raw_trips(spark, source_dir), f"{work_dir}/job"
        ).wait()
    return result_df


def deliver_in_batches(
    raw: DataFrame, staging_dir: str, source_dir: str, num_batches: int
) -> Iterator[int]:
    """Move rows to ``source_dir`` in batches of consecutive file months, yielding after each."""
    if num_batches < 1:
        raise ValueError(f"waves must be at least 1, got {num_batches}")
    month = file_month()
    min_month, max_month = (
        raw.select("source_file").distinct().agg(F.min(month), F.max(month)).first()
    )
    batch_col = pmod(F.hash("source_file"), lit(num_batches))
    if min_month is not None:
        batch_col = coalesce(
            floor((month - min_month) * num_batches / (max_month - min_month + 1)),
            batch_col,
        )
    writer = partitioned_writer(raw.withColumn("wave", batch_col), ["wave"])
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(staging_dir)

    staging = Folder(raw.sparkSession, staging_dir)
    Folder(raw.sparkSession, source_dir).create()
    for batch_index in range(num_batches):
        if staging.exists(f"wave={batch_index}"):
            staging.move(f"wave={batch_index}", f"{source_dir}/wave-{batch_index}")
        yield batch_index
