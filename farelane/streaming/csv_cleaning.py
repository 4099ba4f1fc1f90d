"""Clean monthly CSV files incrementally as they arrive, avoiding a full reload."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.cleaning import clean_trips
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.archive import restore_download_folder
from farelane.sources.csv_files import stream_trips_csv
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_clean_parquet
from farelane.sources.workspace import new_work_folder
from farelane.streaming.jobs import RunningJob, start_query, stream_writer

_WAVES = 3


def start_cleaning(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningJob:
    """Stream clean trips to a Parquet sink, whose metadata log commits each batch exactly once."""
    spark = raw.sparkSession
    table_path = f"{folder}/table"
    writer = (
        stream_writer(clean_trips(raw, rules))
        .format("parquet")
        .option("path", table_path)
    )
    query = start_query(writer, folder, every)
    return RunningJob(query, lambda: read_clean_parquet(spark, table_path))


def run_stream_clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move downloaded files to the stream's source folder in batches, cleaning each file once."""
    work_dir = new_work_folder(spark, "stream-cleaning")
    download_folder = Folder(spark, restore_download_folder(spark, data_dir, work_dir))
    source_folder = Folder(spark, f"{work_dir}/inbox")
    source_folder.create()
    files = download_folder.entries()
    for batch_index in range(_WAVES):
        for file in files[batch_index::_WAVES]:
            download_folder.move(file.name, f"{source_folder.path}/{file.name}")
        result_df = start_cleaning(
            stream_trips_csv(spark, source_folder.path), f"{work_dir}/job"
        ).wait()
    return result_df
