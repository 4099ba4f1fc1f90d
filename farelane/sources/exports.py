"""Export report tables to a folder, along with a manifest."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelane.session import run_in_parallel
from farelane.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder
from farelane.sources.parquet import read_parquet, store
from farelane.sources.publishing import retire_folder
from farelane.sources.small_tables import create_small_dataframe

log = logging.getLogger(__name__)

CONTENTS_TABLE = "contents"
_CONTENTS_SCHEMA = "table_name string, path string"


def export_reports(
    reports: Mapping[str, DataFrame], output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite each report's table and return a manifest of ``table_name`` and ``path``.

    Any previous manifest is truncated first, and the new one is written last as the ``contents``
    table, so it is complete only once all reports are written. Tables in the previous manifest
    that are missing from the new one are retired.
    """
    if not reports or CONTENTS_TABLE in reports:
        raise ValueError(
            f"give one or more reports, none of them named {CONTENTS_TABLE!r}"
        )
    spark = next(iter(reports.values())).sparkSession
    manifest_rows = [(name, f"{output_dir}/{name}") for name in reports]
    manifest = create_small_dataframe(spark, manifest_rows, _CONTENTS_SCHEMA)
    if Folder(spark, output_dir).exists(CONTENTS_TABLE):
        # Safe to collect: one row per exported table.
        for name, _ in read_parquet(
            spark, f"{output_dir}/{CONTENTS_TABLE}", _CONTENTS_SCHEMA
        ).collect():
            if name not in reports:
                retire_folder(Folder(spark, f"{output_dir}/{name}"))
        manifest.limit(0).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{output_dir}/{CONTENTS_TABLE}", "overwrite"
        )

    def write_report(name: str) -> None:
        writer = reports[name].write.option("header", True)
        writer.save(f"{output_dir}/{name}", format=file_format, mode="overwrite")
        log.info("wrote %s/%s", output_dir, name)

    run_in_parallel(spark, write_report, reports)
    return store(manifest.hint("rebalance"), f"{output_dir}/{CONTENTS_TABLE}")
