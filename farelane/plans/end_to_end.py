"""End-to-end load, cleaning and analysis pipeline. Stages share only their output folders."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.analysis import analyze_clean_trips
from farelane.plans.csv_cleaning import clean_csv_to_parquet
from farelane.plans.landing import build_ingest_report, ingest_files
from farelane.settings import DEFAULT_RULES, DEFAULT_PERIOD, CleaningRules, Period
from farelane.sources.archive import read_manifest, restore_download_folder
from farelane.sources.exports import CONTENTS_TABLE
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet, write_parquet
from farelane.sources.stored_files import list_files
from farelane.sources.workspace import new_work_folder

log = logging.getLogger(__name__)

_PAYMENT_MIX_SCHEMA = (
    "year int, month int, payment_type int, payment_label string, trip_count bigint"
)


class _Stage(NamedTuple):
    """A pipeline stage: its output path, inputs other than the upstream stage, and writer."""

    output: str
    inputs: object
    write: Callable[[], object]


def load_clean_analyze(
    spark: SparkSession,
    source: str,
    manifest: Sequence[str],
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    period: Period = DEFAULT_PERIOD,
    resume: bool = False,
    **cleaning_options,
) -> DataFrame:
    """Write ``raw``, ``load_report``, ``clean`` and ``analysis`` under ``target``.

    Returns the exported monthly payment mix. With ``resume``, an interrupted run restarts at the
    first stage whose output is incomplete or was built from different inputs or settings.
    Additional options, such as ``bind``, are passed to :func:`clean_csv_to_parquet`.
    """
    raw_dir, report_dir, clean_dir, analysis_dir = (
        f"{target}/{name}" for name in ("raw", "load_report", "clean", "analysis")
    )
    source_files = list_files(Folder(spark, source))
    stages = [
        _Stage(
            raw_dir,
            {name: source_files.get(name) for name in sorted(manifest)},
            lambda: ingest_files(spark, source, manifest, raw_dir),
        ),
        _Stage(
            report_dir,
            None,
            lambda: write_parquet(
                build_ingest_report(spark, source, manifest, raw_dir), report_dir
            ),
        ),
        _Stage(
            clean_dir,
            (rules, sorted(cleaning_options.items())),
            lambda: clean_csv_to_parquet(
                spark, raw_dir, clean_dir, rules, **cleaning_options
            ),
        ),
        _Stage(
            f"{analysis_dir}/{CONTENTS_TABLE}",
            period,
            lambda: analyze_clean_trips(spark, clean_dir, analysis_dir, period),
        ),
    ]
    upstream_state = None
    for stage in stages:
        output = Folder(spark, stage.output)
        # Overwriting a folder deletes its fingerprint marker, so a marker always matches the data.
        marker = f"_made-from-{hashlib.sha256(repr((upstream_state, stage.inputs)).encode()).hexdigest()}"
        if not (resume and output.finished_at() and output.exists(marker)):
            log.info("writing %s", output.path)
            stage.write()
            output.touch(marker)
        upstream_state = marker, output.finished_at()
    return read_parquet(
        spark, f"{analysis_dir}/reports/payment_mix", _PAYMENT_MIX_SCHEMA
    )


def run_load_clean_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the download folder and return the payment mix."""
    work_dir = new_work_folder(spark, "end-to-end")
    download_dir = restore_download_folder(spark, data_dir, work_dir)
    return load_clean_analyze(
        spark, download_dir, read_manifest(spark, data_dir), work_dir
    )
