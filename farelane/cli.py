"""Command-line interface. Each command runs one job and shows or writes the resulting DataFrame."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelane import catalog
from farelane.models.dispatch import forecast_day
from farelane.plans.analysis import analyze_clean_trips
from farelane.plans.csv_cleaning import clean_csv_to_parquet
from farelane.plans.end_to_end import load_clean_analyze
from farelane.plans.history import RecordHistory
from farelane.plans.landing import land_compressed_files, land_raw_files
from farelane.plans.redelivery import open_clean_table
from farelane.plans.release import release_masked_trips
from farelane.plans.settlement import publish_settled_trips
from farelane.plans.storage import compact_trip_files
from farelane.plans.warehouse import build_trip_warehouse
from farelane.quality.csv_audit import audit_csv_folder
from farelane.quality.drift import compute_file_drift
from farelane.reports.monthly import query_trips
from farelane.schema import (
    DELIVERY_SCHEMA,
    PUBLIC_HEADER_NAMES,
    RAW_SCHEMA,
    ZONE_SCHEMA,
)
from farelane.session import build_session
from farelane.settings import (
    DEFAULT_RULES,
    LOADED_SPAN,
    DEFAULT_PERIOD,
    CleaningRules,
    DateSpan,
    Period,
)
from farelane.sources.csv_files import (
    ALL_CSV_EXTENSIONS,
    read_trips_csv,
    read_zones_csv,
    stream_trips_csv,
)
from farelane.sources.folders import IncompleteFolderError
from farelane.sources.parquet import read_clean_parquet, read_parquet, write_parquet
from farelane.streaming.alerts import start_demand_drop_alerts
from farelane.streaming.csv_cleaning import start_cleaning
from farelane.streaming.repeats import start_deduplication, start_reversal_ledger
from farelane.streaming.spells import start_busy_spells
from farelane.streaming.summaries import (
    start_hourly_zone_pickups,
    start_monthly_summary,
)

Command = Callable[[SparkSession, Namespace], DataFrame]

STREAMS = {
    "clean": start_cleaning,
    "monthly-summary": start_monthly_summary,
    "hourly-pickups": start_hourly_zone_pickups,
    "dedupe": start_deduplication,
    "reversals": start_reversal_ledger,
    "busy-spells": start_busy_spells,
    "alerts": start_demand_drop_alerts,
}

_CLEANING_THRESHOLDS = (
    "distance_above",
    "max_distance",
    "min_passengers",
    "max_passengers",
    "min_total",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog.queries().items()):
            print(
                f"{name:30}{'*' if name in catalog.reports() else ' '} {query.__doc__}"
            )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(f"farelane {args.command}"), args)
    except (FileNotFoundError, IncompleteFolderError) as error:
        raise SystemExit(f"farelane {args.command}: {error}") from error
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate the headers and row structure of the CSV files in a directory"""
    return audit_csv_folder(
        spark, args.source, PUBLIC_HEADER_NAMES, ALL_CSV_EXTENSIONS
    ).orderBy("file_name")


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """rank each CSV file's columns by drift from the other files in the directory"""
    raw_df = read_trips_csv(
        spark, args.source, args.bind, PUBLIC_HEADER_NAMES, ALL_CSV_EXTENSIONS
    )
    return compute_file_drift(raw_df, "file_name").orderBy("drift", ascending=False)


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """overwrite the raw zone with the downloaded files listed in the manifest"""
    land_files = land_compressed_files if args.checksums else land_raw_files
    return land_files(spark, args.source, _read_manifest(spark, args), args.target)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """clean a directory of CSV files and write the result as Parquet"""
    return clean_csv_to_parquet(
        spark,
        args.source,
        args.target,
        _build_cleaning_rules(args),
        **_build_cleaning_options(args),
    )


def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """export reports and chart tables from a clean Parquet dataset"""
    return analyze_clean_trips(
        spark,
        args.source,
        args.target,
        _build_period(args),
        args.format,
        args.error_bars,
    )


def _all(spark: SparkSession, args: Namespace) -> DataFrame:
    """land, clean and analyze, in that order"""
    manifest = _read_manifest(spark, args)
    rules = _build_cleaning_rules(args)
    period = _build_period(args)
    return load_clean_analyze(
        spark,
        args.source,
        manifest,
        args.target,
        rules,
        period,
        args.resume,
        **_build_cleaning_options(args),
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """compact a Parquet dataset's small files into fewer, larger files"""
    return compact_trip_files(spark, args.source, args.target, args.workers)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge redelivered files into a clean table partitioned by source file"""
    table = open_clean_table(spark, args.target, _build_cleaning_rules(args))
    if args.first_load:
        table.load(read_parquet(spark, args.first_load, RAW_SCHEMA))
    table.merge(read_parquet(spark, args.source, DELIVERY_SCHEMA))
    return table.read()


def _settle(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish the raw trips that remain after redeliveries, deduplication, refunds and cleaning"""
    raw_df = read_parquet(spark, args.source, RAW_SCHEMA)
    deliveries_df = read_parquet(spark, args.deliveries, DELIVERY_SCHEMA)
    return publish_settled_trips(
        raw_df, deliveries_df, args.target, _build_cleaning_rules(args)
    )


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """apply redelivered files to the record history table"""
    history = RecordHistory(spark, args.target)
    if args.first_load:
        history.load(read_parquet(spark, args.first_load, RAW_SCHEMA))
    history.apply(read_parquet(spark, args.source, DELIVERY_SCHEMA))
    return history.raw_trips_as_of(args.as_of) if args.as_of else history.read()


def _warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """build fact and dimension tables from a clean Parquet dataset"""
    trips = read_clean_parquet(spark, args.source)
    return build_trip_warehouse(
        trips, _read_zones(spark, args), args.target, DateSpan(*args.span)
    )


def _release(spark: SparkSession, args: Namespace) -> DataFrame:
    """export a clean Parquet dataset with time and location generalized for k-anonymity"""
    trips = read_clean_parquet(spark, args.source)
    return release_masked_trips(
        trips, _read_zones(spark, args), args.target, args.min_group
    )


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """forecast a day's pickups per zone and hour from the trips in a clean Parquet dataset"""
    trips = read_clean_parquet(spark, args.source)
    return forecast_day(trips, _read_zones(spark, args), args.day, args.since)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally update a table from the CSV files that arrive in a directory"""
    start_stream = STREAMS[args.job]
    read_options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    stream_df = stream_trips_csv(spark, args.source, ALL_CSV_EXTENSIONS, **read_options)
    raw_df = stream_df.withColumnRenamed("file_name", "source_file")
    return start_stream(
        raw_df, args.target, args.every, **_build_kwargs(start_stream, spark, args)
    ).wait()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a report (marked with * in the "list" output) on a clean Parquet dataset"""
    report = catalog.reports()[args.name]
    return report(
        read_clean_parquet(spark, args.source), **_build_kwargs(report, spark, args)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a SQL statement against the "trips" view of a clean Parquet dataset"""
    trips = read_clean_parquet(spark, args.source)
    return query_trips(trips, args.statement, period=_build_period(args))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a built-in query on a dataset directory"""
    return catalog.queries()[args.name](spark, args.source)


def _build_kwargs(
    function: Callable, spark: SparkSession, args: Namespace
) -> dict[str, object]:
    """Build keyword arguments from the CLI options, limited to those ``function`` accepts."""
    factories = {
        "zones": lambda: _read_zones(spark, args),
        "rules": lambda: _build_cleaning_rules(args),
        "period": lambda: _build_period(args),
        "span": lambda: DateSpan(*args.span),
    }
    parameters = inspect.signature(function).parameters
    return {
        name: factory() for name, factory in factories.items() if name in parameters
    }


def _read_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.zones:
        raise SystemExit(f"farelane {args.command}: this job needs --zones")
    if args.zones.endswith(".csv"):
        return read_zones_csv(spark, args.zones)
    return read_parquet(spark, args.zones, ZONE_SCHEMA)


def _read_manifest(spark: SparkSession, args: Namespace) -> list[str]:
    return [
        line.value
        for line in spark.read.text(args.manifest).collect()
        if line.value.strip()
    ]


def _build_cleaning_options(args: Namespace) -> dict[str, object]:
    layout = {"workers": args.workers, "by_month": args.by_month}
    return {
        "bind": args.bind,
        "aliases": PUBLIC_HEADER_NAMES,
        "endings": ALL_CSV_EXTENSIONS,
        **layout,
    }


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(
        **{threshold: getattr(args, threshold) for threshold in _CLEANING_THRESHOLDS}
    )


def _build_period(args: Namespace) -> Period:
    return Period(tuple(args.years), tuple(args.months))


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Build parent parsers for the options shared by several commands."""
    parent_parsers = {}

    def add_option(group: str, flag: str, description: str, **kwargs) -> None:
        parser = parent_parsers.setdefault(group, ArgumentParser(add_help=False))
        parser.add_argument(flag, help=description, **kwargs)

    add_option("source", "--source", "the folder to read", required=True)
    add_option(
        "source", "--output", "store the returned table here rather than show it"
    )
    add_option("source", "--show", "how many of its rows to show", type=int, default=20)
    add_option("target", "--target", "the folder to write", required=True)
    add_option(
        "manifest", "--manifest", "a text file with a file name per line", required=True
    )
    add_option(
        "first load",
        "--first-load",
        "raw trips from which to build the table anew first",
    )
    add_option("zones", "--zones", "the zone lookup, as a .csv file or as Parquet")
    add_option(
        "bind",
        "--bind",
        "how columns are found",
        choices=["position", "name"],
        default="position",
    )
    add_option(
        "layout", "--workers", "plan a multiple of this many clean files", type=int
    )
    add_option(
        "layout",
        "--by-month",
        "partition the clean table by month instead",
        action="store_true",
    )
    add_option(
        "period",
        "--years",
        "the years to compare",
        type=int,
        nargs="+",
        default=DEFAULT_PERIOD.years,
    )
    add_option(
        "period",
        "--months",
        "first and last month",
        type=int,
        nargs=2,
        default=DEFAULT_PERIOD.months,
    )
    default_span = (LOADED_SPAN.first, LOADED_SPAN.last)
    add_option(
        "span",
        "--span",
        "first and last date",
        type=date.fromisoformat,
        nargs=2,
        default=default_span,
    )
    for threshold in _CLEANING_THRESHOLDS:
        flag, default = f"--{threshold.replace('_', '-')}", getattr(
            DEFAULT_RULES, threshold
        )
        add_option(
            "rules", flag, f"default {default}", type=type(default), default=default
        )
    return parent_parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="farelane", description="Load, clean and analyse cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, handler: Command, *option_groups: str) -> ArgumentParser:
        parents = [parent_parsers[group] for group in ("source", *option_groups)]
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("audit", _audit)
    add_command("drift", _drift, "bind")
    add_command("clean", _clean, "target", "rules", "bind", "layout")

    land_parser = add_command("land", _land, "target", "manifest")
    land_parser.add_argument(
        "--checksums", action="store_true", help="report unpacked sizes and CRC-32"
    )

    analyze_parser = add_command("analyze", _analyze, "target", "period")
    analyze_parser.add_argument(
        "--format", choices=["parquet", "csv", "json", "orc"], default="parquet"
    )
    analyze_parser.add_argument(
        "--error-bars", action="store_true", help="add the bar charts' intervals"
    )

    all_parser = add_command(
        "all", _all, "target", "manifest", "rules", "bind", "layout", "period"
    )
    all_parser.add_argument(
        "--resume", action="store_true", help="skip the finished stages"
    )

    compact_parser = add_command("compact", _compact, "target")
    compact_parser.add_argument(
        "--workers", type=int, default=3, help="plan a multiple of so many files"
    )

    add_command("merge", _merge, "target", "rules", "first load")
    add_command("warehouse", _warehouse, "target", "zones", "span")

    settle_parser = add_command("settle", _settle, "target", "rules")
    settle_parser.add_argument(
        "--deliveries", required=True, help="the rows of the resent files"
    )

    history_parser = add_command("history", _history, "target", "first load")
    history_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="give the trips of that time"
    )

    release_parser = add_command("release", _release, "target", "zones")
    release_parser.add_argument(
        "--min-group", type=int, default=5, help="trips that must look the same"
    )

    forecast_parser = add_command("forecast", _forecast, "zones")
    forecast_parser.add_argument("--day", type=date.fromisoformat, required=True)
    forecast_parser.add_argument(
        "--since", type=date.fromisoformat, default=LOADED_SPAN.first
    )

    stream_parser = add_command("stream", _stream, "target", "rules", "zones", "span")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )

    report_parser = add_command("report", _report, "zones", "period", "span")
    report_parser.add_argument(
        "name", choices=sorted(catalog.reports()), metavar="name"
    )

    add_command("sql", _sql, "period").add_argument("statement")
    add_command("query", _query).add_argument(
        "name", choices=sorted(catalog.queries()), metavar="name"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
