"""Test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.catalog import with_common_ctes
from farelane.operators.cleaning import clean_trips
from farelane.schema import DELIVERY_SCHEMA, RAW_SCHEMA, TRIP_FIELDS
from farelane.sources.dataset import TABLE_SCHEMAS
from farelane.sources.small_tables import create_small_dataframe

HEADER = ",".join(TRIP_FIELDS)

_TEXT, _ID = pa.string(), pa.int64()
_ARROW_SCHEMAS = {
    "raw_trips": to_arrow_schema(RAW_SCHEMA),
    "redelivered_trips": to_arrow_schema(DELIVERY_SCHEMA),
    "city_zones": pa.schema(
        {
            "location_id": _ID,
            "borough": _TEXT,
            "zone_name": _TEXT,
            "service_zone": _TEXT,
        }
    ),
    "source_files": pa.schema({"file_name": _TEXT, "header_line": _TEXT}),
    "source_lines": pa.schema({"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}),
    "load_manifest": pa.schema({"file_name": _TEXT}),
}


class Dataset:
    """A dataset directory with its tables loaded into DuckDB."""

    def __init__(self, path: str | Path):
        self.path = str(path)
        self.db = duckdb.connect()
        for table in TABLE_SCHEMAS:
            self.db.execute(
                f"CREATE TABLE {table} AS FROM '{self.path}/{table}.parquet'"
            )

    def sql(self, query: str) -> list[tuple]:
        """Run a query that may reference the library's shared CTEs and return its rows."""
        return self.db.sql(with_common_ctes(query)).fetchall()


def write_dataset(output_dir: Path, **tables: list[dict]) -> Dataset:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in _ARROW_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return Dataset(output_dir)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, _ARROW_SCHEMAS[table_name]), path, row_group_size=500
    )


def trip(
    start: str = "2019-03-01 08:00:00",
    seconds: int = 900,
    route: tuple = (10, 20),
    **fields,
) -> dict:
    """Build a valid raw trip in its pickup month's source file, with optional field overrides."""
    return {
        "vendor_id": 1,
        "pickup_text": start,
        "dropoff_text": str(datetime.fromisoformat(start) + timedelta(seconds=seconds)),
        "passenger_count": 2,
        "trip_distance": 3.5,
        "pickup_location_id": route[0],
        "dropoff_location_id": route[1],
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "improvement_surcharge": 0.3,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 15.3,
        "source_file": f"trips_{start[:7]}.csv",
        **fields,
    }


def to_csv_line(record: dict, fields: Sequence[str] = TRIP_FIELDS) -> str:
    values = ("" if record[field] is None else str(record[field]) for field in fields)
    return ",".join("NaN" if value == "nan" else value for value in values)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_output_files(output_dir: Path) -> dict[str, bytes]:
    """Return output contents by file name, skipping checksum files and the _SUCCESS marker."""
    files = {}
    for path in output_dir.iterdir():
        if path.is_dir():
            parts = sorted(part for part in path.iterdir() if part.suffix != ".crc")
            files[unquote(path.name.removeprefix("file="))] = b"".join(
                map(Path.read_bytes, parts)
            )
        elif path.suffix != ".crc" and path.name != "_SUCCESS":
            files[path.name] = path.read_bytes()
    return files


def make_raw_trips_df(
    spark: SparkSession, records: Iterable[dict], schema=RAW_SCHEMA
) -> DataFrame:
    rows = ([record[name] for name in schema.names] for record in records)
    return create_small_dataframe(spark, rows, schema)


def make_clean_trips_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean_trips(make_raw_trips_df(spark, records))


def make_zones_df(spark: SparkSession, boroughs: dict[int, str | None]) -> DataFrame:
    rows = [
        (zone_id, borough, f"Zone {zone_id}", "Outer")
        for zone_id, borough in boroughs.items()
    ]
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["city_zones"])


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_column(df: DataFrame, column_name: str) -> list:
    return [row[0] for row in collect_rows(df.select(column_name))]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. NaNs compare equal; floats match within tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(actual: pa.Table, dataset: Dataset, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = pa.table(dataset.db.sql(query))
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns {actual.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    # Remove exact matches first so that few rows need the slow approximate comparison.
    assert_same_rows(_surplus(actual, expected), _surplus(expected, actual))


def _surplus(left: pa.Table, right: pa.Table) -> pa.Table:
    db = duckdb.connect().register("mine", left).register("theirs", right)
    return pa.table(db.sql("FROM mine EXCEPT ALL FROM theirs"))


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list[str]:
    def format_value(value) -> str:
        should_round = type(value) is float or (
            type(value) is int and abs(value) < 10**8
        )
        return f"{value + 0.0:.8g}" if should_round else repr(value)

    return list(map(format_value, row))
