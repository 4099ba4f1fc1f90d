"""Tests for restoring, landing and reading CSV files. All corrupted content is synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.catalog import duckdb_sql, queries
from farelane.plans import landing
from farelane.plans.landing import land_compressed_files, ingest_files, land_raw_files
from farelane.quality.csv_audit import audit_csv_folder, run_csv_file_audit
from farelane.schema import PUBLIC_HEADER_NAMES, TRIP_FIELDS
from farelane.sources.archive import (
    LINES_PER_PART,
    restore_download_folder,
    restore_files,
)
from farelane.sources.byte_files import combine_crc32, copy_files
from farelane.sources.csv_files import (
    ALL_CSV_EXTENSIONS,
    read_trips_csv,
    read_zones_csv,
    stream_trips_csv,
)
from farelane.sources.dataset import read_table
from farelane.sources.folders import Folder
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_column,
    to_csv_line,
    collect_rows,
    trip,
    read_output_files,
    write_dataset,
    write_lines,
)

# File names that Spark would skip or fail to read, and first lines that are not valid headers.
EDGE_CASE_FILES = {
    "_a.csv": HEADER,
    ".b.csv": HEADER,
    "c 10:30.csv": HEADER,
    "file=d%41.csv": HEADER,
    "empty header.csv": "",
    "trip as header.csv": to_csv_line(trip()),
}
EDGE_CASE_LINES = [to_csv_line(trip()), "\t\t", "  ", to_csv_line(trip(vendor_id=2))]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    lines = [(name, text) for name in EDGE_CASE_FILES for text in EDGE_CASE_LINES]
    return write_dataset(
        tmp_path_factory.mktemp("awkward"),
        source_files=[
            {"file_name": n, "header_line": h} for n, h in EDGE_CASE_FILES.items()
        ],
        source_lines=[
            {"line_id": line_id, "file_name": name, "line_text": text}
            for line_id, (name, text) in enumerate(lines)
        ],
        load_manifest=[{"file_name": name} for name in EDGE_CASE_FILES],
    )


def test_edge_case_files_are_read_in_batch_but_rejected_in_streaming(spark, tmp_path):
    for name, header in EDGE_CASE_FILES.items():
        write_lines(tmp_path / name, header, *EDGE_CASE_LINES)
    file_names = collect_column(read_trips_csv(spark, str(tmp_path)), "file_name")
    assert sorted(file_names) == sorted([*EDGE_CASE_FILES] * 3)
    with pytest.raises(ValueError, match="_a.csv"):
        stream_trips_csv(spark, str(tmp_path))


def test_only_first_line_of_split_file_is_dropped(spark, tmp_path, many_tasks):
    for name, line_count in (("a.csv", 3_000), ("b.csv", 10)):
        write_lines(tmp_path / name, *["7,x"] * line_count)
    counts_df = (
        read_trips_csv(spark, str(tmp_path)).coalesce(1).groupBy("file_name").count()
    )
    assert_same_rows(counts_df, [("a.csv", 2_999), ("b.csv", 9)])


def test_oversized_header_raises_value_error(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "x" * 100)
    with pytest.raises(ValueError, match="first line"):
        Folder(spark, str(tmp_path)).first_line("a.csv", max_bytes=50)


@pytest.mark.parametrize("lines_per_part", [50, LINES_PER_PART])
def test_restored_files_match_archive_byte_for_byte(
    spark, odd, tmp_path, many_tasks, lines_per_part
):
    files_df, lines_df = (
        read_table(spark, odd.path, name) for name in ("source_files", "source_lines")
    )
    restore_files(files_df, lines_df, str(tmp_path / "download"), lines_per_part)
    expected = odd.sql("""
        SELECT file_name, encode(coalesce(header_line || chr(10) || coalesce(body, ''), ''))
        FROM source_files LEFT JOIN (
            SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_id) AS body
            FROM source_lines GROUP BY ALL
        ) USING (file_name)
        """)
    assert read_output_files(tmp_path / "download") == dict(expected)


def test_landing_copies_split_files_byte_for_byte(spark, tmp_path, many_tasks):
    files = {
        "long [1] %2B.csv": "".join(
            f"{number},é\n" for number in range(4_000)
        ).encode(),
        "windows.csv": b"header\r\n\xff\xfe,not text\r\n",
        "blank.csv": b"\n\n  \nonly line\n",
        "empty.csv": b"",
    }
    source_dir = tmp_path / "download"
    raw_dir = tmp_path / "raw"
    write_lines(source_dir / "unlisted.csv", "header", "line")
    write_lines(raw_dir / "earlier.csv", "header", "line")
    for name, content in files.items():
        (source_dir / name).write_bytes(content)

    report_df = land_raw_files(
        spark, str(source_dir), [*files, "long [1] +.csv"], str(raw_dir)
    )
    assert read_output_files(raw_dir) == files
    assert_same_rows(
        report_df.drop("size_mib"),
        [
            ("long [1] %2B.csv", "landed", len(files["long [1] %2B.csv"]), 3_999),
            ("long [1] +.csv", "missing", None, None),
            ("windows.csv", "landed", 21, 1),
            ("blank.csv", "landed", 15, 1),
            ("empty.csv", "empty", 0, 0),
        ],
    )


def test_large_file_lands_in_parts_and_reads_back_intact(spark, tmp_path):
    source_dir = tmp_path / "download"
    raw_dir = tmp_path / "raw"
    lines = [str(number) for number in range(300)]
    write_lines(
        source_dir / "_large: 1.csv", HEADER, *lines[:100], "x" * 900, *lines[100:]
    )
    (source_dir / "no lines.bin").write_bytes(bytes(range(11, 256)) * 4)
    ingest_files(
        spark,
        str(source_dir),
        ["_large: 1.csv", "no lines.bin"],
        str(raw_dir),
        part_bytes=300,
    )

    assert read_output_files(raw_dir) == read_output_files(source_dir)
    assert len(list((raw_dir / "file=_large%3A 1.csv").iterdir())) == 8
    vendor_ids = collect_column(
        read_trips_csv(spark, str(raw_dir), "name"), "vendor_id"
    )
    assert sorted(vendor_ids, key=str) == sorted([*range(300), None], key=str)


def test_compressed_files_land_unchanged_and_report_decompressed_stats(spark, tmp_path):
    source_dir = tmp_path / "download"
    raw_dir = tmp_path / "raw"
    csv_bytes = f"{HEADER}\n{to_csv_line(trip())}\n".encode()
    bytes_with_bom = b"\xef\xbb\xbfa\r\nb"
    files = {
        "c.csv.gz": gzip.compress(csv_bytes),
        "cut.gz": gzip.compress(csv_bytes)[:40],
        "m.txt": bytes_with_bom,
    }
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / name).write_bytes(content)

    gzip_size = len(files["c.csv.gz"])
    assert_same_rows(
        land_compressed_files(spark, str(source_dir), [*files, "c.csv"], str(raw_dir)),
        [
            (
                "c.csv.gz",
                "landed",
                gzip_size,
                gzip_size,
                len(csv_bytes),
                2,
                zlib.crc32(csv_bytes),
            ),
            ("cut.gz", "landed", 40, 40, None, None, None),
            ("m.txt", "landed", 7, 7, 7, 1, zlib.crc32(bytes_with_bom)),
            ("c.csv", "missing", None, None, None, None, None),
        ],
    )
    assert read_output_files(raw_dir) == files
    assert collect_column(
        read_trips_csv(spark, str(raw_dir), "name", endings=ALL_CSV_EXTENSIONS), "extra"
    ) == [0.5]


@given(st.binary(), st.binary())
def test_combine_crc32_matches_checksum_of_concatenation(first, second):
    combined = combine_crc32(zlib.crc32(first), zlib.crc32(second), len(second))
    assert combined == zlib.crc32(first + second)


def test_interrupted_load_preserves_existing_raw_zone(spark, tmp_path, monkeypatch):
    def copy_and_fail(*args):
        copy_files(*args)
        raise InterruptedError

    source_dir = tmp_path / "download"
    raw_dir = tmp_path / "raw"
    write_lines(source_dir / "a.csv", "old")
    ingest_files(spark, str(source_dir), ["a.csv"], str(raw_dir))
    write_lines(source_dir / "a.csv", "new")
    monkeypatch.setattr(landing, "copy_files", copy_and_fail)
    with pytest.raises(InterruptedError):
        ingest_files(spark, str(source_dir), ["a.csv"], str(raw_dir))
    assert read_output_files(raw_dir) == {"a.csv": b"old\n"}
    assert (raw_dir / "_SUCCESS").exists()
    assert sorted(tmp_path.iterdir()) == [source_dir, raw_dir]


@pytest.mark.parametrize("bytes_left", [0, 900_000, 999_997])
def test_truncated_file_fails_without_blocking_other_files(
    spark, tmp_path, monkeypatch, bytes_left
):
    def truncate_and_copy(*args):
        bad_file = source_dir / "bad.csv"
        bad_file.write_bytes(bad_file.read_bytes()[:bytes_left])
        return copy_files(*args)

    source_dir = tmp_path / "download"
    raw_dir = tmp_path / "raw"
    write_lines(source_dir / "good.csv", "header", "line")
    write_lines(source_dir / "bad.csv", *["123456789"] * 100_000)
    monkeypatch.setattr(landing, "copy_files", truncate_and_copy)

    report_df = land_raw_files(
        spark, str(source_dir), ["bad.csv", "good.csv"], str(raw_dir)
    )
    statuses_df = report_df.select("file_name", "status", "landed_lines")
    assert_same_rows(statuses_df, [("bad.csv", "failed", 0), ("good.csv", "landed", 1)])
    assert list(read_output_files(raw_dir)) == ["good.csv"]


def test_invalid_source_preserves_previous_load(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_lines(raw_dir / "earlier.csv", "header")
    write_lines(tmp_path / "other" / "unlisted.csv", "header")
    for source_name in ("absent", "other"):
        with pytest.raises(FileNotFoundError):
            ingest_files(
                spark, str(tmp_path / source_name), ["earlier.csv"], str(raw_dir)
            )
    with pytest.raises(ValueError, match="separate"):
        ingest_files(spark, str(raw_dir), ["earlier.csv"], str(tmp_path))
    assert list(read_output_files(raw_dir)) == ["earlier.csv"]


def test_swapped_columns_are_read_correctly_only_when_bound_by_name(spark, tmp_path):
    fields = [*TRIP_FIELDS[:14], "tolls_amount", "tip_amount", "total_amount"]
    write_lines(
        tmp_path / "a.csv",
        ",".join(fields),
        to_csv_line(trip(tolls_amount=5.0), fields),
    )
    write_lines(tmp_path / "zones.csv", "location_id,zone_name", "1,Dock")

    def read_tips(bind):
        return read_trips_csv(spark, str(tmp_path), bind).select(
            "file_name", "tip_amount"
        )

    assert_same_rows(read_tips("position"), [("a.csv", 5.0), ("zones.csv", None)])
    assert_same_rows(read_tips("name"), [("a.csv", 2.0)])


def test_malformed_lines_each_parse_as_one_row(spark, tmp_path):
    lines = [
        '1,"unbalanced',
        "2" + ",x" * 50_000,
        '3,a"b"c,"d"e',
        "4," + "y" * 100_000,
        "5",
    ]
    write_lines(tmp_path / "a.csv", HEADER, *lines)
    assert [row[1] for row in collect_rows(read_trips_csv(spark, str(tmp_path)))] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_files_with_bom_and_crlf_bind_by_name(spark, tmp_path):
    text = f"\N{BYTE ORDER MARK}{HEADER}\r\n{to_csv_line(trip())}\r\n"
    (tmp_path / "a.csv").write_bytes(text.encode())
    trips_df = read_trips_csv(spark, str(tmp_path), "name")
    assert collect_rows(trips_df.select("vendor_id", "total_amount")) == [(1, 15.3)]


@pytest.mark.parametrize("bind", ["position", "name"])
def test_folder_without_csv_files_returns_no_rows(spark, tmp_path, bind):
    write_lines(tmp_path / "a.csv.tmp", HEADER, to_csv_line(trip()))
    assert collect_column(read_trips_csv(spark, str(tmp_path), bind), "vendor_id") == []


def test_alternative_header_names_bind_through_aliases(spark, tmp_path):
    alias_by_field = {field: name for name, field in PUBLIC_HEADER_NAMES.items()}
    header = ",".join(alias_by_field.get(field, field) for field in TRIP_FIELDS)
    write_lines(tmp_path / "a.csv", header, to_csv_line(trip()))
    assert collect_rows(read_trips_csv(spark, str(tmp_path), "name")) == []
    trips_df = read_trips_csv(spark, str(tmp_path), "name", PUBLIC_HEADER_NAMES)
    assert collect_rows(trips_df) == [
        ("a.csv", *(trip()[field] for field in TRIP_FIELDS))
    ]
    audit_df = audit_csv_folder(spark, str(tmp_path), PUBLIC_HEADER_NAMES)
    assert collect_column(audit_df, "header_status") == ["match"]


def test_read_zones_csv_deduplicates_by_id(spark, tmp_path):
    lines = [
        '1,North,"Dock, East",Core',
        "2,South,,Outer",
        "2,South,Mill,Outer",
        "x,,,",
    ]
    write_lines(tmp_path / "zones %2B.csv", "id,borough,name,kind", *lines)
    assert_same_rows(
        read_zones_csv(spark, str(tmp_path / "zones %2B.csv")),
        [(1, "North", "Dock, East", "Core"), (2, "South", "Mill", "Outer")],
    )


def test_folder_audit_matches_archive_audit(spark, odd, tmp_path):
    folder = restore_download_folder(spark, odd.path, str(tmp_path))
    assert_same_rows(
        audit_csv_folder(spark, folder), run_csv_file_audit(spark, odd.path)
    )
