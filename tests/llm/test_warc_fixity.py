"""Tests for WARC fixity checks, using synthetic archives with injected corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from farelane.llm.warc_fixity import build_trees, compare_roots, locate_damage
from farelane.llm.warc_records import hash_records, inspect_record
from tests.support import assert_same_rows, collect_rows

SMALL_TREE_OPTIONS = {"range_bytes": 1_000, "fanout": 4, "section_bytes": 7_000}


def make_warc_record(record_id, zipped, body=None):
    body = random.Random(record_id).randbytes(20 * record_id) if body is None else body
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    record = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(record, mtime=0) if zipped else record


def corrupt_byte(content, offset):
    corrupted = bytearray(content)
    corrupted[offset] ^= 1
    return bytes(corrupted)


def audit(spark, base_dir, **replicas):
    for replica, files in replicas.items():
        (base_dir / replica / "sub").mkdir(parents=True)
        for name, records in files.items():
            (base_dir / replica / name).write_bytes(b"".join(records))
    return build_trees(
        spark, {name: str(base_dir / name) for name in replicas}, **SMALL_TREE_OPTIONS
    )


@pytest.mark.parametrize("zipped", [False, True])
@pytest.mark.parametrize("section", [50_021, 2**20, 2**30])
def test_each_record_is_hashed_once_for_any_section_size(zipped, section):
    bodies = [
        b"",
        b"\x1f\x8b\x08 WARC/1.1\r\n",
        random.Random(0).randbytes(2_500_000),
        None,
    ]
    records = [make_warc_record(n, zipped, bodies[min(n, 3)]) for n in range(150)]
    file = pa.BufferReader(b"".join(records))
    starts = range(0, file.size(), section)
    actual = [
        entry
        for start in starts
        for entry in hash_records(file, zipped, start, start + section)
    ]
    offsets = accumulate(map(len, records), initial=0)
    assert actual == [
        (offset, len(r), hashlib.sha256(r).digest())
        for r, offset in zip(records, offsets)
    ]
    assert {
        inspect_record(file, zipped, offset, length).condition
        for offset, length, _ in actual
    } == {"sound"}


@pytest.mark.parametrize("name", ["a.warc", "sub/_b 10:30.warc.gz"])
def test_locates_each_type_of_corruption(spark, tmp_path, name):
    zipped = name.endswith(".gz")
    records = [make_warc_record(n, zipped) for n in range(40)]
    corrupted = [*records[:38], records[38][:-30]]
    corrupted[10], corrupted[20] = corrupt_byte(records[10], -40), corrupt_byte(
        records[20], 0
    )
    # A record with a modified gzip mtime or target URI still passes its own integrity checks.
    corrupted[30] = corrupt_byte(records[30], 5 if zipped else 60)
    intact_files = {
        name: records,
        "same.warc": [make_warc_record(1, False)],
        "empty.warc": [],
    }
    trees = audit(
        spark,
        tmp_path,
        one=intact_files,
        two=intact_files,
        three=intact_files | {name: corrupted},
    )

    roots = compare_roots(trees).select("file", "intact")
    assert dict(collect_rows(roots)) == {
        name: False,
        "same.warc": True,
        "empty.warc": True,
    }
    offsets = list(accumulate(map(len, records), initial=0))
    faults = {10: "corrupt", 19: "stray_bytes", 20: "missing", 30: "diverged"}
    faults |= {38: "corrupt", 39: "missing"}
    assert_same_rows(
        locate_damage(trees).drop("length"),
        [
            (name, offsets[n], replica, status, f"<{n}>", f"http://example.org/{n}")
            for n, fault in faults.items()
            for replica, status in {
                "one": "intact",
                "two": "intact",
                "three": fault,
            }.items()
        ],
    )


def test_locate_damage_skips_matching_subtrees(spark, tmp_path):
    records = [make_warc_record(n, False) for n in range(40)]
    corrupted = [*records[:39], corrupt_byte(records[39], -40)]
    trees = audit(spark, tmp_path, one={"a.warc": records}, two={"a.warc": corrupted})
    trees.levels[0] = trees.levels[0].filter("replica = 'one' OR offset > 10000")
    assert {row.record_id for row in locate_damage(trees).collect()} == {"<39>"}


def test_handles_missing_files_and_empty_archives(spark, tmp_path):
    trees = audit(
        spark,
        tmp_path,
        one={"a.warc": [make_warc_record(1, False)], "notes.txt": [b"x"]},
        two={},
    )
    statuses = locate_damage(trees).select("replica", "status")
    assert_same_rows(statuses, [("one", "intact"), ("two", "missing")])
    assert locate_damage(audit(spark, tmp_path, three={}, four={})).isEmpty()
