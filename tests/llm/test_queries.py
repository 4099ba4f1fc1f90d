"""Tests for the predefined queries and the corpus pipeline on sample and synthetic data."""

import hashlib
import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelane.llm import queries
from farelane.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
}


class Corpus:
    """A dataset directory with its corpus tables registered as DuckDB views."""

    def __init__(self, path):
        self.path, self.db = str(path), duckdb.connect()
        for table in SCHEMAS:
            self.db.execute(f"CREATE VIEW {table} AS FROM '{path}/{table}.parquet'")

    def by_id(self, column, table="documents"):
        return dict(self.db.sql(f"SELECT doc_id, {column} FROM {table}").fetchall())


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return Corpus(output_dir)


@pytest.fixture(scope="module")
def given():
    return Corpus(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "jaccard_groups", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, given, name):
    result = getattr(queries, f"run_{name}")(spark, given.path).toArrow()
    assert_matches_sql(result, given, queries.read_sql(name))


@pytest.mark.parametrize(
    ("run", "label", "accuracy"),
    [
        (queries.run_quality_scores, "quality", 0.97),
        (queries.run_toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy(spark, given, run, label, accuracy):
    rows = run(spark, given.path).collect()
    labels = given.by_id(label, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert sum(is_correct) / len(is_correct) >= accuracy
    training_rows = queries.read_training_labels(spark, given.path, label).collect()
    assert not {row.doc_id for row in training_rows} & {
        row.doc_id for row in rows if row.held_out
    }


def test_source_mix_is_within_tolerance_of_targets(spark, given):
    rows = queries.run_source_mix(spark, given.path).collect()
    texts = given.by_id("text")
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        max_stddev = sum(row.size**2 / 4 for row in source_rows) ** 0.5
        assert abs(sum(row.taken for row in source_rows) - target) < 3 * max_stddev


def test_source_mix_reports_null_and_duplicate_ids_per_row(spark, tmp_path):
    short_docs = [
        {"doc_id": doc_id, "text": "one two", "source": "a"} for doc_id in (1, 1, None)
    ]
    long_docs = [{"doc_id": 2, "text": "word " * 100, "source": "b"}]
    mix_df = queries.run_source_mix(
        spark, write_corpus(tmp_path, documents=short_docs + long_docs).path
    )
    actual_df = mix_df.filter("source = 'a'").select("doc_id", "target", "taken")
    assert_same_rows(actual_df, [(1, 12.0, 4), (1, 12.0, 4), (None, 12.0, 4)])


def test_shards_are_balanced_and_report_document_sizes_and_checksums(spark, given):
    rows = queries.run_balanced_shards(spark, given.path).collect()
    texts = given.by_id("encode(text)")
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in rows)
    )


def test_token_digests_match_reference_tokenizer(spark, given):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    actual = {
        row[0]: row[1:]
        for row in queries.run_token_digests(spark, given.path).collect()
    }
    assert actual == {
        doc_id: compute_digests(text) for doc_id, text in given.by_id("text").items()
    }


def test_empty_tables_return_empty_results(spark, tmp_path):
    corpus = write_corpus(tmp_path)
    jobs = [
        corpus_pipeline.run,
        *(job for name, job in vars(queries).items() if name[:4] == "run_"),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, corpus.path).collect(), jobs))
            == [[]] * 10
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(8)
    bodies = [generate_random_text(rng, 150) for _ in range(100)]
    texts = [f"{body}\nAll rights reserved" for body in bodies]
    texts += [bodies[0].upper(), f"{bodies[1]} and more", *EDGE_CASE_TEXTS]
    # The toxic examples use a made-up insult.
    texts += [f"{generate_random_text(rng, 50)} you nitwick" for _ in range(30)]
    corpus = write_corpus(
        tmp_path,
        documents=[
            {
                "doc_id": n,
                "text": text,
                "source": [None, "a"][n % 2],
                "n_chars": len(text or ""),
            }
            for n, text in enumerate(texts)
        ],
        labels=[{"doc_id": n, "toxic": int(n >= 110)} for n in range(135)],
    )
    docs = queries.read_corpus_table(spark, corpus.path)
    docs = with_conflicting_columns(docs, "score", "n_lines", "component_id", "copy")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus.path))
        outputs[name] = docs.orderBy("doc_id").collect()
        assert name == "bpe" or docs.dtypes == input_docs.dtypes

    assert [row.text for row in outputs["toxicity"]] == texts[:110]
    assert [row.text for row in outputs["line_dedup"]] == bodies + texts[100:110]
    assert all(row.n_chars == len(row.text or "") for row in outputs["line_dedup"])
    assert [row.doc_id for row in outputs["ngram_jaccard_join"]] == [
        *range(100),
        *range(102, 110),
    ]
    copy_counts = Counter(row.doc_id for row in outputs["mix_sources"])
    assert max(copy_counts.values()) == 2 and 100 not in copy_counts
    assert Counter(row.doc_id for row in outputs["bpe"]) == copy_counts
    assert_conflicting_columns_preserved(outputs["mix_sources"])


def test_filtered_queries_evaluate_udfs_once_without_shuffle(spark, given, capsys):
    queries.run_token_digests(spark, given.path).filter("n_tokens > 5").explain()
    queries.run_repetition_rules(spark, given.path).filter("kept").explain()
    plans = capsys.readouterr().out
    assert (plans.count("encode("), plans.count("measure(")) == (1, 1)
    assert "Exchange" not in plans
