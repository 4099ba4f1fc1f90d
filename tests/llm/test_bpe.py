import json
import os
import random
import sys
import unicodedata
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm.bpe import BpeCodec, decode_ids, encode_texts, load_codec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "ΟΔΟΣ",
]
FRAGMENTS += [
    "İ",
    "é",
    "\u0085",
    "᠎",
    "aaa",
    "the",
    "12",
    "½",
    "日本",
    "😀",
    "...",
    "</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    return load_codec(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, text):
    codec, reference = tokenizer_pair
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode(text).tolist() == ids, ascii(text)
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_and_decode_match_reference_for_arbitrary_text(both, text):
    assert_matches_reference_tokenizer(both, text)


def test_tokenization_matches_reference_for_unicode_3_2_characters(both):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c
        for c in characters
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Co", "Cs")
    ]
    for start in range(0, len(assigned), 50):
        assert_matches_reference_tokenizer(
            both, "".join(f"a{c}. " for c in assigned[start : start + 50])
        )


def test_decode_matches_reference_for_null_and_invalid_ids(both):
    codec, reference = both
    decoded = codec.decode(pa.array([[5], None, [], [127, 99_999, None, -1, 64]])[1:])
    assert decoded.to_pylist() == ["", "", reference.decode([127, 99_999, 64])]


def test_encodes_and_decodes_edge_case_texts_on_spark(spark, both):
    codec, reference = both
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 16), "token_ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs, codec), codec).collect()
    assert len(rows) == 16
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert not reference.decoder or row.decoded == (row.text or "")
    assert_conflicting_columns_preserved(rows)


def test_large_batch_is_encoded_in_one_mib_chunks(spark, monkeypatch):
    def report_chunk_size(texts):
        size = sum(map(len, texts.to_pylist()))
        return pa.array([[size]] * len(texts), pa.list_(pa.int32()))

    # A broadcast cannot pickle a local function, so serialize the stub codec in the task closure.
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
    )
    docs = documents(spark, ["word " * 2000] * 600).coalesce(1)
    encoded = encode_texts(docs, SimpleNamespace(encode_all=report_chunk_size))
    sizes = [row.token_ids[0] for row in encoded.select("token_ids").collect()]
    assert len(sizes) == 600
    assert max(sizes) <= 2**20 + 10_000


def test_token_ids_stay_aligned_with_rows_across_chunks_and_batches(
    spark, both, set_conf
):
    codec, reference = both
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, num_words) for num_words in (5, 40, 250_000, 9)
    ] + EDGE_CASE_TEXTS
    rows = encode_texts(
        documents(spark, texts).coalesce(1), codec, decode=True
    ).collect()
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(texts))
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)


@pytest.mark.parametrize("section", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_config(section):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    with pytest.raises(ValueError, match="unsupported"):
        BpeCodec(config | {section: {"type": "Metaspace"}})
