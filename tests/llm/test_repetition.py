import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm.repetition import RepetitionRules, check_repetition
from farelane.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(n)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    suffix_starts, lcp = suffix_array(np.array(symbols))
    assert [symbols[i:] for i in suffix_starts] == suffixes
    adjacent_pairs = zip([[], *suffixes], suffixes, strict=False)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "A\t", "é#", "\n", "a b\n", "\x0b", "\x1c", "<|>", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)
    ] * 2
    rules = RepetitionRules(passage_words=5)
    for row in check_repetition(documents(spark, texts).coalesce(1), rules).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        lines = [line for line in row.text.split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", row.text))
        assert row.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert row.n_repeat_words == len(find_repeated_ngram_positions(words, 3))
        assert row.n_passage_words == len(find_repeated_ngram_positions(words, 5))
        assert [i for span in row.passages for i in range(*span)] == sorted(
            find_repeated_ngram_positions(words, 5)
        )
        assert not find_repeated_ngram_positions(words, row.longest_repeat + 1)
        assert (
            find_repeated_ngram_positions(words, row.longest_repeat)
            or not row.longest_repeat
        )


def test_thresholds_are_inclusive(spark):
    def make_text(n_passage_words, n_unique_words):
        passage = [f"p{n}" for n in range(n_passage_words)]
        return " ".join([*passage, *map(str, range(n_unique_words)), *passage])

    expected_by_text = {
        make_text(0, 49): (True, False),
        make_text(0, 50): (False, True),
        make_text(15, 30): (False, True),
        make_text(15, 29): (True, False),
        make_text(30, 140): (False, True),
        make_text(30, 139): (False, False),
        make_text(250, 5_000): (False, True),
        make_text(251, 5_000): (False, False),
    }
    result_df = check_repetition(documents(spark, expected_by_text)).orderBy("doc_id")
    assert collect_rows(result_df.select("base_failed", "kept")) == list(
        expected_by_text.values()
    )


def test_edge_case_texts_are_measured_without_truncation(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "z " * 700_000]), "kept", "n_words"
    )
    rows = check_repetition(docs).orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 0, 1, 2, 1, 30_000, 700_000]
    assert [row.longest_repeat for row in rows[-2:]] == [29_999, 699_999]
    assert not any(row.kept for row in rows)
    assert_conflicting_columns_preserved(rows)
