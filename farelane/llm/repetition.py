"""Quality rules that detect repetitive text using a word-level suffix array.

Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that occurs
at least twice in the same text. All occurrences count, including overlapping ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from farelane.llm.arrays import to_list_array, lengths_to_offsets
from farelane.llm.columns import with_text_fields
from farelane.llm.suffix_array import maximal_repeats
from farelane.llm.texts import text_chunks
from farelane.sources.shipping import ship_library

_SYMBOLS = b"#*$%&|<>"

_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_passage_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition checks.

    A phrase is a repeat of at least ``phrase_words`` words, and a passage is a repeat of at least
    ``passage_words`` words.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` covered
    by phrases. In addition, passages may cover at most ``max_passage_percent`` of the words, and no
    repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 20
    max_passage_percent: int = 30
    max_repeat_words: int = 250


def check_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and rule results for each document, in one pass without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and the
      symbols ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``n_passage_words``: number of words covered by phrases and by passages.
    - ``longest_repeat``: length of the longest repeat, in words.
    - ``passages``: merged passage spans, as zero-based word offsets ``[start, end)``.
    - ``base_failed``: whether any base rule fails.
    - ``kept``: whether all rules pass. A value exactly at a threshold passes.

    Null, empty and blank texts have all-zero metrics, so they fail the minimum word count.
    """
    rules = rules or RepetitionRules()
    ship_library(docs.sparkSession)
    metrics_schema = ", ".join(f"{name} long" for name in _METRICS)

    @arrow_udf(f"{metrics_schema}, passages array<struct<start: long, end: long>>")
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(chunk, rules) for chunk in text_chunks(texts)]
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    is_repetitive = (col("longest_repeat") > rules.max_repeat_words) | (
        100 * col("n_passage_words") > rules.max_passage_percent * n_words
    )
    flag_cols = {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    return with_text_fields(docs, compute_batch_metrics).withColumns(flag_cols)


def _compute_metrics(chunk: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    """Compute metrics for a chunk using one suffix array, with disjoint symbol IDs per document."""
    texts, n_docs = chunk.to_pylist(), len(chunk)
    tokens = pc.ascii_split_whitespace(chunk.view(pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().dictionary_encode().filter(is_word)
    doc_index = tokens.value_parent_indices().to_numpy()[is_word]
    word_ids = words.indices.to_numpy()
    n_words = np.bincount(doc_index, minlength=n_docs)
    starts, lengths = maximal_repeats(
        np.append(doc_index * len(words.dictionary) + word_ids, -1)
    )

    def find_repeat_spans(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        is_long_enough = lengths >= min_length
        return _merge_spans(
            starts[is_long_enough], (starts + lengths)[is_long_enough], doc_index
        )

    def sum_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, n_docs).astype(np.int64)

    phrase_start, phrase_end = find_repeat_spans(rules.phrase_words)
    passage_start, passage_end = find_repeat_spans(rules.passage_words)
    longest_repeat = np.zeros(n_docs, np.int64)
    np.maximum.at(longest_repeat, doc_index[starts], lengths)
    doc_offsets = lengths_to_offsets(n_words)[doc_index[passage_start]]
    spans = pa.StructArray.from_arrays(
        [passage_start - doc_offsets, passage_end - doc_offsets], ["start", "end"]
    )
    metrics = [
        n_words,
        sum_by_doc(doc_index, pc.utf8_length(words.dictionary).to_numpy()[word_ids]),
        np.array([len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]),
        np.array([_count_duplicate_lines(text) for text in texts]),
        sum_by_doc(doc_index[phrase_start], phrase_end - phrase_start),
        sum_by_doc(doc_index[passage_start], passage_end - passage_start),
        longest_repeat,
        to_list_array(spans, lengths_to_offsets(sum_by_doc(doc_index[passage_start]))),
    ]
    return pa.StructArray.from_arrays(metrics, [*_METRICS, "passages"])


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Starts and ends must both be ascending."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (
        doc_index[starts[1:]] != doc_index[starts[:-1]]
    )
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
