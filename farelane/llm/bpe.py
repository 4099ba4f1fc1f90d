"""Byte-pair encoding and decoding with a given vocabulary, in one pass without a shuffle.

    codec = load_codec("vocabularies/word_bpe_49k.json")
    encoded = encode_texts(docs, codec)
    decoded = decode_ids(encoded, codec)

Token ids and decoded texts match those of the tokenizers library for the same file, with no special
tokens added or skipped, and no truncation or padding.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from farelane.llm.arrays import to_list_array, lengths_to_offsets
from farelane.llm.columns import pack_rows, unpack_rows, with_text_fields
from farelane.llm.pretokenizer import CHAR_TO_BYTE, Pretokenizer, bytes_of
from farelane.llm.texts import iter_texts, text_chunks
from farelane.sources.shipping import ship_library

# Each worker caches token ids for up to twice this many words of up to this length (about 80 MB).
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 32

_DECODE_BATCH_ROWS = 256
_TOMBSTONE = -1


class BpeCodec:
    """A byte-level BPE encoder and decoder built from a parsed ``tokenizer.json``."""

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._pretokenizer = Pretokenizer(description)
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        characters = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_symbol = [vocabulary[character] for character in characters]
        self._final_symbol = [
            vocabulary[character + suffix] for character in characters
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        # Merge ranks, indexed by left and then right symbol. The last entry is for _TOMBSTONE.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 2)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._merged = [vocabulary[a + b] for a, b in merges]

        # Without a decoder, tokens are output verbatim, separated by spaces.
        self._spells_bytes = description.get("decoder") is not None
        token_to_bytes = bytes_of if self._spells_bytes else str.encode
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._entries = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._memory = _WordCache(self._packed_ids)

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece, merging lowest rank first and leftmost on ties.

        Symbols are stored in a doubly linked list and candidate merges in a heap, so even a very
        long piece takes O(n log n). Entries invalidated by an earlier merge stay in the heap and
        are skipped when popped.
        """
        ranks, merged = self._ranks, self._merged
        symbols = [*map(self._inner_symbol.__getitem__, piece), _TOMBSTONE]
        symbols[-2] = self._final_symbol[piece[-1]]
        # Both ends of the list point to the last slot, a sentinel that never merges.
        prev_pos = [*range(-1, len(piece))]
        next_pos = [*range(1, len(piece) + 2)]
        heap = [
            (rank, pos)
            for pos in range(len(piece) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            symbols[pos] = symbol = merged[rank]
            symbols[second_pos] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special tokens in the text map to their own ids."""
        parts = []
        for i, segment in enumerate(self._special_text.split(text)):
            if i % 2:
                parts.append(array("i", [self._special[segment]]).tobytes())
            else:
                parts += map(
                    self._memory.__getitem__, self._pretokenizer.words(segment)
                )
        return np.frombuffer(b"".join(parts), np.int32)

    def encode_all(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of texts, returning one list of token ids per text."""
        ids = [self.encode(text.decode(errors="replace")) for text in iter_texts(texts)]
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets([len(seq) for seq in ids])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by joining its tokens. Unknown ids are skipped."""
        batches = (
            ids[i : i + _DECODE_BATCH_ROWS]
            for i in range(0, len(ids), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(map(self._join_entries, batches))

    def _join_entries(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._entries))
        tokens = self._entries.take(pa.array(flat_ids, mask=out_of_range))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        joined = pc.binary_join(token_lists, b"" if self._spells_bytes else b" ")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _packed_ids(self, word: bytes) -> bytes:
        pieces = self._pretokenizer.pieces(word)
        if pieces == [word]:
            return array("i", self.merge(word)).tobytes()
        return b"".join(map(self._memory.__getitem__, pieces))


class _WordCache(dict):
    """A two-generation cache of packed token ids by word. Words that are not reused are evicted."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        super().__init__()
        self._compute, self._older = compute, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.pop(word, None) or self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self._older = self.copy()
                self.clear()
            self[word] = ids
        return ids


def load_codec(path: str | Path) -> BpeCodec:
    """Load a ``tokenizer.json``. Only the driver needs the file, as the codec is broadcast."""
    return BpeCodec(json.loads(Path(path).read_text(encoding="utf-8")))


def encode_texts(docs: DataFrame, codec: BpeCodec, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, plus the ``decoded`` text if ``decode`` is set.

    Null and empty texts produce no ids. Invalid UTF-8 is treated as U+FFFD. Decoding here avoids
    the extra round trip to Python that :func:`decode_ids` would need.

    Token ids and decoded texts are several times larger than the input, so each task yields results
    for about 1 MiB of whole texts at a time, regardless of Spark's batch size.
    """
    ship_library(docs.sparkSession)
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf(
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(text_chunks, batches)):
            fields = {"token_ids": broadcast_codec.value.encode_all(texts)}
            if decode:
                fields["decoded"] = broadcast_codec.value.decode(fields["token_ids"])
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return with_text_fields(docs, encode_udf)


def decode_ids(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and an incomplete
    UTF-8 sequence becomes U+FFFD.
    """
    ship_library(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return unpack_rows(pack_rows(df, decoded=decode_udf("token_ids")), "decoded")


def _validate_tokenizer_config(description: dict) -> None:
    """Raise ``ValueError`` for unsupported options, since ignoring them would give wrong ids."""
    model = description["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(model["type"])
    if (decoder := description.get("decoder")) and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    token_options = ["single_word", "lstrip", "rstrip"]
    if description.get("normalizer"):
        token_options.append("normalized")
    for token in description.get("added_tokens") or []:
        unsupported += [option for option in token_options if token.get(option)]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
