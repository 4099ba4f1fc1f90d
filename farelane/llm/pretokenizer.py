"""Normalize and pre-tokenize text for byte-pair encoding (BPE)."""

import json
import re
import unicodedata
from functools import cached_property, reduce

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# The two split patterns used by public tokenizers: one keeps whitespace, the other drops it.
_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PATTERN_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\N{LATIN SMALL LETTER LONG S}]")


def bytes_of(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return bytes(map(CHAR_TO_BYTE.__getitem__, token))


class Pretokenizer:
    """Applies the ``normalizer`` and ``pre_tokenizer`` of a byte-level ``tokenizer.json``."""

    def __init__(self, description: dict):
        self._sections = {
            name: description.get(name) for name in ("normalizer", "pre_tokenizer")
        }
        self._normalizers = _steps(self._sections["normalizer"], "normalizers")
        match _steps(self._sections["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._piece = regex.compile(_PATTERN_WITH_SPACES)
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                pattern == _PATTERN_WITHOUT_SPACES
            ):
                self._piece = regex.compile(_PATTERN_WITHOUT_SPACES)
                # This pattern drops whitespace, so there is no need to collapse it first.
                self._normalizers = [
                    step for step in self._normalizers if step != _COLLAPSE_WHITESPACE
                ]
            case unsupported:
                raise ValueError(f"unsupported pre-tokenizer: {unsupported}")
        for step in self._normalizers:
            _normalize("", step)

    def words(self, text: str) -> list[bytes]:
        """Normalize the text and split it into words that :meth:`pieces` can process independently.

        Splits on whitespace when the pattern allows it, which is ten times faster than the regex.
        """
        if self._normalizers and _has_recent_characters(text):
            text = self._library.normalizer.normalize_str(text)
        else:
            text = reduce(_normalize, self._normalizers, text)
        return (
            text.encode().split()
            if self._piece.pattern == _PATTERN_WITHOUT_SPACES
            else self._cut(text)
        )

    def pieces(self, word: bytes) -> list[bytes]:
        """Split a word into pre-tokens: runs of letters, digits and runs of other characters."""
        return [word] if word.isalpha() else self._cut(word.decode())

    def _cut(self, text: str) -> list[bytes]:
        if _has_recent_characters(text):
            pretokens = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [bytes_of(piece) for piece, _ in pretokens]
        return [piece.encode() for piece in self._piece.findall(text)]

    @cached_property
    def _library(self) -> Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return Tokenizer.from_str(json.dumps({**self._sections, "model": empty_model}))


def _has_recent_characters(text: str) -> bool:
    """Return whether the text contains a character that is unassigned in Unicode 3.2.

    The classification and composition of these characters depend on the Unicode tables that the
    tokenizers library was built with, so only calling that library guarantees matching output.
    """
    non_latin_chars = () if text.isascii() else _NON_LATIN_PATTERN.findall(text)
    return bool(non_latin_chars) and "Cn" in map(
        unicodedata.ucd_3_2_0.category, set(non_latin_chars)
    )


def _steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _normalize(text: str, step: dict) -> str:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return unicodedata.normalize(form, text)
        case {"type": "Lowercase"}:
            # Lowercase per character, bypassing the final-sigma rule that str.lower() applies.
            return text.replace("\N{GREEK CAPITAL LETTER SIGMA}", "σ").lower()
    raise ValueError(f"unsupported normalizer: {step}")
