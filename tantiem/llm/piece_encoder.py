"""Encode short texts exactly as a ``tokenizers`` tokenizer does, with a per-word cache."""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tantiem.llm.arrays import to_binary_array
from tantiem.llm.texts import utf8_bytes

ID_BYTES = array("i").itemsize

# Preprocessing used by end-of-word vocabularies: lowercasing, regex split, then byte-level mapping.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Non-combining Latin, Cyrillic, Japanese and Chinese characters and common symbols whose case
# mapping and category are the same in every Unicode version.
PLAIN_CHARACTERS = (
    "\t\n\r\x20-\x7e\xa0-\u012f\u0131-\u024f\u0400-\u0482\u2010-\u2027\u20ac"
    "\u3001\u3002\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5"
)
_WORD_REGEX = regex.compile(_WORD_PATTERN)

# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 64


class PieceEncoder(dict):
    """Encode texts to packed token ids. The underlying dict caches the ids of each word.

    A tokenizer spends most of its time preprocessing text while tracking offsets. With the pipeline
    above no token spans whitespace, so each word is encoded once, and words of ``PLAIN_CHARACTERS``
    take a fast path without offset tracking. Other words and tokenizers fall back to the library.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_tokens = [token["content"] for token in config["added_tokens"]]
        added_token_patterns = (f"(?i:{re.escape(token)})" for token in added_tokens)
        self._unusual = re.compile(
            "|".join([f"[^{PLAIN_CHARACTERS}]", *added_token_patterns])
        )
        self._has_known_preparation = (
            (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and not any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
            and not re.search(r"[\s.,]", "".join(added_tokens))
        )

    def one(self, text: str) -> bytes:
        """Encode a single text to packed token ids."""
        if self._has_known_preparation:
            return b"".join(map(self.__getitem__, text.encode().split()))
        return self._by_library(text)

    def many(self, texts: pa.Array) -> list[bytes]:
        """Encode a batch of texts to packed token ids, looking up each distinct word only once."""
        if not self._has_known_preparation:
            return list(map(self._by_library, texts.to_pylist()))
        needs_fallback = pc.match_substring_regex(texts, self._unusual.pattern)
        data, offsets = utf8_bytes(
            pc.if_else(needs_fallback, texts, pc.utf8_lower(texts))
        )
        # A full stop or comma after a letter starts a new token, so "end." can reuse cached "end".
        punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        punct_idx = punct_idx[
            (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
        ]
        spaced = to_binary_array(
            np.insert(data, punct_idx, ord(" ")),
            offsets + np.searchsorted(punct_idx, offsets),
        )
        word_lists = pc.ascii_split_whitespace(spaced.view(pa.large_string()))
        words = pc.dictionary_encode(word_lists.flatten().cast(pa.binary()))
        encoded_words = pa.array(
            list(map(self.__getitem__, np.asarray(words.dictionary))), pa.binary()
        )
        ids, offsets = utf8_bytes(encoded_words.take(words.indices))
        return to_binary_array(ids, offsets[word_lists.offsets]).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._unusual.search(text):
            ids = self._by_library(text)
        elif (
            parts := (
                [text.lower()] if text.isalpha() else _WORD_REGEX.findall(text.lower())
            )
        ) != [text]:
            return b"".join([self[part.encode()] for part in parts])
        else:
            byte_level_text = (
                text
                if word.isascii()
                else charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
            )
            ids = array(
                "i", [token.id for token in self._model.tokenize(byte_level_text)]
            ).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _by_library(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
