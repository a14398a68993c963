"""A common interface for byte-level and SentencePiece tokenizers that maps each token to bytes."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tantiem.llm.arrays import to_binary_array, lengths_to_offsets, reduce_segments
from tantiem.llm.piece_encoder import BYTE_TO_UNICODE, PLAIN_CHARACTERS
from tantiem.llm.texts import utf8_bytes

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_WORD_PATTERN = re.compile(f"[{PLAIN_CHARACTERS}]{{,200}}")

_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64


class Vocabulary(ABC):
    """Base class for tokenizers of texts that begin with a space.

    Attributes:
        sizes: the byte length of each token, indexed by id.
        keeps_words_apart: whether encoding a text word by word gives the same ids as encoding it whole.
    """

    def __init__(self, token_bytes: Sequence[bytes], keeps_words_apart: bool) -> None:
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._remembered: dict[bytes, bytes] = {}
        self.sizes = np.asarray(pc.binary_length(self._spellings))
        self.keeps_words_apart = keeps_words_apart

    def __len__(self) -> int:
        return len(self.sizes)

    def encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Encode each word as packed int32 ids, or as empty bytes if it does not round-trip."""
        packed = np.array(list(map(self._remembered.get, words)), object)
        is_uncached = np.equal(packed, None)
        uncached_words = list(compress(words, is_uncached))
        packed[is_uncached] = encoded = self._faithful_ids(uncached_words)
        if len(self._remembered) > _REMEMBERED_WORDS:
            self._remembered.clear()
        self._remembered.update(
            entry
            for entry in zip(uncached_words, encoded)
            if len(entry[0]) <= _LONGEST_REMEMBERED
        )
        return pa.array(packed, pa.large_binary())

    def _faithful_ids(self, words: Sequence[bytes]) -> np.ndarray:
        id_lists = self._encode([word.decode() for word in words])
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        offsets = lengths_to_offsets([len(word_ids) for word_ids in id_lists])
        decoded, byte_offsets = utf8_bytes(self._spellings.take(ids))
        round_trips = pc.equal(
            to_binary_array(decoded, byte_offsets[offsets]),
            pa.array(words, pa.large_binary()),
        )
        return np.asarray(pc.if_else(round_trips, to_binary_array(ids, offsets), b""))

    @abstractmethod
    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text, without special tokens."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer from a ``tokenizers`` JSON file. Treats special tokens as plain text."""

    def __init__(self, tokenizer_file: str | Path) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        added_tokens = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        plain_config = {
            **config,
            "added_tokens": added_tokens,
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(plain_config))
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(vocab_size)
        ]
        token_bytes = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        super().__init__(
            token_bytes,
            uses_regex and not added_tokens and config["normalizer"] is None,
        )
        self._by_rank = None
        if self.keeps_words_apart and (
            ids := self._ids_as_ranks(config["model"].get("merges", []))
        ):
            ranks = {token_bytes[token_id]: token_id for token_id in ids}
            self._by_rank = Encoding(
                "ranks",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def _ids_as_ranks(self, merges: Sequence) -> list[int]:
        """Return the ids of all bytes and merges if they are valid BPE ranks, else an empty list.

        They are valid when ids increase in merge order and every token encodes to itself. Encoding
        by rank is three times as fast, and is used for words whose characters are classified the
        same way in every Unicode version.
        """
        merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
        encoded = [
            self._tokenizer.model.tokenize(token)
            for token in [*BYTE_TO_UNICODE, *merged_tokens]
        ]
        ids = [tokens[0].id for tokens in encoded if len(tokens) == 1]
        return (
            ids if len(ids) == len(encoded) and (np.diff(ids[256:]) > 0).all() else []
        )

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            (
                self._by_rank.encode_ordinary(text)
                if self._by_rank and _PLAIN_WORD_PATTERN.fullmatch(text)
                else self._tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]


class SentencePieceVocabulary(Vocabulary):
    """A tokenizer from a SentencePiece model file. The model adds the leading space itself."""

    def __init__(self, model_file: str | Path) -> None:
        self._model = model = SentencePieceProcessor(model_file=str(model_file))
        pieces = [model.id_to_piece(token_id) for token_id in range(len(model))]
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        super().__init__(token_bytes, keeps_words_apart=not spans_words)

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def encode_with_vocabularies(
    texts: pa.Array, vocabularies: Sequence[Vocabulary]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode each text with a leading space, returning token ids and text offsets per vocabulary.

    A text that is empty, or that fails to round-trip in any vocabulary, gets no ids in any of them.
    This ensures that all the encodings cover the same bytes.
    """
    data, text_offsets = utf8_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    split_points = text_offsets
    if all(vocabulary.keeps_words_apart for vocabulary in vocabularies):
        split_points = _word_bounds(data, text_offsets)
    words = pc.dictionary_encode(to_binary_array(data, split_points))
    word_offsets = np.searchsorted(split_points, text_offsets)
    unique_words, word_idx = np.asarray(words.dictionary), np.asarray(words.indices)
    encoded = [vocabulary.encode_words(unique_words) for vocabulary in vocabularies]
    round_trips = np.all([pc.binary_length(packed) for packed in encoded], axis=0)
    is_valid = reduce_segments(np.logical_and, round_trips[word_idx], word_offsets) & (
        np.diff(text_offsets) > 1
    )
    word_idx, word_offsets = word_idx[
        np.repeat(is_valid, np.diff(word_offsets))
    ], lengths_to_offsets(np.diff(word_offsets) * is_valid)
    id_buffers = (utf8_bytes(packed.take(word_idx)) for packed in encoded)
    return [
        (ids.view(np.int32), byte_offsets[word_offsets] // 4)
        for ids, byte_offsets in id_buffers
    ]


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and at each single space before a visible character."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data) - 1] = (
        is_space[1:-1] & ~is_space[:-2] & _IS_WORD_START_BYTE.take(data[2:])
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
