"""Conversion of text batches to flat arrays of bytes, code points or word hashes, with offsets."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tantiem.llm.arrays import lengths_to_offsets, hash_spans, find_true_runs


def _char_shape(character: str) -> str:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return "A" if character.isupper() else "a"
    if character.isdigit() or character.isspace():
        return "0" if character.isdigit() else " "
    return character if character.isascii() else "*"


# Lookup tables by code point. Read with ``take(mode="clip")``, so all above U+FFFF become symbols.
# A shape is "A" or "a" for a letter, "0" for a digit, " " for whitespace, "*" for a non-ASCII
# symbol, and otherwise the character itself. Case folding maps a lowercased character to one byte.
CHAR_SHAPES = np.array(
    [ord(_char_shape(chr(code_point))) for code_point in range(2**16)], np.uint8
)
_LOWER = np.array([ord(chr(code_point).lower()[0]) for code_point in range(2**16)])
CASE_FOLD_TABLE = np.where(_LOWER < 256, _LOWER, 128 + _LOWER % 127).astype(np.uint8)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and each text's offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return (data & 0xC0) != 0x80


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets, appending a newline to each text so no word spans two."""
    terminated = _append_newlines(texts)
    joined = utf8_bytes(terminated)[0].tobytes().decode()
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return chars, lengths_to_offsets(np.asarray(pc.utf8_length(terminated)))


def is_alphanumeric(shapes: np.ndarray) -> np.ndarray:
    """Return a mask of the given ``CHAR_SHAPES`` values that are letters or digits."""
    return (shapes == ord("a")) | (shapes == ord("A")) | (shapes == ord("0"))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return 64-bit word hashes and text offsets."""
    data, bounds = utf8_bytes(pc.ascii_lower(_append_newlines(texts)))
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def find_sentence_ends(characters: np.ndarray) -> np.ndarray:
    """Return the positions after each newline and each space that follows ".", "!" or "?"."""
    previous = characters[:-1]
    is_end = characters == ord("\n")
    after_terminator = (
        (previous == ord(".")) | (previous == ord("!")) | (previous == ord("?"))
    )
    is_end[1:] |= after_terminator & (characters[1:] == ord(" "))
    return np.flatnonzero(is_end) + 1


def _append_newlines(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
