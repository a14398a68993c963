"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split by content-defined chunking with a rolling hash, so every copy of a passage gets
the same boundaries regardless of what precedes it. Each chunk that occurs more than once in the
corpus is encoded once, and its token ids are joined back to the texts that contain it. A boundary
may fall inside a word, so a window around each boundary is re-encoded, and widened until both of
its ends exactly match the chunks' own tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import blake2b
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    collect_list,
    expr,
    get,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tantiem.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    change_mask,
    hash_spans,
    mix64,
    rolling_hashes,
)
from tantiem.llm.batches import (
    Columns,
    add_computed_columns,
    checkpoint,
    map_chunks,
    broadcast_with_code,
    sanitise_text,
)
from tantiem.llm.piece_encoder import ID_BYTES, PieceEncoder
from tantiem.llm.texts import is_char_start, utf8_bytes
from tantiem.operators.joins import join_skewed

CHUNK_BYTES = 512

# The bitmap filter of texts with shared chunks is sent to every task, so cap it at 32 MiB.
_MAX_FILTER_WORDS = 2**22
_HASH_WINDOW = 16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_INITIAL_OVERLAP = 8
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def load_tokenizer(tokenizer_file: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
    count_chunks: bool = True,
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, identical to those from encoding it in one call.

    No special tokens are added. ``chunk_bytes`` is the average chunk size and does not affect the
    ids. ``round_trip`` adds the ``decoded`` text in the same pass. ``count_chunks`` adds the number
    of chunks, ``n_chunks``, and the number of shared chunks, ``n_reused``.

    A null or empty text has no ids. Returns one row per input row, so empty input gives empty
    output. Existing columns with the same names are replaced. ``documents`` is scanned four times,
    and rows that may contain a shared chunk are shuffled for the join.
    """
    spark = documents.sparkSession
    text_hash = xxhash64(sanitise_text()).alias("holder")
    encoder = broadcast_with_code(spark, PieceEncoder(tokenizer))
    decoder = broadcast_with_code(spark, _Decoder(tokenizer))
    shared = _encode_shared_chunks(
        documents.select(sanitise_text(), text_hash), encoder, chunk_bytes
    )

    def encode(texts: pa.Array, shared_chunks: pa.Array) -> Columns:
        cache = dict(
            zip(*(field.to_pylist() for field in shared_chunks.flatten().flatten()))
        )
        ids, *counts = _encode_batch(texts, chunk_bytes, cache, encoder.value)
        columns = [ids, *counts] if count_chunks else [ids]
        return [*columns, decoder.value(ids)] if round_trip else columns

    output_fields = {"ids": "array<int>"}
    output_fields |= {"n_chunks": "long", "n_reused": "long"} if count_chunks else {}
    output_fields |= {"decoded": "string"} if round_trip else {}
    df = documents.select(
        struct("*").dropFields(*output_fields).alias("row"), text_hash
    )
    is_candidate = _might_contain_holder(shared)
    candidates = _shuffle_join(df.filter(is_candidate), shared, "holder", "left")
    df = candidates.unionByName(df.filter(~is_candidate), allowMissingColumns=True)
    schema_ddl = ", ".join(map(" ".join, output_fields.items()))
    encoded = add_computed_columns(
        df.select("row", "row.text", "lent"),
        [sanitise_text(), "lent"],
        encode,
        schema_ddl,
    )
    return encoded.select("row.*", *output_fields)


def decode_documents(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decoder = broadcast_with_code(df.sparkSession, _Decoder(tokenizer))
    return add_computed_columns(
        df, ["ids"], lambda id_lists: [decoder.value(id_lists)], "decoded string"
    )


def split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk texts by content. Return the bytes, chunk byte offsets and per-text chunk offsets.

    A chunk ends after any window within its text whose hash is at or below a threshold, unless
    that would split a character or another such window ends just before it. A chunk is also never
    cut in the word it started in, because a very long word would be re-encoded at every boundary.
    """
    data, text_offsets = utf8_bytes(texts)
    hashes = rolling_hashes(_BYTE_HASHES.take(data[:-1]), _HASH_WINDOW)
    cuts = np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes) + _HASH_WINDOW
    text_starts = text_offsets[np.searchsorted(text_offsets, cuts, "right") - 1]
    cuts = cuts[is_char_start(data[cuts]) & (cuts - text_starts >= _HASH_WINDOW)]
    word_breaks = np.flatnonzero((data[:-1] == ord(" ")) & (data[1:] > ord(" ")))
    in_new_word = change_mask(
        np.searchsorted(word_breaks, cuts) + np.searchsorted(text_offsets, cuts)
    )
    is_valid_cut = (np.diff(cuts, prepend=0) >= _HASH_WINDOW) & in_new_word
    cuts = np.union1d(cuts[is_valid_cut], text_offsets)
    return data, cuts, np.searchsorted(cuts, text_offsets)


class _Decoder:
    """Decodes lists of token ids into strings."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
        )
        self._decoder = tokenizer.decoder

    def __call__(self, id_lists: pa.Array) -> pa.Array | list[str]:
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        vocab_mask = np.concatenate([[False], self._tokens.is_valid(), [False]])
        is_known = vocab_mask.take(ids + 1, mode="clip")
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        token_lists = to_list_array(self._tokens.take(ids[is_known]), offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return [self._decoder.decode(tokens) for tokens in token_lists.to_pylist()]


def _encode_shared_chunks(
    texts: DataFrame, encoder: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Build a lookup from text hash (``holder``) to its shared chunks' digests and ids (``lent``).

    Chunks are counted by a short fingerprint, and each duplicate is encoded from one text that
    contains it. The digest catches fingerprint and text hash collisions, so they only prevent reuse.
    """

    def extract_chunks(
        batch: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, cuts, offsets = split_into_chunks(batch["text"], chunk_bytes)
        text_hashes = np.repeat(np.asarray(batch["holder"]), np.diff(offsets))
        return (
            _to_string_array(data, cuts),
            text_hashes,
            hash_spans(data, cuts[:-1], cuts[1:]).view(np.int64),
        )

    def fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (extract_chunks(batch)[1:] for batch in batches)

    def encode_assigned_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks, _, fingerprints = extract_chunks(batch)
            indices = pc.index_in(
                batch["given"].flatten(), pa.array(fingerprints)
            ).drop_null()
            chunks = chunks.take(indices)
            fingerprints = fingerprints[np.asarray(indices)]
            yield fingerprints, list(
                map(_hash_chunk, chunks.to_pylist())
            ), encoder.value.many(chunks)

    text_chunks = map_chunks(texts, fingerprint_chunks, "holder long, fingerprint long")
    text_chunks = checkpoint(
        text_chunks.groupBy(*text_chunks.columns).count(), "held-chunks"
    )
    chunk_counts = text_chunks.groupBy("fingerprint").agg(
        expr("min(holder) holder"), expr("sum(count) n")
    )
    assigned_fingerprints = collect_list("fingerprint").alias("given")
    assignments = checkpoint(
        chunk_counts.filter("n > 1").groupBy("holder").agg(assigned_fingerprints),
        "chunk-duties",
    )
    source_texts = _shuffle_join(
        texts.filter(_might_contain_holder(assignments)), assignments, "holder"
    )
    source_texts = source_texts.select("text", "holder", "given").distinct()
    encoded = map_chunks(
        source_texts,
        encode_assigned_chunks,
        "fingerprint long, digest binary, ids binary",
    )
    lookup = _shuffle_join(
        text_chunks, checkpoint(encoded, "shared-chunks"), "fingerprint"
    )
    lookup = lookup.groupBy("holder").agg(
        expr("collect_list(struct(digest, ids)) lent")
    )
    return checkpoint(lookup, "lent-chunks")


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join instead of a broadcast join.

    These lookups grow with the corpus and take far more memory than their file sizes suggest.
    """
    return join_skewed(df, lookup.hint("merge"), key, how)


def _might_contain_holder(df: DataFrame) -> Column:
    """Build a Bloom-style bitmap filter that tests whether ``holder`` may be present in ``df``.

    There are no false negatives, and false positives are rare until the bitmap saturates.
    """
    num_words = min(df.count() + 1, _MAX_FILTER_WORDS)
    word_index = pmod(shiftright("holder", 6), num_words)
    words = df.groupBy(word_index).agg(expr("bit_or(shiftleft(1L, int(holder & 63)))"))
    indices, bits = words.toArrow().columns
    bitmap = np.zeros(num_words, np.int64)
    bitmap[np.asarray(indices, np.int64)] = bits
    bitmap_col = df.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap]})
    ).scalar()
    return (
        bit_get(get(bitmap_col, word_index.cast("int")), expr("int(holder & 63)")) == 1
    )


def _hash_chunk(chunk: str) -> bytes:
    return blake2b(chunk.encode(), digest_size=16).digest()


def _encode_batch(
    texts: pa.Array,
    chunk_bytes: int,
    shared: Mapping[bytes, bytes],
    encoder: PieceEncoder,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each text's token ids, chunk count and number of chunks reused from ``shared``."""
    data, cuts, offsets = split_into_chunks(texts, chunk_bytes)
    chunks = _to_string_array(data, cuts).to_pylist()
    cached_ids = [
        shared.get(_hash_chunk(chunk)) if shared else None for chunk in chunks
    ]
    is_cached = np.array([ids is not None for ids in cached_ids], bool)
    new_ids = iter(encoder.many(_to_string_array(data, cuts).filter(~is_cached)))
    encoded = [
        (chunk, next(new_ids) if ids is None else ids)
        for chunk, ids in zip(chunks, cached_ids)
    ]
    packed = [
        _merge_encoded_chunks(encoded[start:end], encoder.one)
        for start, end in pairwise(offsets)
    ]
    id_offsets = lengths_to_offsets([len(ids) // ID_BYTES for ids in packed])
    ids = to_list_array(np.frombuffer(b"".join(packed), np.int32), id_offsets)
    return ids, np.diff(offsets), np.diff(lengths_to_offsets(is_cached)[offsets])


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.large_string())


def _merge_encoded_chunks(
    chunks: Sequence[tuple[str, bytes]], encode: Callable[[str], bytes]
) -> bytearray:
    """Merge ``(chunk, packed ids)`` pairs into the packed ids of the full text.

    Each iteration extends the exact encoding of the prefix by one chunk, re-encoding a window
    around the boundary. At worst the window covers the whole extended prefix, which is always exact.
    """
    text = "".join(chunk for chunk, _ in chunks)
    ids = bytearray()
    cut = 0
    for chunk, chunk_ids in chunks:
        end, overlap = cut + len(chunk), _INITIAL_OVERLAP
        while cut:
            start = _find_break_before(text, cut - overlap)
            stop = _find_break_after(text, cut + overlap, end)
            left, right, window = map(
                encode, (text[start:cut], text[cut:stop], text[start:stop])
            )
            left_matches = ids.endswith(left) and window[:ID_BYTES] == left[:ID_BYTES]
            right_matches = (
                chunk_ids.startswith(right) and window[-ID_BYTES:] == right[-ID_BYTES:]
            )
            if (left_matches or start == 0) and (right_matches or stop == end):
                del ids[len(ids) - len(left) :]
                chunk_ids = window + chunk_ids[len(right) :]
                break
            overlap *= 2
        ids += chunk_ids
        cut = end
    return ids


def _find_break_before(text: str, position: int) -> int:
    position = text.rfind(" ", 0, max(position, 0))
    while position > 0 and text[position + 1].isspace():
        position = text.rfind(" ", 0, position)
    return max(position, 0)


def _find_break_after(text: str, position: int, end: int) -> int:
    match = _SPACE_BEFORE_WORD.search(text, position, end)
    return match.start() if match else end
