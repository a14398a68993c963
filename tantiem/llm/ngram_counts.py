"""Count all n-grams in a corpus and join each count back to the positions where it occurs.

The counts grow with the corpus and are never broadcast or pruned. The corpus is checkpointed once
as blocks of token ids. For each order, every block pre-aggregates its n-grams, shuffles the partial
counts to hash-partitioned shards, and receives the global totals. A frequent n-gram therefore
produces one entry per block rather than a hot key, and both block and shard sizes are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tantiem.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    change_mask,
    from_list_array,
    mix64,
)
from tantiem.llm.batches import (
    Columns,
    checkpoint,
    map_groups,
    map_chunks,
    sanitise_text,
)
from tantiem.llm.texts import hash_words, utf8_bytes
from tantiem.operators.shape import union_by_name

# Target bytes of text per block, and target tokens whose n-grams are aggregated per shard.
BLOCK_BYTES = 4 * 2**20
SHARD_TOKENS = 500_000

_START, _END = mix64(np.array([1, 2], np.uint64))
# The high bits of a hash select the shard; the low 48 bits identify the n-gram within it.
_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
# Counts are serialised as one byte. The few at or above this value go in a separate overflow list.
_OVERFLOW_MARKER = 255

_BLOCK_SCHEMA = (
    "tokens binary, vocabulary binary, doc_ids array<long>, lengths array<long>,"
    " learned array<boolean>, n_tokens long, train_tokens long, train_documents long"
)
_PACKET_SCHEMA = "block long, shard long, small binary, large array<long>"


@dataclass(frozen=True)
class TrainingSize:
    documents: int
    tokens: int
    vocabulary: int


def lag_tokens(values: np.ndarray, starts: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at a document start."""
    lagged = np.roll(values, 1)
    lagged[starts] = fill_value
    return lagged


class Block:
    """Concatenated tokens of several documents, read from a block row and any of its count rows."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        self._rows = rows
        block_idx = pc.index(rows["tokens"].is_valid(), True).as_py()
        self.doc_ids = rows["doc_ids"][block_idx].values
        self.lengths = np.asarray(rows["lengths"][block_idx].values)
        self.learned = np.asarray(rows["learned"][block_idx].values)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        ids = pa.decompress(
            rows["tokens"][block_idx].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        vocabulary = np.frombuffer(rows["vocabulary"][block_idx].as_py(), np.uint64)
        self._ngrams = [vocabulary.take(np.frombuffer(ids, np.int32))]

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        while len(self._ngrams) < n:
            self._ngrams.append(
                mix64(
                    lag_tokens(self._ngrams[-1], self.starts, _START) * GOLDEN_RATIO_64
                    + self._ngrams[0]
                )
            )
        return self._ngrams[n - 1]

    def entries(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return deduplicated n-gram hashes sorted by high bits, and each token's index into them.

        Positions are packed into the low bits of the sort key, which is much faster than argsort.
        In rare cases this leaves a duplicate n-gram, whose two entries are summed by its shard.
        """
        ngrams = self.ngrams(n)
        bits = len(ngrams).bit_length()
        sort_keys = ngrams >> bits << bits | np.arange(len(ngrams), dtype=np.uint64)
        order = (np.sort(sort_keys) & (2**bits - 1)).view(np.int64)
        sorted_ngrams = ngrams.take(order)
        inverse = np.empty(len(ngrams), np.int32)
        inverse[order] = (
            np.cumsum(is_first := change_mask(sorted_ngrams), dtype=np.int32) - 1
        )
        return sorted_ngrams[is_first], inverse

    def counts(self, n: int) -> np.ndarray:
        """Return the global training count of the n-gram ending at each token."""
        packets = self._rows.select(["shard", "small", "large"]).filter(
            pc.equal(self._rows["n"], n)
        )
        return _unpack_counts(packets.sort_by("shard")).take(self.entries(n)[1])


@dataclass(frozen=True)
class NgramCounts:
    """A corpus whose ``rows`` hold token blocks and the training counts of all their n-grams."""

    rows: DataFrame
    order: int
    size: TrainingSize

    def map_blocks(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return map_groups(self.rows, "block", lambda group: func(Block(group)), schema)


def count_ngrams(
    documents: DataFrame,
    learn_from: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramCounts:
    """Count all n-grams up to ``order`` in the rows for which ``learn_from`` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text has only the end token. Duplicate rows are counted each time they occur.
    To score additional texts, include them as rows for which ``learn_from`` is false.
    """
    is_training = learn_from.eqNullSafe(True)
    texts = documents.select(
        sanitise_text(), col("doc_id").cast("long"), is_training.alias("learned")
    )
    block_id = monotonically_increasing_id()
    blocks = map_chunks(texts, _pack_blocks, _BLOCK_SCHEMA, block_bytes).withColumn(
        "block", block_id
    )
    blocks = checkpoint(blocks, "blocks")
    n_tokens, *training_sizes = _sum_columns(
        blocks, "n_tokens", "train_documents", "train_tokens"
    )
    n_shards = n_tokens // shard_tokens + 1
    totals = [
        checkpoint(_aggregate_training_counts(blocks, n, n_shards), "totals")
        for n in range(1, order + 1)
    ]
    size = TrainingSize(*training_sizes, *_sum_columns(totals[0], "known"))
    return NgramCounts(union_by_name([blocks, *totals]), order, size)


def _pack_blocks(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, pieces):
        words, offsets = hash_words(batch["text"])
        ids, vocabulary = pd.factorize(
            np.insert(words, offsets[1:], _END), size_hint=2**16
        )
        lengths = np.diff(offsets) + 1
        is_training = np.asarray(batch["learned"])
        packed = (
            pa.compress(ids.astype(np.int32), "zstd", asbytes=True),
            vocabulary.tobytes(),
        )
        doc_metadata = batch["doc_id"].to_pylist(), lengths, is_training
        sizes = len(ids), lengths[is_training].sum(), is_training.sum()
        yield [[value] for value in (*packed, *doc_metadata, *sizes)]


def _aggregate_training_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the global training counts of each block's n-grams, one row per block and shard.

    The ``known`` column sums to the number of distinct n-grams in the training data.
    """

    def emit_partial_counts(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (batch.slice(i, 1) for batch in pieces for i in range(len(batch))):
            block = Block(row)
            hashes, inverse = block.entries(n)
            counts = np.bincount(
                inverse[np.repeat(block.learned, block.lengths)], None, len(hashes)
            )
            shard_ids = ((hashes >> 32) * n_shards >> 32).view(np.int64)
            starts = np.flatnonzero(change_mask(shard_ids))
            offsets = np.append(starts, len(hashes))
            block_ids = np.repeat(row["block"], len(starts))
            keys = np.empty(len(hashes), _KEY_DTYPE)
            keys["low"], keys["high"] = hashes, hashes >> 32
            yield block_ids, shard_ids[starts], *_pack_counts(
                counts, offsets
            ), to_binary_array(keys, offsets)

    def merge_partial_counts(packets: pa.Table) -> Columns:
        data, offsets = utf8_bytes(packets["keys"].combine_chunks())
        keys = data.view(_KEY_DTYPE)
        codes, _ = pd.factorize(keys["high"].astype(np.int64) << 32 | keys["low"])
        totals = np.bincount(codes, _unpack_counts(packets)).astype(np.int64)
        n_distinct = (np.arange(len(packets)) == 0) * np.count_nonzero(totals)
        id_columns = (packets[name].combine_chunks() for name in ("block", "shard"))
        return (
            *id_columns,
            *_pack_counts(totals.take(codes), offsets // _KEY_DTYPE.itemsize),
            n_distinct,
        )

    partial_counts = map_chunks(
        blocks, emit_partial_counts, f"{_PACKET_SCHEMA}, keys binary"
    )
    return map_groups(
        partial_counts, "shard", merge_partial_counts, f"{_PACKET_SCHEMA}, known long"
    ).withColumn("n", lit(n))


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    clipped = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return to_binary_array(clipped, offsets), to_list_array(
        counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
    )


def _unpack_counts(packets: pa.Table) -> np.ndarray:
    counts = utf8_bytes(packets["small"].combine_chunks())[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_list_array(packets["large"])[0]
    return counts


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]
