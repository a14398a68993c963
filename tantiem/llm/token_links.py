"""Co-occurrence counts for the aligned token ids of two tokenizers, and per-text link scores.

Within an :mod:`alignment` group, every A token is linked to every B token. The id pairs are heavily
skewed: a few occur in nearly all documents and most are rare. Tasks therefore pre-aggregate counts
before the shuffle, look up the most frequent pairs in a bounded broadcast table, and join the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    struct,
)

from tantiem.llm.alignment import TAG_BITS, TAG_MASK
from tantiem.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    change_mask,
    segment_ids,
    concat_ranges,
    reduce_segments,
)
from tantiem.llm.batches import (
    Columns,
    add_computed_columns,
    checkpoint,
    map_chunks,
    broadcast_with_code,
)
from tantiem.llm.texts import utf8_bytes
from tantiem.operators.joins import join_skewed

# At 17 bytes per pair, the broadcast table takes at most 34 MiB per task.
MAX_COMMON_PAIRS = 2**21

# Two token ids and the text's index within its batch are packed into one 64-bit key.
_ID_BITS = 21
_ID_MASK = 2**_ID_BITS - 1
_MAX_BUFFERED_PAIRS = 2**21
# When two tokenizers stay misaligned through a long repetition, one group has many tokens but few
# distinct ids. A side (a group's A or B tokens) longer than this is deduplicated before linking.
_LONG_SIDE_THRESHOLD = 8

_RARE_FIELDS = ("a_id", "b_id", "links")
_SCORE_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<a_id: int, b_id: int, links: long>>"
)


class _LinkCounts(NamedTuple):
    """Link counts per id pair and text, sorted by pair."""

    pairs: np.ndarray
    texts: np.ndarray
    links: np.ndarray


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each ``a_id`` and ``b_id`` pair.

    ``is_best`` flags the pairs with the highest count for their A id, including ties. These pairs
    map one vocabulary to the other. Every row of ``aligned_df`` counts as a document, including
    duplicates, and rows without tokens contribute nothing. Ids must be below 2**21.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            buffer.append(
                np.unique(_extract_links(batch.column(0)).pairs, return_counts=True)
            )
            if sum(len(pairs) for pairs, _ in buffer) > _MAX_BUFFERED_PAIRS:
                buffer = [_merge_pair_counts(buffer)]
                if len(buffer[0][0]) > _MAX_BUFFERED_PAIRS // 2:
                    yield _unpack_pairs(*buffer.pop())
        if buffer:
            yield _unpack_pairs(*_merge_pair_counts(buffer))

    partial_df = map_chunks(
        aligned_df.select("packed_groups"),
        count_partition,
        "a_id int, b_id int, count long",
    )
    counts_df = partial_df.groupBy("a_id", "b_id").agg(
        F.sum("count").alias("documents")
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", counts_df.documents == max_documents)


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Replace ``packed_groups`` with the link scores ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the sum
    of the document counts over all links. ``counts_df`` is the output of :func:`count_links` for
    this or another corpus; missing pairs count as 0. Up to ``max_common_pairs`` of its most frequent
    pairs are broadcast and the rest are joined, so the limit does not affect the result. Rows
    without tokens score zero. Existing columns with the output names are overwritten.
    """
    counts_df = checkpoint(counts_df, "link-counts")
    broadcast_pairs = broadcast_with_code(
        aligned_df.sparkSession, _collect_top_pairs(counts_df, max_common_pairs)
    )

    def score_batch(packed: pa.Array) -> Columns:
        top_pairs, doc_counts, is_best = broadcast_pairs.value
        pairs, text_idx, link_counts = _extract_links(packed)
        positions = np.searchsorted(top_pairs, pairs)
        is_common = top_pairs[positions] == pairs
        totals = np.zeros((2, len(packed)), np.int64)
        for total, values in zip(totals, (is_best, doc_counts)):
            np.add.at(total, text_idx, link_counts * is_common * values[positions])
        rare_idx = np.flatnonzero(~is_common)
        rare_idx = rare_idx[np.argsort(text_idx[rare_idx])]
        entries = pa.StructArray.from_arrays(
            _unpack_pairs(pairs[rare_idx], link_counts[rare_idx]), _RARE_FIELDS
        )
        return *totals, to_list_array(
            entries, np.searchsorted(text_idx[rare_idx], np.arange(len(packed) + 1))
        )

    passthrough_cols = struct("*").dropFields("packed_groups", "n_best", "count_sum")
    df = aligned_df.select(passthrough_cols.alias("others"), "packed_groups")
    df = add_computed_columns(df, ["packed_groups"], score_batch, _SCORE_SCHEMA).drop(
        "packed_groups"
    )
    df = checkpoint(df.withColumn("row", monotonically_increasing_id()), "link-scores")
    rare_df = join_skewed(df.select("row", inline("rare")), counts_df, ["a_id", "b_id"])
    rare_totals_df = rare_df.groupBy("row").agg(
        expr("sum(links) FILTER (WHERE is_best) AS more_best"),
        expr("sum(links * documents) AS more_counts"),
    )
    return df.join(rare_totals_df, "row", "left").selectExpr(
        "others.*",
        "n_best + zeroifnull(more_best) AS n_best",
        "count_sum + zeroifnull(more_counts) AS count_sum",
    )


def _collect_top_pairs(
    counts_df: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect sorted top pairs, document counts and ``is_best`` flags, ending in a max sentinel."""
    # Use a histogram, as orderBy().limit() would send max_pairs rows from every task to a single one.
    bucket = floor(log2("documents") * 8)
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    buckets, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    table = counts_df.filter(
        bucket.isin(buckets[np.cumsum(sizes) <= max_pairs].tolist())
    ).toArrow()
    pairs = np.asarray(table["a_id"], np.int64) << _ID_BITS | np.asarray(
        table["b_id"], np.int64
    )
    order = np.argsort(pairs)
    return (
        np.append(pairs[order], np.iinfo(np.int64).max),
        np.append(np.asarray(table["documents"], np.int64)[order], 0),
        np.append(np.asarray(table["is_best"], bool)[order], False),
    )


def _extract_links(packed_groups: pa.Array) -> _LinkCounts:
    data, byte_offsets = utf8_bytes(packed_groups.fill_null(b""))
    packed = data.view(np.int32)
    side_offsets = np.append(0, np.flatnonzero((packed & TAG_MASK) > 0) + 1)
    text_idx = segment_ids(
        np.diff(np.searchsorted(side_offsets, byte_offsets // packed.itemsize)) // 2
    )
    ids, multiplicities, side_offsets = _deduplicate_ids(
        packed >> TAG_BITS, side_offsets
    )

    a_counts, b_counts = np.diff(side_offsets).reshape(-1, 2).T
    group_idx = segment_ids(a_counts)
    a_idx = concat_ranges(side_offsets[:-1:2], a_counts)
    fanout = b_counts.take(group_idx)
    b_idx = concat_ranges(side_offsets[1::2].take(group_idx), fanout)
    keys = np.repeat(ids.take(a_idx) << 2 * _ID_BITS | text_idx.take(group_idx), fanout)
    keys |= ids.take(b_idx) << _ID_BITS
    unique_keys, link_counts = np.unique(keys, return_counts=True)
    if multiplicities is not None:
        weights = np.repeat(multiplicities.take(a_idx), fanout) * multiplicities.take(
            b_idx
        )
        repeated_idx = np.flatnonzero(weights > 1)
        np.add.at(
            link_counts,
            np.searchsorted(unique_keys, keys[repeated_idx]),
            weights[repeated_idx] - 1,
        )
    return _LinkCounts(unique_keys >> _ID_BITS, unique_keys & _ID_MASK, link_counts)


def _deduplicate_ids(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Deduplicate ids within long sides, returning the ids, their multiplicities and new offsets."""
    ids = ids.astype(np.int64)
    lengths = np.diff(offsets)
    long_sides = np.flatnonzero(lengths > _LONG_SIDE_THRESHOLD)
    positions = concat_ranges(offsets[long_sides], lengths[long_sides])
    keys = segment_ids(lengths[long_sides]) << _ID_BITS | ids[positions]
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    if len(first_idx) == len(positions):
        return ids, None, offsets
    multiplicities = np.ones(len(ids), np.int64)
    multiplicities[positions] = 0
    multiplicities[positions[first_idx]] = counts
    keep_mask = multiplicities > 0
    return (
        ids[keep_mask],
        multiplicities[keep_mask],
        lengths_to_offsets(keep_mask)[offsets],
    )


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(pairs, kind="stable")
    run_starts = np.flatnonzero(change_mask(pairs[order]))
    return pairs[order[run_starts]], reduce_segments(
        np.add, counts[order], np.append(run_starts, len(order))
    )


def _unpack_pairs(pairs: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return [
        (pairs >> _ID_BITS).astype(np.int32),
        (pairs & _ID_MASK).astype(np.int32),
        counts,
    ]
