"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order's maximum-likelihood estimate is interpolated with the next lower order's probability,
down to a uniform distribution. The interpolation weight depends on the context count, bucketed by
powers of two. Weights are fitted by expectation-maximisation (EM) on leave-one-out counts: each
training document is removed from the counts in turn and predicted from all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tantiem.llm.arrays import lengths_to_offsets, segment_ids
from tantiem.llm.batches import Columns, checkpoint, map_chunks
from tantiem.llm.ngram_counts import Block, NgramCounts, TrainingSize, lag_tokens

EM_STEPS = 12

_NUM_BUCKETS = 64
# Tokens per slice in the E-step, sized to fit in the CPU cache.
_SLICE_SIZE = 2**14
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def fit_interpolation_weights(counts: NgramCounts, steps: int = EM_STEPS) -> np.ndarray:
    """Fit the interpolation weights with EM, indexed by n-gram order and context-count bucket.

    Unseen contexts have weight 0. Buckets with no held-out tokens keep the initial weight of 0.5.
    """
    size, order = counts.size, counts.order

    def compute_held_out_counts(block: Block) -> Columns:
        held_out_counts = [
            block.counts(n) - _count_within_document(block, n)
            for n in range(1, order + 1)
        ]
        train_counts = np.compress(
            np.repeat(block.learned, block.lengths), held_out_counts, axis=1
        )
        return [_pack_byte_shuffled(train_counts, size)], [block.lengths[block.learned]]

    held_out_df = counts.map_blocks(
        compute_held_out_counts, "others binary, lengths array<long>"
    )
    held_out_df = checkpoint(held_out_df.filter("size(lengths) > 0"), "held-out-counts")
    weights = np.full((order, _NUM_BUCKETS), 0.5) * (np.arange(_NUM_BUCKETS) > 0)
    for _ in range(steps):
        e_step = partial(_compute_expected_counts, weights.copy(), size)
        expected_df = map_chunks(
            held_out_df, e_step, "level int, bucket int, used double, reached double"
        )
        totals_df = (
            expected_df.filter("bucket > 0")
            .groupBy("level", "bucket")
            .sum("used", "reached")
        )
        for level, bucket, used, reached in totals_df.collect():
            weights[level, bucket] = (used + 0.5) / (reached + 1)
    return weights


def score_documents(counts: NgramCounts, weights: np.ndarray) -> DataFrame:
    """Return one row per training or held-out row, with its log10 probability as ``score``.

    ``base_score`` comes from a unigram model with add-one smoothing. ``n_known`` is how many of the
    row's ``n_tokens`` occur among the ``train_tokens``, and ``held_out`` marks rows excluded from
    training. All out-of-vocabulary words share one vocabulary entry. A null or empty text has only
    its end token, and with no training data every score is 0. A null ``doc_id`` is passed through,
    and other columns are ignored.
    """
    size, order = counts.size, counts.order

    def score_block(block: Block) -> Columns:
        ngram_counts = [block.counts(n) for n in range(1, order + 1)]
        base_probs = (ngram_counts[0] + 1) / (size.tokens + size.vocabulary + 1)
        model_probs = _interpolate(
            weights,
            size,
            *_compute_estimates(
                block.starts, ngram_counts, size.tokens, size.documents
            ),
        )[-1]
        per_token = (
            np.sign(ngram_counts[0]),
            np.log10(base_probs),
            np.log10(model_probs),
        )
        n_known, *scores = (
            np.add.reduceat(values, block.starts) for values in per_token
        )
        train_tokens = np.full(len(block.starts), size.tokens)
        return (
            block.doc_ids,
            ~block.learned,
            block.lengths,
            n_known,
            train_tokens,
            *scores,
        )

    scores_df = counts.map_blocks(score_block, _SCORES_SCHEMA)
    return scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _compute_estimates(
    starts: np.ndarray,
    counts: list[np.ndarray],
    n_tokens: np.ndarray | int,
    n_documents: int,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each token's maximum-likelihood estimate and context-count bucket, per order.

    The context count is the count of the (n-1)-gram at the previous token. The empty context uses
    a single bucket, regardless of the number of tokens.
    """
    contexts = [
        n_tokens,
        *(lag_tokens(lower_order, starts, n_documents) for lower_order in counts[:-1]),
    ]
    estimates = [
        count / np.maximum(context, 1) for count, context in zip(counts, contexts)
    ]
    return estimates, [
        np.sign(n_tokens),
        *(np.frexp(context)[1] for context in contexts[1:]),
    ]


def _count_within_document(block: Block, n: int) -> np.ndarray:
    doc_ngram_keys = block.ngrams(n).view(np.int64) + segment_ids(block.lengths)
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _pack_byte_shuffled(counts: np.ndarray, size: TrainingSize) -> bytes:
    """Byte-shuffle and compress counts. Grouping bytes by significance makes most compress well."""
    downcast = counts.astype(np.min_scalar_type(size.tokens)).reshape(-1, 1)
    return pa.compress(downcast.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _iter_held_out_estimates(
    row: dict, size: TrainingSize, order: int
) -> Iterator[tuple[list, list]]:
    """Unpack a block's held-out counts and yield their estimates and buckets in slices."""
    lengths = np.array(row["lengths"])
    dtype = np.min_scalar_type(size.tokens)
    byte_planes = pa.decompress(
        row["others"], dtype.itemsize * order * lengths.sum(), "zstd"
    )
    count_bytes = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1), 1
    ).ravel()
    n_tokens = np.repeat(size.tokens - lengths, lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    estimates, buckets = _compute_estimates(
        starts,
        list(count_bytes.view(dtype).reshape(order, -1)),
        n_tokens,
        size.documents - 1,
    )
    for span in (
        slice(start, start + _SLICE_SIZE)
        for start in range(0, len(n_tokens), _SLICE_SIZE)
    ):
        yield [values[span] for values in estimates], [
            values[span].astype(int) for values in buckets
        ]


def _interpolate(
    weights: np.ndarray, size: TrainingSize, estimates, buckets
) -> list[np.ndarray]:
    """Return each token's interpolated probability under the model truncated at each order."""
    probs = [1 / (size.vocabulary + 1)]
    for bucket_weights, estimate, bucket in zip(weights, estimates, buckets):
        probs.append(probs[-1] + bucket_weights.take(bucket) * (estimate - probs[-1]))
    return probs[1:]


def _compute_expected_counts(
    weights: np.ndarray, size: TrainingSize, pieces: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run the E-step: yield expected counts of held-out tokens that use or reach each order and bucket."""
    used, reached = np.zeros((2, *weights.shape))
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in pieces for i in range(len(batch))
    )
    chunks = (
        chunk
        for row in rows
        for chunk in _iter_held_out_estimates(row, size, len(weights))
    )
    for estimates, buckets in chunks:
        probs = _interpolate(weights, size, estimates, buckets)
        backoff_factor = 1 / probs[-1]
        for level, bucket in reversed(list(enumerate(buckets))):
            weight = weights[level].take(bucket)
            used[level] += np.bincount(
                bucket, backoff_factor * weight * estimates[level], _NUM_BUCKETS
            )
            reached[level] += np.bincount(
                bucket, backoff_factor * probs[level], _NUM_BUCKETS
            )
            backoff_factor *= 1 - weight
    indices = np.nonzero(reached)
    yield *indices, used[indices], reached[indices]
