"""Exact hard negative mining for contrastive training, using one cover tree per shard.

A hard negative has a different label from its anchor and scores almost as high as a positive.
Negatives that score higher than the positive are excluded, since they are likely mislabelled.

Candidates are range-partitioned by label, so the search for an anchor's positives only touches
shards that contain its label. Each search shuffles and loads every tree once, then streams the
anchors through it in blocks. Negatives can be in any shard, so an anchor is sent to every shard
that contains a different label; how much of each is pruned depends on how clustered the vectors are.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tantiem.llm.arrays import from_list_array, segment_ids, concat_ranges
from tantiem.llm.batches import Columns, checkpoint, iter_sorted_groups, map_batches
from tantiem.llm.cover_tree import HIGHEST, LOWEST, TopK, CoverTree, build_tree
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_by_name

QUANTISATION_SCALE = 256
# Assumes eight bytes per component. A task needs about five times this much memory to build a tree.
SHARD_BYTES = 48 * 2**20

_ANCHORS_PER_BLOCK = 256
_INDEX_SCHEMA = "dimensions int, first_label long, last_label long, tree binary"
_SEARCH_RESULT_SCHEMA = "anchor long, slot int, found_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting each anchor's positives and negatives.

    Attributes:
        positives: number of top-scoring rows with the anchor's label, excluding the anchor.
        negatives: number of top-scoring rows with a different label, per positive.
        least_percent: minimum score of a negative, as a percentage of the positive's score.
        most_percent: maximum score of a negative, as a percentage of the positive's score.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    scale: int = QUANTISATION_SCALE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    ``embeddings`` must have ``vec_id``, an integer ``label`` and ``embedding``. Other columns are
    only used to evaluate ``is_anchor``. Each component x is quantised to floor(scale * x), a score
    is the exact inner product with the anchor, and ties go to the smaller id.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or
    if its squared norm after scaling reaches 2**62, which is close to overflowing a long. Only
    vectors of the same dimension are compared. Duplicate rows count separately, both as anchors and
    as candidates, but an anchor is never matched to a row with its own id. Anchors without
    positives and positives without negatives produce no rows. Empty input gives an empty result.
    """
    quantised_df = checkpoint(
        _quantise_embeddings(embeddings, is_anchor, scale), "quantised"
    )
    index_df = _build_index(quantised_df, shard_bytes)
    anchors_df = quantised_df.filter("is_anchor").withColumnRenamed("row", "anchor")

    unbounded_range = {
        "lows": array(lit(int(LOWEST))),
        "highs": array(lit(int(HIGHEST))),
    }
    matches_df = _search_index(
        index_df,
        anchors_df.withColumns(unbounded_range),
        config.positives,
        same_label=True,
    )
    positives_df = matches_df.selectExpr(
        "anchor",
        "rank - 1 AS slot",
        "found_id AS positive_id",
        "score AS positive_score",
    )
    positives_df = checkpoint(positives_df, "positives")

    def scale_scores(percent: int, rounding_func: str) -> Column:
        scaled_sql = f"CAST(score AS decimal(22,0)) * {percent:d} / 100"
        return expr(
            f"transform(scores, score -> CAST({rounding_func}({scaled_sql}) AS long))"
        )

    scores = sort_array(collect_list("positive_score"), asc=False).alias("scores")
    score_ranges_df = anchors_df.join(
        positives_df.groupBy("anchor").agg(scores), "anchor"
    ).withColumns(
        {
            "lows": scale_scores(config.least_percent, "ceil"),
            "highs": scale_scores(config.most_percent, "floor"),
        }
    )
    negatives_df = _search_index(
        index_df, score_ranges_df, config.negatives, same_label=False
    )
    pairs_df = positives_df.join(anchors_df.select("anchor", "vec_id"), "anchor")
    return negatives_df.join(pairs_df, ["anchor", "slot"]).selectExpr(
        "vec_id AS anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This check also rejects vectors with a null, infinite or NaN component.
    is_in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid_df = embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_in_range)
    return valid_df.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        col("label").cast("long"),
        size("embedding").alias("dimensions"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _build_index(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return one row per ``shard`` with its tree and label range. A label can span several shards."""
    total_bytes = df.agg(F.sum((df.dimensions + 2) * 8)).first()[0] or 0
    # Leave headroom in each partition, since sampled range boundaries are slightly uneven.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        5 * total_bytes // (4 * shard_bytes),
    )
    sorted_df = df.repartitionByRange(
        num_partitions, "dimensions", "label", xxhash64("row")
    )
    sorted_df = sorted_df.sortWithinPartitions("dimensions", "label")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _split_into_shards(batches, shard_bytes):
            ids = np.asarray(shard["vec_id"])
            labels = np.asarray(shard["label"])
            tree, order = build_tree(_downcast_vectors(_to_matrix(shard)))
            buffer = io.BytesIO()
            np.savez(buffer, ids=ids[order], labels=labels[order], **vars(tree))
            yield [tree.points.shape[1]], labels[:1], labels[-1:], [buffer.getvalue()]

    trees_df = map_batches(
        sorted_df.drop("row", "is_anchor"), build_trees, _INDEX_SCHEMA
    )
    return checkpoint(
        trees_df.withColumn("shard", monotonically_increasing_id()), "cover-trees"
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split a partition into shards whenever the vector dimension changes or a shard is full."""
    for dimensions, group_batches in iter_sorted_groups(batches, "dimensions"):
        max_rows, pending = max(shard_bytes // ((dimensions + 2) * 8), 1), []
        for batch in group_batches:
            table = pa.Table.from_batches([*pending, batch])
            full_shard_rows = len(table) // max_rows * max_rows
            yield from (
                table.slice(offset, max_rows)
                for offset in range(0, full_shard_rows, max_rows)
            )
            pending = list(filter(len, table.slice(full_shard_rows).to_batches()))
        if pending:
            yield pa.Table.from_batches(pending)


def _search_index(
    index_df: DataFrame, anchors_df: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` matches per anchor and ``slot``, a score range in ``lows`` and ``highs``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            shard = None
            for batch in shard_batches:
                if shard is None:
                    shard = _Shard(batch["tree"][0].as_py())
                    batch = batch.slice(1)
                for offset in range(0, len(batch), _ANCHORS_PER_BLOCK):
                    yield shard.search(
                        batch.slice(offset, _ANCHORS_PER_BLOCK), k, same_label
                    )

    has_same_label = "label BETWEEN first_label AND last_label"
    has_other_label = "label != first_label OR label != last_label"
    probes_df = join_skewed(anchors_df, index_df.drop("tree"), "dimensions")
    probes_df = probes_df.filter(has_same_label if same_label else has_other_label)
    probes_df = probes_df.select(
        "shard", "anchor", "vec_id", "label", "vector", "lows", "highs"
    )
    combined_df = union_by_name([index_df.select("shard", "tree"), probes_df])
    combined_df = combined_df.repartition(max(index_df.count(), 1), "shard")
    combined_df = combined_df.sortWithinPartitions("shard", asc_nulls_first("anchor"))
    rank_window = Window.partitionBy("anchor", "slot").orderBy(
        desc("score"), "found_id"
    )
    matches_df = map_batches(combined_df, search_partition, _SEARCH_RESULT_SCHEMA)
    return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


class _Shard:
    """A deserialised cover tree with the ids and labels of its points."""

    def __init__(self, serialised: bytes) -> None:
        arrays = np.load(io.BytesIO(serialised))
        self._ids = arrays["ids"]
        self._labels = arrays["labels"]
        self._tree = CoverTree(*(arrays[field.name] for field in fields(CoverTree)))

    def search(self, block: pa.RecordBatch, k: int, same_label: bool) -> Columns:
        (lows, offsets), (highs, _) = from_list_array(block["lows"]), from_list_array(
            block["highs"]
        )
        row_idx = segment_ids(np.diff(offsets))
        slots = concat_ranges(0, np.diff(offsets))
        anchors, ids, labels = (
            np.asarray(block[name])[row_idx] for name in ("anchor", "vec_id", "label")
        )

        def is_eligible(queries: np.ndarray, points: slice) -> np.ndarray:
            label_mask = (labels[queries, None] == self._labels[points]) == same_label
            return label_mask & (ids[queries, None] != self._ids[points])

        top_k = TopK(len(row_idx), k, self._ids)
        self._tree.search(_to_matrix(block)[row_idx], lows, highs, top_k, is_eligible)
        query_idx, rank_idx = np.nonzero(top_k.scores > LOWEST)
        return (
            anchors[query_idx],
            slots[query_idx],
            top_k.ids[query_idx, rank_idx],
            top_k.scores[query_idx, rank_idx],
        )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values, offsets = from_list_array(rows["vector"])
    return values.reshape(len(rows), offsets[1])


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1))
