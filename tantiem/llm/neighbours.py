"""Approximate nearest neighbour search by Euclidean distance, with one small-world graph per shard.

Rows are hash-partitioned by id and embedding into shards of bounded size, so a frequent vector is
spread evenly across shards and is a single node within each. The index is an ordinary table with
one row per node, so it can be persisted and reused. A search shuffles and loads each shard once,
streams all queries through it in blocks, and merges the results by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tantiem.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
)
from tantiem.llm.batches import (
    Columns,
    checkpoint,
    iter_sorted_groups,
    map_batches,
    map_groups,
)
from tantiem.llm.small_world import SmallWorldIndex
from tantiem.operators.shape import union_by_name

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096

DEGREE = 24
BUILD_BEAM = 96
SEARCH_BEAM = 192

_INDEX_SCHEMA = "shard long, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"


def build_index(
    vectors_df: DataFrame,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with one row per ``shard`` and ``node``.

    ``neighbours`` is a flat array: ``2 * degree`` slots for the base layer, then ``degree`` for each
    higher layer the node is on. Rows are dropped if the id is null, or if the vector is null, empty
    or zero or contains a null or non-finite value. Duplicate rows are indexed once. Vectors of
    different dimensions get separate graphs. Other columns are ignored.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most the beam")
    valid_df = _filter_valid_vectors(vectors_df)
    shard = pmod(
        xxhash64("vec_id", "embedding"), lit(valid_df.count() // shard_rows + 1)
    )
    sharded_df = valid_df.withColumn("shard", shard).withColumn("graph", _graph())
    index_df = map_groups(
        sharded_df, "graph", partial(_build_shard, degree, beam), _INDEX_SCHEMA
    )
    return checkpoint(index_df.withColumn("degree", lit(degree)), "index")


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    beam: int = SEARCH_BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same columns and validation rules as indexed rows. A query never matches its
    own id. The score is the exact distance in double precision, with ties broken by the smaller
    ``vec_id``. A query with fewer than ``k`` candidates returns them all, and one with none returns
    no rows. Different vectors with the same id are separate candidates, but as queries they share
    one ranking.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group_batches in iter_sorted_groups(batches, "graph"):
            node_batches, shard = [], None
            for batch in group_batches:
                if n_nodes := len(batch) - batch["node"].null_count:
                    node_batches.append(batch.slice(0, n_nodes))
                for start in (
                    range(n_nodes, len(batch), block_queries) if node_batches else ()
                ):
                    shard = shard or _Shard(pa.Table.from_batches(node_batches))
                    yield shard.search(
                        batch.slice(start, block_queries), k, max(beam, k + 1)
                    )

    n_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    combined_df = union_by_name(
        [
            index_df,
            _filter_valid_vectors(queries_df).withColumn(
                "shard", _explode_range(n_shards)
            ),
        ]
    )
    partitioned_df = combined_df.withColumn("graph", _graph()).repartition("graph")
    partitioned_df = partitioned_df.sortWithinPartitions(
        "graph", asc_nulls_last("node")
    )
    candidates_df = map_batches(
        partitioned_df, search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return typed_df.filter(
        typed_df.vec_id.isNotNull() & is_finite & is_nonzero
    ).distinct()


def _graph() -> Column:
    return xxhash64("shard", size("embedding"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_list_array(rows["embedding"])[0].reshape(len(rows), -1)


def _standardise_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors so the shard's typical magnitude is 1, then cast to float32."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip((vectors - centre) / scale, -1e15, 1e15).astype(np.float32)


def _build_shard(degree: int, beam: int, rows: pa.Table) -> Columns:
    """Build one shard's graph. Row order does not affect it, so task retries are deterministic."""
    unique_vectors, inverse = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse]
    layers = SmallWorldIndex.build(
        _standardise_vectors(vectors, vectors), degree, beam
    ).layers
    nodes = np.arange(len(vectors))
    ids = np.asarray(rows["vec_id"])
    return (
        np.repeat(rows["shard"][0].as_py(), len(nodes)),
        nodes,
        to_list_array(
            ids[np.lexsort((ids, row_to_node))],
            lengths_to_offsets(np.bincount(row_to_node)),
        ),
        list(vectors),
        [
            np.concatenate([layer[node] for layer in layers if node < len(layer)])
            for node in nodes
        ],
    )


class _Shard:
    """A single graph of the index, loaded from its rows sorted by node."""

    def __init__(self, nodes: pa.Table) -> None:
        self._vectors = _to_matrix(nodes)
        self._graph = SmallWorldIndex(
            _standardise_vectors(self._vectors, self._vectors), _unpack_layers(nodes)
        )
        self._ids, self._id_bounds = from_list_array(nodes["vec_ids"])

    def search(self, queries: pa.RecordBatch, k: int, beam: int) -> Columns:
        vectors = self._vectors
        query_vectors = _to_matrix(queries)
        # A node's ids are sorted, so only the first k + 1 can reach the top k.
        id_counts = np.minimum(np.diff(self._id_bounds), k + 1)
        results = []
        neighbours = self._graph.search(
            _standardise_vectors(query_vectors, vectors), beam
        )
        for query_id, query_vector, nodes in zip(
            queries["vec_id"].to_pylist(), query_vectors, neighbours
        ):
            nodes = nodes[nodes >= 0]
            scores = np.repeat(
                np.sqrt(np.square(vectors[nodes] - query_vector).sum(axis=1)),
                id_counts[nodes],
            )
            candidates = self._ids[
                concat_ranges(self._id_bounds[nodes], id_counts[nodes])
            ]
            order = np.lexsort((candidates, scores))
            top_k = order[candidates[order] != query_id][:k]
            results.append(
                (np.repeat(query_id, len(top_k)), candidates[top_k], scores[top_k])
            )
        return [np.concatenate(column) for column in zip(*results)]


def _unpack_layers(nodes: pa.Table) -> list[np.ndarray]:
    neighbours, offsets = from_list_array(nodes["neighbours"])
    degree = nodes["degree"][0].as_py()
    lengths = np.diff(offsets)
    slots_by_layer = np.split(
        np.arange(lengths[0]), range(2 * degree, lengths[0], degree)
    )
    return [
        neighbours[offsets[:-1][lengths > slots[0], None] + slots]
        for slots in slots_by_layer
    ]
