"""Group near-duplicate documents using MinHash LSH candidates verified with odd sketches.

A group only needs enough edges to be connected, so no step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. The smallest node in each bucket is its pivot. Each node is verified against at most two of its
   pivots, which connects a large cluster of near-duplicates in linear time.
3. Where many nodes remain unconnected, such as pages sharing a template, :mod:`rare_shingles` prunes
   most pairs losslessly. The few that remain are checked once, whichever bands they share.
4. Buckets that still have unresolved pairs are split into tiles of bounded size, where the
   unresolved nodes are compared with all the others, so every candidate pair is checked.

Every step filters pairs by sketch distance, and every edge is confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tantiem.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    mix64,
    concat_ranges,
    reduce_segments,
)
from tantiem.llm.batches import (
    Columns,
    add_computed_columns,
    checkpoint,
    map_groups,
    sanitise_text,
)
from tantiem.llm.odd_sketches import (
    SKETCH_ERROR_MARGIN,
    SKETCH_WORDS,
    SimilarityConfig,
    band_keys,
    minhash_samples,
    odd_sketches,
    shingle_sets,
    sketch_distances,
)
from tantiem.llm.rare_shingles import filter_by_rare_shingles
from tantiem.operators.graphs import connected_components
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name

# Approximate number of shingles per tile side. Each node also adds a fixed overhead to the count.
TILE_SHINGLES = 500_000
_NODE_OVERHEAD_SHINGLES = 500
# Buckets with more nodes than this outside their largest component are pre-filtered before tiling.
LARGE_BUCKET_MIN_UNMATCHED = 64

_SIGNATURE_SCHEMA = (
    "n_shingles long, high long, low long, bands array<long>, sketch array<long>"
)


def group_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Groups are connected components of the similarity graph. Each is identified by its smallest
    ``doc_id``, which is the document kept. A text that is null or has no words matches nothing, and
    one shorter than a shingle matches only the same words. Rows with a duplicate ``doc_id`` each
    get a result and are connected through any of their texts, except that a row whose shingle set
    also belongs to a smaller id is grouped with that id only. Rows with a null ``doc_id`` are kept,
    with a null component. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitise_text())
    signatures = add_computed_columns(
        texts, ["text"], partial(_compute_signatures, likeness), _SIGNATURE_SCHEMA
    ).drop("text")
    signatures = checkpoint(signatures, "profiles")
    nodes = (
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
    )
    buckets = checkpoint(_find_shared_buckets(nodes), "buckets")
    sets = checkpoint(_build_shingle_sets(texts, buckets, likeness), "sets")

    members = sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles"))
    labels = _merge_components(
        members.withColumn("label", members.node),
        _find_pivot_edges(buckets, sets, likeness),
    )
    labels = _merge_components(
        labels, _find_remaining_edges(buckets, labels, sets, likeness, tile_shingles)
    )

    component_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    labelled_nodes = nodes.join(
        join_skewed(labels, component_ids, "label"), "node", "left"
    )
    groups = project(
        labelled_nodes, high="high", low="low", first="coalesce(smallest, node)"
    )
    return project(
        join_skewed(signatures, groups, ["high", "low"], "left"),
        doc_id="doc_id",
        n_shingles="n_shingles",
        component_id="if(doc_id IS NULL, NULL, coalesce(first, doc_id))",
        kept="coalesce(doc_id = first, true)",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Rows with a null ``doc_id`` are all kept.

    If several rows share a retained ``doc_id``, only one of them is kept.
    """
    duplicates = group_near_duplicates(documents, likeness).groupBy("doc_id")
    duplicates = duplicates.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicates = checkpoint(
        duplicates.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"), "copies"
    )
    unique_docs = documents.join(duplicates, "doc_id", "anti")
    if (repeated_ids := duplicates.filter("kept")).isEmpty():
        return unique_docs.to(documents.schema)
    deduplicated_docs = documents.join(repeated_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.union(deduplicated_docs).to(documents.schema)


def _compute_signatures(likeness: SimilarityConfig, texts: pa.Array) -> Columns:
    """Compute each text's shingle count, 128-bit set fingerprint (in halves), band keys and sketch."""
    shingles, offsets = shingle_sets(texts, likeness.shingle_words)
    fingerprint_halves = (
        reduce_segments(np.add, hashes, offsets).view(np.int64)
        for hashes in (shingles, mix64(shingles))
    )
    samples = minhash_samples(shingles, offsets)
    bands = band_keys(samples, likeness.band_rows)
    sketches = odd_sketches(samples)
    return np.diff(offsets), *fingerprint_halves, list(bands), list(sketches)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` rows for LSH buckets with more than one node."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return join_skewed(
        members, node_ranges.filter("pivot < last").drop("last"), "bucket"
    )


def _build_shingle_sets(
    texts: DataFrame, buckets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build shingle sets only for nodes that share a bucket, which excludes most of a corpus."""

    def shingle_batch(batch: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(batch, likeness.shingle_words)
        sketches = odd_sketches(minhash_samples(shingles, offsets))
        return (
            np.diff(offsets),
            list(sketches),
            to_list_array(shingles.view(np.int64), offsets),
        )

    candidate_nodes = checkpoint(buckets.select("node").distinct(), "candidates")
    candidate_texts = (
        texts.toDF("node", "text").join(candidate_nodes, "node", "semi").distinct()
    )
    schema = "n_shingles long, sketch array<long>, shingles array<long>"
    return add_computed_columns(candidate_texts, ["text"], shingle_batch, schema).drop(
        "text"
    )


def _find_pivot_edges(
    buckets: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to its smallest and nearest pivots with a similar sketch."""
    pivot_pairs = project(
        buckets.filter("node != pivot"), node="node", partner="pivot"
    ).distinct()
    close_pairs = _within_bits(pivot_pairs, sets, likeness.differing_bits())
    best_pivots = array(
        F.min("partner"), F.min(struct("distance", "partner"))["partner"]
    )
    selected_pairs = close_pairs.groupBy("node").agg(
        explode(array_distinct(best_pivots)).alias("partner")
    )
    return project(
        _verify_pairs(selected_pairs, sets, likeness), one="node", other="partner"
    )


def _within_bits(pairs: DataFrame, sets: DataFrame, bits: int) -> DataFrame:
    hamming_distance = sum(
        expr(f"bit_count(own[{i}] ^ theirs[{i}])") for i in range(SKETCH_WORDS)
    )
    scored_pairs = _join_pair_values(pairs, sets, "sketch").select(
        *pairs.columns, hamming_distance.alias("distance")
    )
    return scored_pairs.filter(scored_pairs.distance <= bits)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    sizes = (
        size(column).cast("long")
        for column in (array_intersect("own", "theirs"), "own", "theirs")
    )
    return _join_pair_values(pairs, sets, "shingles").filter(likeness.holds(*sizes))


def _join_pair_values(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    pairs = join_skewed(pairs, project(sets, node="node", own=column), "node")
    return join_skewed(pairs, project(sets, partner="node", theirs=column), "partner")


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all nodes whose labels are connected by ``edges``."""
    merged = join_skewed(
        labels, connected_components(edges).toDF("label", "new"), "label", "left"
    )
    return checkpoint(
        merged.withColumn("label", coalesce("new", "label")).drop("new"), "labels"
    )


def _find_remaining_edges(
    buckets: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    likeness: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return verified edges between labels. Pairs of nodes ``cleared`` by pre-filtering need no tile."""
    members = join_skewed(buckets, labels, "node")
    component_sizes = members.groupBy("bucket", "label").count().groupBy("bucket")
    unmatched_counts = component_sizes.agg(
        (F.sum("count") - F.max("count")).alias("strays")
    )
    large_buckets = checkpoint(
        unmatched_counts.filter(unmatched_counts.strays > LARGE_BUCKET_MIN_UNMATCHED),
        "crowded",
    )
    edges = []
    flagged_labels = labels.withColumn("cleared", lit(False))
    if not large_buckets.isEmpty():
        large_bucket_nodes = (
            join_skewed(members, large_buckets, "bucket", "semi")
            .select("node", "label")
            .distinct()
        )
        large_bucket_nodes = checkpoint(large_bucket_nodes, "crowd")
        pairs, unresolved_nodes = filter_by_rare_shingles(
            join_skewed(sets, large_bucket_nodes, "node"), likeness
        )
        close_pairs = checkpoint(
            _within_bits(pairs, sets, likeness.differing_bits(SKETCH_ERROR_MARGIN)),
            "close",
        )
        edges.append(_verify_pairs(close_pairs, sets, likeness).select("one", "other"))
        cleared_nodes = project(
            large_bucket_nodes.join(unresolved_nodes, "node", "anti"),
            node="node",
            cleared="true",
        )
        flagged_labels = checkpoint(
            labels.join(cleared_nodes, "node", "left").fillna(False), "cleared"
        )
    tiles = _tiles(join_skewed(buckets, flagged_labels, "node"), tile_shingles)
    return union_by_name([*edges, _find_tile_edges(tiles, sets, likeness)])


def _tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each unresolved bucket into a grid, with probes as rows and all its nodes as columns.

    Every unresolved pair includes a node outside the bucket's largest component and a node that is
    not ``cleared``. Whichever of these two sets has the lower total weight is the ``probe`` side.
    """
    weight = col("n_shingles") + _NODE_OVERHEAD_SHINGLES
    components = members.groupBy("bucket", "label").agg(
        F.sum(weight).alias("weight"),
        F.sum(when(col("cleared"), 0).otherwise(weight)).alias("uncleared"),
    )
    unmatched_weight = F.sum("weight") - F.max("weight")
    uncleared_weight = F.sum("uncleared")
    grids = components.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        (unmatched_weight <= uncleared_weight).alias("by_strays"),
        ceil(least(unmatched_weight, uncleared_weight) / tile_shingles).alias("down"),
        ceil(F.sum("weight") / tile_shingles).alias("across"),
    )

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def all_blocks(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    def assign_tile(row: Column, column: Column, probe: bool) -> Column:
        tile = xxhash64("bucket", row, column)
        return struct(tile.alias("tile"), lit(probe).alias("probe"))

    target_tiles = transform(
        all_blocks("down"), lambda row: assign_tile(row, hash_to_block("across"), False)
    )
    probe_tiles = transform(
        all_blocks("across"),
        lambda column: assign_tile(hash_to_block("down"), column, True),
    )
    is_probe = expr("if(by_strays, label != largest, NOT cleared)")
    assignments = when(is_probe, concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    unresolved_members = join_skewed(members, grids.filter("down > 0"), "bucket")
    return unresolved_members.select("node", "label", inline(assignments))


def _find_tile_edges(
    tiles: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges between labels, joining full sets only to nodes that pass the sketch filter."""
    with_sketches = join_skewed(tiles, sets.select("node", "sketch"), "node")
    schema = "tile long, probe boolean, node long, label long"
    candidates = map_groups(
        with_sketches, "tile", partial(_find_candidate_nodes, likeness), schema
    )
    with_shingles = join_skewed(candidates, sets, "node")
    return map_groups(
        with_shingles,
        "tile",
        partial(_find_spanning_edges, likeness),
        "one long, other long",
    )


def _find_candidate_pairs(
    likeness: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return a tile's probe and target row indices, and a mask of the pairs that could be new edges."""
    is_probe = np.asarray(tile["probe"])
    labels = np.asarray(tile["label"])
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    sketches = from_list_array(tile["sketch"])[0].reshape(-1, SKETCH_WORDS)
    is_close = sketch_distances(
        sketches[probes], sketches[targets]
    ) <= likeness.differing_bits(SKETCH_ERROR_MARGIN)
    return probes, targets, is_close & (labels[probes, None] != labels[targets])


def _find_candidate_nodes(likeness: SimilarityConfig, tile: pa.Table) -> Columns:
    probes, targets, candidate_mask = _find_candidate_pairs(likeness, tile)
    rows = np.concatenate(
        [probes[candidate_mask.any(axis=1)], targets[candidate_mask.any(axis=0)]]
    )
    return [np.asarray(tile[name])[rows] for name in ("tile", "probe", "node", "label")]


def _find_spanning_edges(likeness: SimilarityConfig, tile: pa.Table) -> Columns:
    """Return the edges of a spanning forest over the labels connected by the tile's similar pairs."""
    probes, targets, candidate_mask = _find_candidate_pairs(likeness, tile)
    shingles, offsets = from_list_array(tile["shingles"])
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    labels = np.asarray(tile["label"]).copy()
    sizes = np.diff(offsets)
    probe_by_shingle = np.full(len(unique_shingles), -1)
    src_labels = []
    dst_labels = []
    for probe, is_candidate in zip(probes, candidate_mask):
        candidates = targets[is_candidate & (labels[targets] != labels[probe])]
        probe_by_shingle[shingles[offsets[probe] : offsets[probe + 1]]] = probe
        in_probe = (
            probe_by_shingle[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == probe
        )
        n_shared = reduce_segments(
            np.add, in_probe.astype(np.int64), lengths_to_offsets(sizes[candidates])
        )
        for label in set(
            labels[
                candidates[likeness.holds(n_shared, sizes[probe], sizes[candidates])]
            ]
        ):
            src_labels.append(labels[probe])
            dst_labels.append(label)
            labels[labels == label] = labels[probe]
    return src_labels, dst_labels
