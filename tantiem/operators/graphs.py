"""Graph operators whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits
recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.storage import materialize

# Groups up to this size are self-joined into member pairs; larger groups use bitmaps.
MAX_PAIRWISE_GROUP_SIZE = 64


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to each ``target`` one or more edges away.

    Uses path doubling: once all paths of up to n hops are known, any longer shortest path of up
    to 2n hops is a path of exactly n hops followed by a known path.
    """
    hops = col("hops")
    paths_df = materialize(edges_df.distinct().withColumn("hops", lit(1)), "paths")
    max_hops = 1
    while not (frontier_df := paths_df.filter(hops == max_hops)).isEmpty():
        prefixes_df = project(frontier_df, source="source", via="target")
        suffixes_df = project(
            paths_df, via="source", target="target", hops=f"hops + {max_hops}"
        )
        extended_df = join_skewed(prefixes_df, suffixes_df, "via").drop("via")
        shortest_df = (
            union_by_name([paths_df, extended_df])
            .groupBy("source", "target")
            .agg(F.min(hops).alias("hops"))
        )
        paths_df = materialize(shortest_df, "paths")
        max_hops = 2 * max_hops
    return paths_df


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    Both are null for a node that is in a cycle or leads into one. Uses pointer jumping: each
    iteration advances a node to its ancestor's current ancestor. If an iteration resolves no
    nodes, only cycles remain.
    """
    state_df = project(
        parents_df, node="node", ancestor="parent", depth="1L", arrived="false"
    )
    prev_unresolved_count = None
    while (unresolved_count := state_df.filter("NOT arrived").count()) not in (
        0,
        prev_unresolved_count,
    ):
        ancestors_df = project(
            state_df, ancestor="node", next="ancestor", more="depth", ends="arrived"
        )
        advanced_df = project(
            join_skewed(
                state_df.filter("NOT arrived"), ancestors_df, "ancestor", "left"
            ),
            node="node",
            ancestor="coalesce(next, ancestor)",
            depth="depth + coalesce(more, 0)",
            arrived="coalesce(ends, true)",
        )
        state_df = materialize(
            union_by_name([state_df.filter("arrived"), advanced_df]), "ancestors"
        )
        prev_unresolved_count = unresolved_count
    return project(
        state_df,
        node="node",
        root="if(arrived, ancestor, NULL)",
        depth="if(arrived, depth, NULL)",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (columns ``one`` and ``other``) with its ``component``.

    The label is one of the component's nodes. Each iteration contracts neighbouring nodes and
    shrinks the graph to a fraction of its size, so the first iteration dominates the total cost.
    """
    mappings = []
    edges_df = materialize(_symmetrize_edges(edges_df), "edges")
    while not edges_df.isEmpty():
        mapping_df = materialize(_choose_merge_targets(edges_df), "merges")
        mappings.append(mapping_df)
        contracted_df = edges_df.filter("one < other")
        for endpoint in ("one", "other"):
            remapped_df = join_skewed(
                contracted_df, mapping_df.withColumnRenamed("node", endpoint), endpoint
            )
            contracted_df = remapped_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges_df = materialize(_symmetrize_edges(contracted_df), "edges")

    labels_df = (
        mappings.pop() if mappings else project(edges_df, node="one", component="other")
    )
    for mapping_df in reversed(mappings):
        joined_df = join_skewed(
            mapping_df, labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = project(
            joined_df, node="node", component="coalesce(final, component)"
        )
    return labels_df


def count_co_members(
    memberships_df: DataFrame, largest_paired: int = MAX_PAIRWISE_GROUP_SIZE
) -> DataFrame:
    """Return, as ``fellows``, the exact number of others sharing a ``team`` with each ``member``.

    ``memberships_df`` must be deduplicated. Groups larger than ``largest_paired`` are encoded as
    64-member bitmaps instead of being self-joined. Members of exactly the same large groups form
    a cohort (the ``circle`` column), and the bitmaps are ORed once per cohort. No bitmap is empty,
    so there are never more bitmaps than pairs.
    """
    sizes_df = memberships_df.groupBy("team").agg(row_count("size"))
    large_groups_df = sizes_df.filter(sizes_df.size > largest_paired)
    if large_groups_df.isEmpty():
        counts_df = (
            _pair_within_groups(memberships_df).groupBy("member").agg(row_count("met"))
        )
    else:
        counts_df = _count_large_group_co_members(
            memberships_df, materialize(large_groups_df, "crowds")
        )
    return project(counts_df, member="member", fellows="met - 1")


def _count_large_group_co_members(
    memberships_df: DataFrame, large_groups_df: DataFrame
) -> DataFrame:
    large_group_members_df = join_skewed(memberships_df, large_groups_df, "team")
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "team")) for seed in range(2)))
    largest_group = expr("max(struct(size, team)).team AS largest")
    cohorts_df = large_group_members_df.groupBy("member").agg(
        fingerprint.alias("circle"), largest_group
    )
    # Number members in order of their largest group; scattered ids would make its bitmaps sparse.
    sort_cols = ["largest", "circle", "member"]
    cohorts_df = cohorts_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    cohorts_df = project(
        materialize(
            cohorts_df.withColumn("number", monotonically_increasing_id()), "circles"
        ),
        member="member",
        circle="circle",
        page="number DIV 64",
        bit="shiftleft(1L, int(number % 64))",
    )
    member_bits_df = join_skewed(large_group_members_df, cohorts_df, "member")
    group_bitmaps_df = member_bits_df.groupBy("team", "page").agg(
        bit_or("bit").alias("roster")
    )
    cohort_groups_df = join_skewed(
        member_bits_df.select("team", "circle").distinct(), group_bitmaps_df, "team"
    )
    cohort_bitmaps_df = cohort_groups_df.groupBy("circle", "page").agg(
        bit_or("roster").alias("company")
    )
    cohort_bitmaps_df = materialize(
        cohort_bitmaps_df.withColumnRenamed("page", "other_page"), "company"
    )
    cohort_counts_df = cohort_bitmaps_df.groupBy("circle").agg(
        F.sum(bit_count("company")).alias("met")
    )

    small_group_members_df = join_skewed(
        memberships_df, large_groups_df, "team", "anti"
    )
    pairs_df = _pair_within_groups(
        join_skewed(small_group_members_df, cohorts_df, "member", "left")
    )
    pairs_df = join_skewed(
        pairs_df, cohort_bitmaps_df, ["circle", "other_page"], "left"
    )
    uncounted_pairs_df = pairs_df.filter("zeroifnull(company & other_bit) = 0")
    partial_counts = [
        join_skewed(cohorts_df, cohort_counts_df, "circle").drop("circle"),
        project(uncounted_pairs_df, member="member", met="1L"),
    ]
    return (
        union_by_name(partial_counts).groupBy("member").agg(F.sum("met").alias("met"))
    )


def _pair_within_groups(df: DataFrame) -> DataFrame:
    """Self-join on ``team`` and return the distinct pairs of rows, including self-pairs."""
    other_df = df.toDF(
        *(name if name == "team" else f"other_{name}" for name in df.columns)
    )
    return df.join(other_df, "team").drop("team").distinct()


def _choose_merge_targets(edges_df: DataFrame) -> DataFrame:
    """Map each node to its grandparent, where a parent is the minimum of a node and its neighbours.

    Nodes are ranked by hash, because a chain of ascending ids would only contract at one end.
    """
    node_rank = xxhash64("one")
    neighbour_rank = xxhash64("other")
    min_node = when(node_rank < neighbour_rank, edges_df.one).otherwise(edges_df.other)
    parents_df = edges_df.groupBy("one").agg(
        min_by(min_node, least(node_rank, neighbour_rank))
    )
    grandparents_df = join_skewed(
        parents_df.toDF("node", "pick"), parents_df.toDF("pick", "component"), "pick"
    )
    return grandparents_df.select("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = "array(struct(one, other), struct(other AS one, one AS other))"
    return (
        edges_df.filter("one != other")
        .selectExpr(f"inline({both_directions})")
        .distinct()
    )
