"""Tests for graph operators on long chains, cycles, hubs and large groups, with BFS as reference."""

import random
from collections import defaultdict, deque

import pytest

from tantiem.operators import graphs
from tantiem.session import temporary_settings
from tests.support import make_df, sorted_rows


def _hop_distances(start, neighbours):
    hops, queue = {}, deque([(start, 0)])
    while queue:
        node, distance = queue.popleft()
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = distance + 1
            queue.append((neighbour, distance + 1))
    return hops


def _adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def test_shortest_paths_handle_chains_cycles_and_shortcuts(spark):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(100, 140)] + [(105, 130)]
    cycles = [
        (200, 200),
        (201, 202),
        (202, 201),
        *((300 + n, 300 + (n + 1) % 8) for n in range(8)),
    ]
    edges = (
        chain + cycles * 2 + [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    )
    neighbours = _adjacency_list(edges)
    expected = [
        (source, target, hops)
        for source in sorted(neighbours)
        for target, hops in sorted(_hop_distances(source, neighbours).items())
    ]
    paths_df = graphs.shortest_paths(make_df(spark, edges, "source long, target long"))
    assert sorted_rows(paths_df) == expected


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 71)}
    hub = dict.fromkeys(range(100, 400), 3)
    cycles = {500: 501, 501: 502, 502: 500, 503: 500, 504: 503, 600: 601, 601: 600}
    parents_df = make_df(
        spark, list({**chain, **hub, **cycles}.items()), "node long, parent long"
    )
    assert sorted_rows(graphs.find_roots(parents_df)) == [
        *((node, 0, node) for node in chain),
        *((node, 0, 4) for node in hub),
        *((node, None, None) for node in cycles),
    ]


def test_connected_components_match_bfs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(1000, 1300)] + [
        (-1, -n) for n in range(2, 200)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [
        (5000, 5000)
    ]
    neighbours = _adjacency_list(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    expected = {
        frozenset(_hop_distances(node, neighbours)) for node in list(neighbours)
    }

    labels = graphs.connected_components(
        make_df(spark, edges, "one long, other long")
    ).collect()
    components = _adjacency_list((row.component, row.node) for row in labels)
    assert len(labels) == len(neighbours)
    assert set(map(frozenset, components.values())) == expected
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize("largest_paired", [4, 1000])
def test_co_members_are_counted_once_across_small_and_large_groups(
    spark, largest_paired
):
    rng = random.Random(5)
    sizes = [90, 70, 20, 6, 5, *(rng.randint(1, 4) for _ in range(120))]
    groups = [set(rng.sample(range(250), size)) for size in sizes]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    expected = [
        (member, len(set().union(*(group for group in groups if member in group))) - 1)
        for member in sorted(set().union(*groups))
    ]
    counts_df = graphs.count_co_members(
        make_df(spark, rows, "team long, member long"), largest_paired
    )
    assert sorted_rows(counts_df) == expected


def test_large_groups_avoid_pairwise_expansion(spark):
    members_df = spark.range(200_000).selectExpr("id AS member")
    memberships_df = members_df.selectExpr(
        "explode(array(-1, -2 - member % 2, member div 2)) AS team", "*"
    )
    assert sorted_rows(
        graphs.count_co_members(memberships_df).groupBy("fellows").count()
    ) == [(199_999, 200_000)]


def test_large_groups_with_many_overlaps_avoid_pairwise_expansion(spark):
    group_ids_sql = ", ".join(f"pmod(hash(id, {salt}), 30)" for salt in range(4))
    memberships_df = spark.range(10_000).selectExpr(
        f"explode(array(-1, {group_ids_sql})) AS team", "id AS member"
    )
    counts_df = graphs.count_co_members(memberships_df.distinct())
    assert sorted_rows(counts_df.groupBy("fellows").count()) == [(9_999, 10_000)]


def test_bitmap_count_stays_well_below_pair_count_with_many_partitions(
    spark, monkeypatch
):
    materialized = {}
    original_materialize = graphs.materialize
    rng = random.Random(6)
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, name: materialized.setdefault(name, original_materialize(df, name)),
    )
    rows = [
        (group_id, member)
        for member in range(2000)
        for group_id in rng.sample(range(60), 3)
    ]
    shuffle_settings = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, shuffle_settings):
        counts_df = graphs.count_co_members(
            make_df(spark, rows, "team long, member long")
        )
    assert 4 * materialized["company"].count() < sum(
        count for _, count in sorted_rows(counts_df)
    )
