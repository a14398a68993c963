"""Test name, title and work matching against brute-force comparison. All names are fictitious."""

import random
import re
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from tantiem import matching
from tantiem.definitions import build_sql_definition
from tantiem.matching.feed_works import REVIEW_TABLE
from tantiem.operators.edit_distance import edit_distance_join
from tantiem.operators.similarity import find_similar_texts
from tests.ledger import make_records, snapshot
from tests.support import make_df, read_source, sorted_rows, run_sql


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def _apply_random_edits(rng, text, alphabet, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def _similar_pairs(texts):
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    pairs = combinations(sorted(text for text in texts if trigrams[text]), 2)
    scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {pair for pair in scores if pair[2] >= 0.8}


@pytest.mark.parametrize(
    ("max_edits", "largest_side"), [(2, 1000), (2, 2), (1, 2), (3, 8)]
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, largest_side):
    rng, alphabet = random.Random(6), "abö 𝄞"
    stems = ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(25)]
    base_texts = stems + [f"{stem} förlag" for stem in stems]
    probes, targets = (
        {
            _apply_random_edits(rng, text, alphabet, rng.randint(0, 2))
            for text in base_texts * 3
        }
        for _ in "ab"
    )
    scored = (
        (probe, target, _edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    input_dfs = (
        make_df(spark, [*zip(texts), (None,)], "text string")
        for texts in (probes, targets)
    )
    matches_df = edit_distance_join(*input_dfs, max_edits, largest_side)
    assert sorted_rows(matches_df) == sorted(
        pair for pair in scored if pair[2] <= max_edits
    )


def test_edit_distance_join_does_not_truncate_long_names(spark):
    name = "".join(random.Random(7).choices("abcdef", k=3000))
    variants = [(name + "xy",), (name[:-3] + "xyz",), ("x" + name[:-1],)]
    targets_df = make_df(spark, variants, "text string")
    matches_df = edit_distance_join(
        make_df(spark, [(name,)], "text string"), targets_df, 2
    )
    assert sorted_rows(matches_df, "target", "edits") == [
        (name + "xy", 2),
        ("x" + name[:-1], 2),
    ]


def test_oversized_buckets_do_not_drop_similar_pairs(spark):
    rng = random.Random(8)
    alphabet = "abcdefghå𝄞\n"
    suffixes = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(120)
    ]
    base_texts = suffixes + [f"symphony number {suffix}" for suffix in suffixes]
    texts = {
        _apply_random_edits(rng, text, alphabet, rng.randint(0, 1))
        for text in base_texts * 2
    }
    texts_df = make_df(spark, list(zip(texts)), "text string")
    expected = _similar_pairs(texts)

    columns = ("a.text", "b.text", "similarity")
    baseline_pairs = sorted_rows(
        find_similar_texts(texts_df, 0.8, largest_paired=10_000), *columns
    )
    assert (
        sorted_rows(find_similar_texts(texts_df, 0.8, largest_paired=2), *columns)
        == baseline_pairs
    )
    assert (
        len(baseline_pairs)
        == len(set(baseline_pairs) & expected)
        >= 0.99 * len(expected)
        > 100
    )


def test_similar_titles_have_no_false_positives_and_high_recall(spark, rough_sources):
    works_by_title = defaultdict(set)
    for row in read_source(rough_sources, "catalogue_records"):
        if row["kind"] == "header" and None not in (row["workkey"], row["label"]):
            works_by_title[re.sub(" +", " ", row["label"].lower().strip(" "))].add(
                row["workkey"]
            )
    expected = {
        (a, b, s, len(works_by_title[a]), len(works_by_title[b]))
        for a, b, s in _similar_pairs(works_by_title)
    }

    actual = sorted_rows(matching.similar_catalogue_titles(spark, rough_sources))
    assert len(actual) == len(set(actual) & expected) >= 0.95 * len(expected) > 10


def test_feed_works_are_matched_without_reference_records(
    spark, rough_sources, sources_of, warehouse
):
    works = matching.suggest_feed_work_matches(
        spark, rough_sources, warehouse.root
    ).collect()

    ice_keys_by_work = defaultdict(set)
    for line in run_sql(
        build_sql_definition("fact_feed_payments"), rough_sources
    ).to_pylist():
        if line["WorkKey"] is not None:
            ice_keys_by_work[line["WorkKey"]] |= {line["IceWorkKey"]} - {None}
    assert sorted(work[:3] for work in works) == sorted(
        (key, key % 5 == 0, min(ice_keys) if len(ice_keys) == 1 else None)
        for key, ice_keys in ice_keys_by_work.items()
    )
    test_works = [work for work in works if work.held_out and work.known_work]
    assert (
        sum(work.suggested_work == work.known_work for work in test_works)
        >= 0.85 * len(test_works)
        > 40
    )

    unmatched = [
        (w.feed_workkey, w.suggested_work) for w in works if w.known_work is None
    ]
    review_rows = sorted_rows(
        warehouse.table(REVIEW_TABLE).read(), "feed_workkey", "suggested_work"
    )
    assert review_rows == sorted(pair for pair in unmatched if pair[1] is not None)

    catalogue = read_source(rough_sources, "catalogue_records")
    without_references = sources_of(
        feed_payments=read_source(rough_sources, "feed_payments"),
        work_history=read_source(rough_sources, "work_history"),
        catalogue_records=[row for row in catalogue if row["kind"] != "reference"],
    )
    no_references_df = matching.suggest_feed_work_matches(spark, without_references)
    expected = sorted((work.feed_workkey, work.suggested_work) for work in works)
    assert sorted_rows(no_references_df, "feed_workkey", "suggested_work") == expected


def test_disambiguates_works_sharing_a_large_publisher(spark, sources_of):
    publisher, works = 1, range(100, 400)
    catalogue = [{"kind": "work_share", "ipbasekey": publisher}]
    for work in works:
        for holder, role in ((publisher, "E"), (work, "CA ")):
            share = {
                "workkey": work,
                "ipbasekey": holder,
                "caecode": role,
                "shareprc": 50,
            }
            catalogue.append({"kind": "work_share", **share})
    for holder in (publisher, 150):
        catalogue.append({"kind": "holder_link", "veikey": -holder, "vecaen": holder})
        catalogue.append(
            {"kind": "holder_name", "ipinamenbr": holder, "ipbasekey": holder}
        )
    durations = [
        snapshot(n, 1, workduration=f"00:{n // 60:02}:{n % 60:02}") for n in works
    ]

    def make_feed_line(feed_work, holder, role, seconds=None):
        owner = {"ipkey": -holder, "caecode": role, "shareprc": 50}
        return {"workkey": feed_work, "workduration": seconds, **owner}

    by_writer = [
        make_feed_line(1, publisher, "E"),
        make_feed_line(1, 150, "CA"),
        make_feed_line(1, 150, "CA"),
    ]
    by_duration = [
        make_feed_line(2, publisher, "E", 333),
        make_feed_line(2, 999, "CA", 333),
    ]
    unmatchable = [
        make_feed_line(3, 999, "CA", 333),
        make_feed_line(None, 150, "CA"),
        {"workkey": 4},
    ]
    folder = sources_of(
        feed_payments=by_writer + by_duration + unmatchable,
        catalogue_records=catalogue * 2,
        work_history=durations,
    )
    suggestions_df = matching.suggest_feed_work_matches(spark, folder)
    assert sorted_rows(suggestions_df, "feed_workkey", "suggested_work") == [
        (1, 150),
        (2, 333),
        (3, None),
        (4, None),
    ]


def _make_ownership_sources(catalogue, feed):
    """Build source tables from work-to-holders mappings, with all other attributes identical."""
    common_fields = {"caecode": "C", "shareprc": 25}
    holder_links = [(holder, holder) for holder in set().union(*catalogue.values())]
    shares = (
        (work, holder) for work, holders in catalogue.items() for holder in holders
    )
    return {
        "feed_payments": [
            {"workkey": work, "ipkey": holder, **common_fields}
            for work in feed
            for holder in feed[work]
        ],
        "catalogue_records": [
            *(
                share | common_fields
                for share in make_records("work_share", "workkey ipbasekey", *shares)
            ),
            *make_records("holder_link", "veikey vecaen", *holder_links),
            *make_records("holder_name", "ipinamenbr ipbasekey", *holder_links),
        ],
    }


def test_suggests_work_with_most_shared_owners_regardless_of_key_order(
    spark, sources_of
):
    catalogue, feed, expected = {}, {}, []
    for case, work_keys in enumerate(permutations([1, 2, 9]), 1):
        owners = [(101, 201, 202), (102, 203, 204), (101, 102, 103)]
        for work, holders in zip(work_keys, owners):
            catalogue[10 * case + work] = [1000 * case + holder for holder in holders]
        feed[case] = [1000 * case + holder for holder in (101, 102, 999)]
        expected.append((case, 10 * case + work_keys[-1]))
    suggestions_df = matching.suggest_feed_work_matches(
        spark, sources_of(**_make_ownership_sources(catalogue, feed))
    )
    assert sorted_rows(suggestions_df, "feed_workkey", "suggested_work") == expected


def test_finds_best_match_outside_smallest_candidate_block(spark, sources_of):
    owners = [[1]] * 40 + [[2]] * 49 + [[3]] * 59 + [[2, 3]]
    owners += (
        [[4]] * 35 + [[5, 6]] * 40 + [[5, 7]] * 40 + [[6, 7]] * 40 + [[5, 6, 7]] * 2
    )
    feed = {1: [1, 2, 3, 999], 2: [4, 5, 6, 7, 999]}
    sources = sources_of(**_make_ownership_sources(dict(enumerate(owners)), feed))
    suggestions_df = matching.suggest_feed_work_matches(spark, sources)
    assert sorted_rows(suggestions_df, "feed_workkey", "suggested_work") == [
        (1, owners.index([2, 3])),
        (2, owners.index([5, 6, 7])),
    ]


def test_combined_hot_owner_keys_narrow_candidates_without_join_explosion(
    spark, sources_of
):
    catalogue = {work: [[1, 2], [1, 3], [2, 3]][work % 3] for work in range(30_000)}
    catalogue[17_777] = [1, 2, 3]
    feed = {work: [1, 2, 3, 999] if work % 2 else [1, 3, 999] for work in range(20_000)}
    suggestions_df = matching.suggest_feed_work_matches(
        spark, sources_of(**_make_ownership_sources(catalogue, feed))
    )
    assert sorted_rows(suggestions_df.groupBy("suggested_work").count()) == [
        (17_777, 20_000)
    ]


@pytest.mark.parametrize(
    "job", [matching.similar_catalogue_titles, matching.suggest_feed_work_matches]
)
def test_empty_sources_return_no_matches(spark, empty_sources, job):
    assert job(spark, empty_sources).isEmpty()
