"""Test histogram-sort sharding against a plain sort with a cumulative sum."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from tantiem.llm import queries
from tantiem.llm.sharding import document_size, shard_by_bytes, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import final_plan, make_df, sorted_rows


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_shard_boundaries_are_within_tolerance_with_skewed_keys(spark, tolerance):
    rng = random.Random(13)
    keys = [7, 7, 7, -(2**63), 2**63 - 1, 0, 1, 2, 10**12]
    rows = sorted(
        (rng.choice(keys), number - 900, int(500 ** rng.random()))
        for number in range(3000)
    )
    df = make_df(spark, rng.sample(rows, len(rows)), "key long, number int, size long")
    sharded_df = shard_by_bytes(
        df, ["key", "number"], col("size"), 5, tolerance, part_bytes=20_000
    )
    assignments = sorted_rows(sharded_df, "shard", "slot", "key", "number", "size")
    assert_contiguous_slots(assignments)
    assert [row[2:] for row in assignments] == rows
    cumulative_bytes = np.cumsum([0, *(row[2] for row in rows)])
    for shard in range(1, 5):
        errors = abs(cumulative_bytes - shard * cumulative_bytes[-1] / 5)
        shard_start = sum(row[0] < shard for row in assignments)
        assert (
            errors[shard_start]
            <= max(errors.min(), tolerance * cumulative_bytes[-1] / 5) + 1e-6
        )


def test_sample_corpus_is_balanced_with_a_single_shuffle(spark, data_root):
    result = queries.balanced_shards(spark, str(data_root / "sf0.1"))
    assert final_plan(result).count("Exchange") == 1
    assignments = sorted_rows(result, "shard", "slot", "size", "doc_id")
    assert_contiguous_slots(assignments)
    assert sorted(row[3] for row in assignments) == list(range(10_000))
    shard_sizes = np.bincount(
        [row[0] for row in assignments], [row[2] for row in assignments]
    )
    assert len(shard_sizes) == 16
    assert abs(shard_sizes - shard_sizes.mean()).max() <= max(
        0.004 * shard_sizes.mean(), *(row[2] for row in assignments)
    )


def test_writes_edge_case_and_duplicate_rows_in_slot_order_with_input_columns(
    spark, tmp_path
):
    corpus = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", nullif("doc_id", lit(3))
    )
    corpus = with_conflicting_columns(
        corpus.union(corpus), "shard key part row first_slot"
    )
    write_shards(
        shard_by_bytes(corpus, ["doc_id"], document_size(), 30),
        str(tmp_path / "shards"),
    )
    stored = sorted(
        pq.read_table(tmp_path / "shards").to_pylist(), key=lambda row: row["shard"]
    )
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in stored])
    assert [row["doc_id"] for row in stored[::2]] == [
        None,
        0,
        1,
        2,
        *range(4, len(EDGE_CASE_TEXTS)),
    ]
    assert Counter(row["text"] for row in stored if row["key"] == "mine") == Counter(
        EDGE_CASE_TEXTS * 2
    )


def test_handles_empty_input_and_null_sizes(spark):
    assert (
        shard_by_bytes(documents(spark, []), ["doc_id"], document_size(), 3).collect()
        == []
    )
    assert_contiguous_slots(
        sorted_rows(
            shard_by_bytes(spark.range(5), ["id"], lit(None), 3), "shard", "slot"
        )
    )
