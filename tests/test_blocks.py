"""Tests for the join that co-locates rows from the same key block."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tantiem.operators.joins import join_in_blocks
from tantiem.session import temporary_settings
from tests.support import make_df, sorted_rows

KEYS = ["block", "key"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_block_stays_in_one_partition_unless_skewed(spark, small_tasks, how):
    keys = [(n % 40, n) for n in range(200)] + [(0, n) for n in range(1500)]
    keys += [(None, 1), (1, None)]
    left_df = make_df(spark, [*keys, (1, -1)], "block long, key long")
    lookup_df = make_df(
        spark, [(*key, n) for n, key in enumerate(keys)], "block long, key long, n long"
    )
    joined_df = join_in_blocks(left_df, lookup_df, KEYS, ["block"], how)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == sorted_rows(
        left_df.join(lookup_df, KEYS, how)
    )
    partitions_per_block = [
        len({row[-1] for row in actual if row[0] == block}) for block in range(40)
    ]
    assert partitions_per_block[0] > 1 and partitions_per_block.count(1) >= 30
