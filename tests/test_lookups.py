"""Tests for left joins where the lookup table has a hot key."""

import pytest
from pyspark.sql.functions import spark_partition_id
from tantiem.operators.joins import join_lookup, join_skewed
from tantiem.session import temporary_settings
from tests.support import final_plan, make_df, sorted_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def with_rows_per_task(spark, num_rows):
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 64 * num_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return temporary_settings(spark, settings)


@pytest.mark.parametrize("entry", ["id", "'all alike'"])
def test_hot_lookup_key_is_split_across_partitions(spark, entry):
    lookup_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", f"{entry} AS entry"
    )
    left_df = make_df(
        spark, list(zip([7, 7, 8, 9, None], "abcde")), "key long, own string"
    )

    def get_max_partition_rows(df):
        return max(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    with with_rows_per_task(spark, 50):
        baseline_df = join_skewed(left_df, lookup_df, "key", "left")
        split_df = join_lookup(left_df, lookup_df, "key")
        assert (
            get_max_partition_rows(baseline_df) > 2000
            and get_max_partition_rows(split_df) < 700
        )
        assert split_df.dtypes == baseline_df.dtypes and sorted_rows(
            split_df
        ) == sorted_rows(baseline_df)


def test_empty_splits_null_keys_and_null_values_add_no_rows(spark):
    lookup_rows = [(key // 3, "k", None) for key in range(90)] + [
        (None, "k", 1),
        (1, None, 1),
    ] * 5
    lookup_df = make_df(spark, lookup_rows, "number long, code string, entry int")
    keys = [(number, code) for number in [*range(32), None] for code in ("k", None)]
    left_df = make_df(spark, keys, "number long, code string")
    with with_rows_per_task(spark, 1):
        joined_df = join_lookup(left_df, lookup_df, left_df.columns)
        assert sorted_rows(joined_df) == sorted_rows(
            left_df.join(lookup_df, left_df.columns, "left")
        )


def test_uses_plain_join_without_hot_keys(spark):
    df = spark.range(100)
    plan = final_plan(join_lookup(df, df.selectExpr("id", "-id AS entry"), "id"))
    assert plan.count("Join ") == 1 and "Generate" not in plan
