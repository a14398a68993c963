"""Tests for distributing payment export rows and their labels across write tasks."""

from tantiem.storage import materialize
from tantiem.storage.layout import assign_write_tasks
from tests.ledger import payment
from tests.support import sorted_rows


def test_large_partition_is_split_across_tasks_and_small_partition_is_not(spark):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "if(id < 100, NULL, 1) AS run"
    )
    materialized_df = materialize(df, "runs")
    task_col, num_tasks = assign_write_tasks(materialized_df, ["run"])
    assignments = sorted_rows(materialized_df.select("run", task_col).distinct())
    assert {task_id for run, task_id in assignments if run} == set(range(num_tasks))
    assert sum(run is None for run, _ in assignments) == 1
