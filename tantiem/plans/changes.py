"""Rebuild the dimensions and export their changes, since dimensions keep no history themselves.

Exports are numbered. Each dimension's changes are published under the export number before the
dimension itself is published and checkpointed with that number. A restart therefore rebuilds only
the dimensions that still hold their previous rows, and no change is lost or exported twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, lit, sort_array, when

from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_with_source
from tantiem.plans.dimensions import (
    DIMENSION_SOURCES,
    apply_dimension_layout,
    get_dimension_builders,
)
from tantiem.session import run_concurrently
from tantiem.sources import Sources
from tantiem.storage import Warehouse

DIMENSION_CHANGES_TABLE = "dimension_changes"
EXPORT = "export"


def export_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Rebuild all dimensions and return each key whose rows were added, removed or changed.

    ``changed_columns`` lists the columns whose set of values differs for a changed key. The summary
    is stored in ``dimension_changes``. The full rows for those keys are stored in
    ``<dimension>_changes``, with ``state`` set to before or after. Both tables are partitioned by
    ``export``. Null is treated as a regular key value.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify(DIMENSION_SOURCES)
    summary_table = warehouse.table(DIMENSION_CHANGES_TABLE)
    export = summary_table.progress().get(EXPORT, 0) + 1
    builders = get_dimension_builders(sources, collation=collation)
    steps = [
        partial(_rebuild_dimension, warehouse, name, build, export)
        for name, build in builders.items()
    ]
    unpivoted_df = union_with_source(
        dict(zip(builders, run_concurrently(spark, steps))), "table_name"
    )
    summary_df = _summarise_changes(unpivoted_df).withColumn(EXPORT, lit(export))
    summary_table.replace_partitions(summary_df, [EXPORT], [export], {EXPORT: export})
    return summary_table.read_partitions([export]).drop(EXPORT)


def diff_by_key(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the before and after rows for each key whose rows differ.

    The key is the first column. A change in the number of duplicate rows counts as a difference.
    """
    combined_df = union_with_source({"before": before_df, "after": after_df}, "state")
    count_delta = expr("sum(if(state = 'after', 1, -1)) AS surplus")
    diff_df = (
        combined_df.groupBy(*after_df.columns).agg(count_delta).filter("surplus != 0")
    )
    # Wrap the key in an array for a null-safe join: arrays containing null still compare equal.
    join_key = array(after_df.columns[0]).alias("_key")
    changed_df = join_skewed(
        combined_df.select("*", join_key),
        diff_df.select(join_key).distinct(),
        "_key",
        "semi",
    )
    return changed_df.drop("_key")


def _rebuild_dimension(
    warehouse: Warehouse, name: str, build: Callable[[], DataFrame], export: int
) -> DataFrame:
    """Rebuild a dimension unless this export already did, and return its changes unpivoted."""
    table = warehouse.table(name)
    changes_table = warehouse.table(f"{name}_changes")
    if table.progress().get(EXPORT) == export:
        table.update_views()
    else:
        draft = table.draft(apply_dimension_layout(name, build()))
        after_df = table.read(draft)
        diff_df = diff_by_key(
            table.read() if table.exists() else after_df.limit(0), after_df
        )
        changes_table.replace_partitions(
            diff_df.withColumn(EXPORT, lit(export)), [EXPORT], [export]
        )
        table.publish(draft, {EXPORT: export})
    changes_df = changes_table.read_partitions([export])
    columns = changes_df.drop("state", EXPORT).columns
    map_entries = ", ".join(
        f"'{column}', CAST({column} AS string)" for column in columns
    )
    return changes_df.selectExpr(
        "state",
        f"CAST({columns[0]} AS string) AS key_value",
        f"posexplode(map({map_entries})) AS (position, column_name, value)",
    )


def _summarise_changes(unpivoted_df: DataFrame) -> DataFrame:
    def count_rows(state: str) -> Column:
        return expr(f"sum({state}) FILTER (WHERE position = 0) AS rows_{state}")

    key_columns = ["table_name", "key_value"]
    states = ("before", "after")
    value_counts_df = unpivoted_df.groupBy(
        *key_columns, "position", "column_name", "value"
    ).agg(*(count_if(unpivoted_df.state == state).alias(state) for state in states))
    changed_columns = expr(
        "collect_set(column_name) FILTER (WHERE least(before, after) = 0)"
    )
    keys_df = value_counts_df.groupBy(*key_columns).agg(
        *map(count_rows, states), sort_array(changed_columns).alias("one_sided")
    )
    change_type = when(keys_df.rows_before == 0, "added").when(
        keys_df.rows_after == 0, "removed"
    )
    return keys_df.select(
        *key_columns,
        change_type.otherwise("changed").alias("change_type"),
        "rows_before",
        "rows_after",
        when(change_type.isNull(), keys_df.one_sided)
        .otherwise(array())
        .cast("array<string>")
        .alias("changed_columns"),
    )
