"""Compact the small files that appends leave in a stored table, without rewriting large files.

Files are merged only within their leaf partition directory, so pruning by year or date range is
unaffected. A file is rewritten only if merging grows it substantially, and never once it reaches
half the target size. This bounds write amplification: however often compaction runs, each row is
rewritten only a logarithmic number of times.

A single task sorts all rows of a merged fact file, which takes many times their on-disk size in
memory. A fact file therefore also counts as full once it reaches the per-task row limit.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit, posexplode

from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import inline_rows
from tantiem.plans.facts import FILE_ORDERS, save_fact
from tantiem.sources.schemas import LONG, TEXT
from tantiem.storage import StoredTable, Warehouse
from tantiem.storage.sizes import rows_per_task
from tantiem.storage.warehouse import FILE_PATH_COLUMN, save_plain

TARGET_FILE_SIZE_MB = 128
# Skip a file if it is more than this many times the combined size of all smaller files.
MAX_SIZE_RATIO = 4

_REPORT_SCHEMA = {
    "state": TEXT,
    "row_count": LONG,
    "files": LONG,
    "bytes": LONG,
    "merged_bytes": LONG,
}


def compact_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    target_megabytes: float = TARGET_FILE_SIZE_MB,
) -> DataFrame:
    """Merge a table's small files up to a target size, and report files and bytes before and after.

    ``merged_bytes`` is the size of the files removed (before) or added (after). Rows are unchanged,
    streams resume from their previous position, and a second run rewrites nothing. Do not run this
    while another job writes to the table. The replaced files are listed as unused afterwards.
    """
    stored_table = Warehouse(spark, warehouse_dir).table(table)
    stored_table.update_views()
    rows_before = stored_table.read().count()
    sizes_before = stored_table.file_sizes()
    sizes_after = sizes_before
    target_bytes = int(target_megabytes * 2**20)
    while merge_groups := plan_merges(
        _weights(stored_table, sizes_after, target_bytes), target_bytes
    ):
        _merge_files(stored_table, merge_groups)
        sizes_after = stored_table.file_sizes()

    def compute_file_stats(
        sizes: Mapping[str, int], other_sizes: Mapping[str, int]
    ) -> tuple[int, int, int]:
        return (
            len(sizes),
            sum(sizes.values()),
            sum(map(sizes.get, sizes.keys() - other_sizes)),
        )

    report_rows = [
        ("before", rows_before, *compute_file_stats(sizes_before, sizes_after)),
        (
            "after",
            stored_table.read().count(),
            *compute_file_stats(sizes_after, sizes_before),
        ),
    ]
    return inline_rows(spark, report_rows, _REPORT_SCHEMA)


def plan_merges(sizes: Mapping[str, int], target_bytes: int) -> list[list[str]]:
    """Return groups of files to merge into one file each, given file sizes by path.

    Groups whose files all come from a single write are skipped, since that layout is intentional.
    """
    small_files_by_partition = defaultdict(list)
    for path in sorted(sizes, key=lambda path: (sizes[path], path)):
        if 2 * sizes[path] < target_bytes:
            small_files_by_partition[tuple(path.split("/")[1:-1])].append(path)
    return [
        group
        for paths in small_files_by_partition.values()
        for group in _group_by_target_size(
            target_bytes, _select_similar_sized_files(paths, sizes), sizes
        )
        if len({path.partition("/")[0] for path in group}) > 1
    ]


def _weights(
    table: StoredTable, sizes: Mapping[str, int], target_bytes: int
) -> Mapping[str, int]:
    """Return each file's effective size: its bytes or, if sorted and larger, its scaled row count."""
    if table.name not in FILE_ORDERS or not sizes:
        return sizes
    row_counts = table.file_rows()
    max_rows = rows_per_task(table.spark)
    return {
        path: max(sizes[path], row_counts.get(path, 0) * target_bytes // max_rows)
        for path in sizes
    }


def _select_similar_sized_files(
    paths_by_size: list[str], sizes: Mapping[str, int]
) -> list[str]:
    cumulative_sizes = accumulate(map(sizes.get, paths_by_size), initial=0)
    within_ratio = [
        sizes[path] <= MAX_SIZE_RATIO * total
        for path, total in zip(paths_by_size, cumulative_sizes)
    ]
    return paths_by_size[
        : max(
            (i for i, is_eligible in enumerate(within_ratio, 1) if is_eligible),
            default=0,
        )
    ]


def _group_by_target_size(
    target_bytes: int, paths: list[str], sizes: Mapping[str, int]
) -> Iterator[list[str]]:
    group, group_bytes = [], 0
    for path in paths:
        if group_bytes + sizes[path] > target_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(path)
        group_bytes += sizes[path]
    yield group


def _merge_files(table: StoredTable, merge_groups: list[list[str]]) -> None:
    """Rewrite each group as one file in its own task, then publish all new files atomically."""
    paths = [path for group in merge_groups for path in group]
    partition_columns = table.partition_by()
    groups_array = from_json(lit(json.dumps(merge_groups)), "array<array<string>>")
    tasks_df = table.spark.range(0, 1, numPartitions=1).select(posexplode(groups_array))
    tasks_df = tasks_df.select(
        tasks_df.pos.alias("_task"), explode(tasks_df.col).alias(FILE_PATH_COLUMN)
    )
    df = join_skewed(table.read_with_origin(paths), tasks_df, FILE_PATH_COLUMN)
    df = df.repartitionById(len(merge_groups), "_task").drop("_task", FILE_PATH_COLUMN)
    save = save_plain
    if table.name in FILE_ORDERS:
        df = df.sortWithinPartitions(*partition_columns, *FILE_ORDERS[table.name])
        save = save_fact
    table.publish_instead_of(table.draft(df, partition_columns, save), paths)
