"""Tests for compaction file selection and table contents after compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tantiem.plans.compaction import compact_table, plan_merges
from tantiem.storage.files import HadoopFileSystem
from tests.support import data_files, make_df, sorted_rows


def merged_sizes(sizes, target):
    size_by_path = {
        f"write_id={write_id}/year=1/part": size for write_id, size in enumerate(sizes)
    }
    return [
        [size_by_path[path] for path in merge]
        for merge in plan_merges(size_by_path, target)
    ]


@pytest.mark.parametrize(
    ("sizes", "merges"),
    [
        ([1, 2, 3, 500, 900], [[1, 2, 3]]),
        ([1, 1, 400], [[1, 1]]),
        ([1, 400], []),
        ([1, 300, 400], [[1, 300, 400]]),
        ([400] * 5, [[400, 400], [400, 400]]),
        ([500, 500], []),
    ],
)
def test_only_small_files_of_comparable_size_are_merged(sizes, merges):
    assert merged_sizes(sizes, target=1000) == merges


def test_files_from_same_write_or_different_partitions_are_not_merged():
    size_by_path = {"write_id=1/q=1/a": 1, "write_id=1/q=1/b": 1, "write_id=2/q=2/a": 1}
    assert plan_merges(size_by_path, 1000) == []


def test_compacting_after_every_append_has_bounded_write_amplification():
    sizes, bytes_rewritten = [], 0
    for _ in range(2000):
        sizes.append(1)
        for merge in merged_sizes(sizes, target=10**6):
            sizes = [sum(merge), *sorted(sizes)[len(merge) :]]
            bytes_rewritten = bytes_rewritten + sum(merge)
        assert len(sizes) <= 6
    assert bytes_rewritten < 20 * sum(sizes)


@pytest.mark.parametrize("folders", [[], ["kind"]])
def test_compacts_small_file_and_keeps_large_file_in_same_directory(
    spark, warehouse, monkeypatch, folders
):
    def fail_write(*_):
        raise OSError("made-up power cut")

    table, kind = warehouse.table("t"), "a b+c:%"
    large_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "hash(id) AS n", f"'{kind}' AS kind"
    )
    small_df = make_df(spark, [(1, kind)], "n int, kind string")
    table.replace(large_df.union(small_df), folders)
    table.append(small_df, folders)
    table.append(small_df.limit(0), folders)
    largest_file = max(data_files(table), key=lambda file: Path(file).stat().st_size)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopFileSystem, "create_text", fail_write)
        compact_table(spark, warehouse.root, "t", target_megabytes=0.1)
    assert table.read().count() == 50_002

    report_df = compact_table(spark, warehouse.root, "t", target_megabytes=0.1)
    assert sorted_rows(report_df, "state", "row_count", "files")[0] == (
        "after",
        50_002,
        2,
    )
    assert largest_file in data_files(table)
    assert not any(largest_file.startswith(path) for path in table.unused_folders())
    assert sorted_rows(table.read().groupBy("kind").count()) == [(kind, 50_002)]
