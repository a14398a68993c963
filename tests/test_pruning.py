"""Test key-range predicate pushdown and bloom filters by counting scanned rows."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from tantiem import marts, streaming
from tantiem.definitions import build_sql_definition
from tantiem.marts.facts import build_payment_fact
from tantiem.marts.staging import staging_from_sources
from tantiem.operators.pruning import join_semi, compute_key_ranges
from tantiem.session import temporary_settings
from tantiem.sources import Sources
from tantiem.storage.sizes import is_broadcastable
from tantiem.streaming.payments import PAYMENT_USAGES, read_matching_usages
from tests.ledger import analogy, payment, process, report_work
from tests.support import (
    assert_same_table,
    data_files,
    make_df,
    sorted_rows,
    count_scanned_rows,
    run_sql,
    source_table,
)

LEAST, GREATEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    ("keys", "most", "ranges"),
    [
        ([None], 3, []),
        ([3, 1, 2, 2, None], 3, [(1, 3)]),
        ([1, 2, 5, 50, 52, 90], 3, [(1, 5), (50, 52), (90, 90)]),
        ([LEAST, -1, 0, GREATEST], 9, [(LEAST, LEAST), (-1, 0), (GREATEST, GREATEST)]),
    ],
)
def test_key_ranges_exclude_widest_gaps(spark, keys, most, ranges):
    assert (
        compute_key_ranges(make_df(spark, list(zip(keys)), "key long"), "key", most)
        == ranges
    )


def test_key_ranges_cover_large_key_set_without_collecting_it(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id * 3 + id DIV 20000 * 1000000000 AS key"
    )
    assert compute_key_ranges(keys_df, "key", 3) == [
        (start, start + 59_997) for start in (0, 1_000_060_000, 2_000_120_000)
    ]


def test_join_semi_skips_row_groups_and_matches_native_semi_join(
    spark, tmp_path, without_broadcasts
):
    lines = [payment(processkey=key // 2, reportkey=key % 2) for key in range(20_000)]
    lines += [payment(processkey=key) for key in (None, LEAST, LEAST, GREATEST)]
    pq.write_table(source_table("payments", lines), tmp_path / "payments.parquet", 100)
    df = Sources(spark, str(tmp_path)).read("payments")
    rng = random.Random(0)
    join_keys = [
        (start + rng.randrange(300), 1) for start in (0, 7000) for _ in range(150)
    ]
    keys_df = make_df(
        spark, [*join_keys, (None, 2), (LEAST, 2)], "processkey long, reportkey long"
    )
    matched_df = join_semi(df, keys_df, keys_df.columns, ordered_by=["processkey"])
    assert sorted_rows(matched_df) == sorted_rows(
        df.join(keys_df, keys_df.columns, "semi"), *df.columns
    )
    assert count_scanned_rows(matched_df) < 0.08 * len(lines)
    assert join_semi(df, keys_df.limit(0), keys_df.columns, ["processkey"]).isEmpty()


def test_is_broadcastable_compares_file_size_to_broadcast_threshold(spark, tmp_path):
    spark.range(10).write.parquet(path := str(tmp_path / "a b+c%d"))
    assert is_broadcastable(spark.read.parquet(path)) and not is_broadcastable(
        spark.range(10)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert not is_broadcastable(spark.read.parquet(path))


def test_staging_a_year_scans_only_its_own_and_analogy_reports(
    spark, sources_of, without_broadcasts
):
    year_processes = [process(processkey=key) for key in range(900, 950)]
    folder = sources_of(
        process_records=[*year_processes, analogy(900, 17), process(load_year=2013)]
    )
    works = [report_work(processkey=key // 10, workkey=key) for key in range(10_000)]
    pq.write_table(
        source_table("report_works", works), f"{folder}/report_works.parquet", 100
    )
    unmaterialized_df = staging_from_sources(Sources(spark, folder), 2017).read(
        "stg_report_works"
    )
    for staged_df in (marts.stg_report_works(spark, folder, 2017), unmaterialized_df):
        assert set(sorted_rows(staged_df, "processkey")) == set(
            zip([17, *range(901, 950)])
        )
        assert count_scanned_rows(staged_df, "report_works") == 600


def test_single_distribution_batch_scans_small_fraction_of_usages(
    spark, regular_sources, warehouse
):
    sources = Sources(spark, regular_sources)
    streaming.store_payment_usages(staging_from_sources(sources), warehouse)
    usages_table = warehouse.table(PAYMENT_USAGES)
    payments_df = sources.read("payments")
    payments_df = payments_df.filter("distributionkey = 1180")
    usages_df = read_matching_usages(payments_df, warehouse)
    scanned_files = [file for file in usages_df.inputFiles() if PAYMENT_USAGES in file]
    assert 0 < len(scanned_files) < 0.1 * len(data_files(usages_table))
    assert (
        count_scanned_rows(usages_df, PAYMENT_USAGES)
        < 0.1 * usages_table.read().count()
    )
    expected = run_sql(
        f"{build_sql_definition('fact_payments')} WHERE DistKey = 1180", regular_sources
    )
    assert_same_table(build_payment_fact(payments_df, usages_df), expected)


def test_usage_range_partition_count_scales_with_data_size(
    spark, small_sources, warehouse
):
    partition_counts = []
    for partition_size in ("64m", "4k"):
        settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size}
        with temporary_settings(spark, settings):
            staging = staging_from_sources(Sources(spark, small_sources))
            streaming.store_payment_usages(staging, warehouse, least_ranges=1)
        partition_counts.append(len(warehouse.table(PAYMENT_USAGES).folder_counts()))
    assert partition_counts[0] == 1 and partition_counts[1] >= 8
