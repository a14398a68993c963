"""Test physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tantiem import audits, graphs, marts, matching, models, plans, reports
from tantiem.reports.works import top_earning_works
from tantiem.session import run_concurrently, temporary_settings
from tests.ledger import make_source_tables, payment, report_row, report_work
from tests.support import final_plan, source_table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Jobs with a single-row aggregate, the only operation allowed to use a single partition.
RESULTS_WITH_GRAND_TOTAL = {"holder_year_change"}


def _planned(result):
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_tables(spark):
    with temporary_settings(
        spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        yield


def test_plans_avoid_broadcasts_cross_joins_and_python_udfs(spark, small_sources):
    jobs = [
        getattr(module, name)
        for module in (marts, audits, reports)
        for name in module.__all__
    ]
    results = run_concurrently(
        spark, [lambda job=job: job(spark, small_sources) for job in jobs]
    )
    for job, result in zip(jobs, results):
        plan = _planned(result)
        assert not re.search(
            "Broadcast|Cartesian|Python|InPandas|InArrow", plan
        ), job.__name__
        assert "SinglePartition" not in plan or job.__name__ in RESULTS_WITH_GRAND_TOTAL


def test_graph_matching_and_model_steps_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, small_sources, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(_planned(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    jobs = [
        getattr(module, name)
        for module in (graphs, matching, models)
        for name in module.__all__
    ]
    results = run_concurrently(
        spark, [lambda job=job: job(spark, small_sources) for job in jobs]
    )
    assert len(plans) > 2 * len(jobs)
    for plan in (*plans, *map(_planned, results)):
        assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan), plan


def test_payment_fact_shuffles_payments_once(spark, small_sources):
    plan_lines = _planned(marts.fact_payments(spark, small_sources)).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "/payments.parquet" in line
    )
    [exchange] = [line for line in plan_lines[:scan_index] if "Exchange" in line]
    assert "workkey" in exchange


def test_work_grade_scans_work_history_only_twice(spark, small_sources):
    assert (
        _planned(marts.stg_work_grade(spark, small_sources)).count(
            "/work_history.parquet"
        )
        == 2
    )


def test_report_scans_payments_once_with_column_pruning(spark, small_sources):
    plan = _planned(reports.society_flows(spark, small_sources))
    [scan] = [line for line in plan.splitlines() if "/payments.parquet" in line]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "processkey",
        "reportkey",
        "reportrowkey",
        "workkey",
        "societycode",
        "usagereportsocietycode",
        "amount",
        "load_year",
    ]


def test_year_and_kind_filters_are_pushed_down(spark, small_sources):
    plan = _planned(marts.stg_commission(spark, small_sources, years=2016))
    assert "EqualTo(kind,commission)" in plan and "EqualTo(load_year,2016)" in plan


def test_top_earning_works_applies_window_group_limit_before_shuffle(
    spark, small_sources
):
    plan = _planned(top_earning_works(marts.fact_payments(spark, small_sources), 10))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_ranking_does_not_compute_the_fact_twice(spark, small_sources):
    plan = final_plan(reports.earnings_concentration(spark, small_sources))
    assert plan.count("/payments.parquet") == 1


def test_payment_fact_uses_skew_join_for_hot_usage_key(spark, sources_of):
    row_keys = range(1, 200)
    folder = sources_of(
        **make_source_tables(
            report_rows=[report_row(reportrowkey=key) for key in row_keys],
            report_works=[report_work(reportrowkey=key) for key in row_keys],
        )
    )
    lines = [
        payment(usagekey=n, reportrowkey=row_keys[n % 199] if n % 2 else 1)
        for n in range(40_000)
    ]
    pq.write_table(source_table("payments", lines), f"{folder}/payments.parquet", 2_000)
    skew_settings = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with temporary_settings(spark, skew_settings):
        count_df = marts.fact_payments(spark, folder).agg({"UsageKey": "count"})
        assert final_plan(count_df).count("Join(skew=true)") == 1
    assert count_df.first()[0] == len(lines)
