"""Tests for the two staged report tables, which are bucketed for their join."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tantiem.plans.staging import store_yearly_staging, read_staging
from tantiem.session import temporary_settings
from tantiem.sources import Sources
from tantiem.storage import StoredTable
from tests.ledger import make_source_tables, payment, report_row, report_work
from tests.support import sorted_rows


@pytest.fixture(autouse=True)
def tasks_of_512_rows(spark, without_broadcasts):
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        yield


def make_skewed_sources():
    usages = [
        {"reportrowkey": key if key % 3 else 1, "workkey": key} for key in range(4500)
    ]
    return make_source_tables(
        report_rows=[report_row(reportrowkey=key) for key in [*range(1500), 1, None]],
        report_works=[report_work(**usage) for usage in usages],
        payments=[payment(**usage) for usage in usages[::7]],
    )


def test_tables_from_different_loads_join_without_losing_rows(
    spark, sources_of, warehouse, monkeypatch
):
    original_publish = StoredTable.publish_partitions

    def fail_on_report_works(table, *args):
        if table.name == "stg_report_works":
            raise OSError("made-up power cut")
        original_publish(table, *args)

    rows = [report_row(reportrowkey=key) for key in (1, 2)]
    store_yearly_staging(
        Sources(spark, sources_of(**make_skewed_sources())), warehouse, 2017
    )
    monkeypatch.setattr(StoredTable, "publish_partitions", fail_on_report_works)
    with pytest.raises(OSError, match="power cut"):
        updated_dir = sources_of(**make_source_tables(report_rows=rows))
        store_yearly_staging(Sources(spark, updated_dir), warehouse, 2017)
    joined_df = read_staging(warehouse, 2017).usages()
    assert Counter(sorted_rows(joined_df, "reportrowkey")) == {(1,): 1501, (2,): 1}
