"""Tests for warehouse state after load jobs are rerun, interrupted or rejected."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from tantiem import plans
from tantiem.plans import grades
from tantiem.sources import Sources
from tests.ledger import (
    grade,
    snapshot,
)
from tests.support import data_files, sorted_rows


def _scanned_row_fraction(table, column, day):
    days_per_file = [
        pq.ParquetFile(file).read()[column].to_pylist() for file in data_files(table)
    ]
    return sum(
        len(days) for days in days_per_file if min(days) <= day <= max(days)
    ) / sum(map(len, days_per_file))


def test_grades_are_replaced_only_when_new_list_has_no_duplicates(
    spark, sources_of, warehouse
):
    def make_attributes_df(*rows):
        return Sources(spark, sources_of(work_history=rows)).read(
            "work_history", "attribute"
        )

    tied_df = make_attributes_df(grade(1, 1, "b"), grade(1, 1, "c"))
    grades.publish_resolved_grades(warehouse, tied_df)
    assert sorted_rows(grades.reload_grades(warehouse, tied_df)) == [(1, "c", 1, 2)]
    unique_df = make_attributes_df(grade(1, 2, "e"))
    assert sorted_rows(grades.reload_grades(warehouse, unique_df)) == [(1, "e", 2, 1)]


def test_feed_looks_up_holder_names_in_stored_catalogue(spark, sources_of, warehouse):
    def write_sources(holder_key):
        name = {"kind": "holder_name", "ipinamenbr": 5, "ipbasekey": holder_key}
        link = {"kind": "holder_link", "veikey": 1, "vecaen": 5}
        return sources_of(catalogue_records=[name, link], feed_payments=[{"ipkey": 1}])

    def load_holder_keys(source_dir):
        return sorted_rows(
            plans.load_second_feed(spark, source_dir, warehouse.root), "IceIPBaseKey"
        )

    initial_dir = write_sources(100)
    updated_dir = write_sources(200)
    assert load_holder_keys(initial_dir) == [(100,)]
    assert load_holder_keys(updated_dir) == [(100,)]
    plans.load_catalogue(spark, updated_dir, warehouse.root)
    assert load_holder_keys(updated_dir) == [(200,)]
    assert {"feed_distribution", "feed_process"} < {
        table.name for table in warehouse.tables()
    }


def test_work_version_merge_is_idempotent_and_handles_late_data(
    spark, sources_of, warehouse
):
    source_dir = sources_of(
        work_history=[
            snapshot(1, 1, worktitle="First", load_year=2014),
            snapshot(1, 3, worktitle="B", workduration="00:01:00", load_year=2015),
            snapshot(1, 3, worktitle="A", workduration="00:02:00", load_year=2016),
            snapshot(1, 2, worktitle="Late", load_year=2016),
            snapshot(2, None, load_year=2014),
            snapshot(2, 1, load_year=2016),
        ]
    )
    for year in (2016, 2014, 2015, 2014):
        merged_df = plans.load_work_versions(spark, source_dir, warehouse.root, year)
    assert sorted_rows(merged_df) == [
        (1, 3, "B", "00:02:00", None, 2014, 2015),
        (2, 1, None, None, None, 2016, 2016),
    ]
