"""Tests for exporting dimension changes after a rebuild."""

import pytest

from tantiem import plans
from tantiem.plans.changes import DIMENSION_CHANGES_TABLE
from tantiem.storage import StoredTable
from tests.ledger import make_records, snapshot
from tests.support import sorted_rows


def test_changes_are_reported_and_stored_exactly_once_after_failed_export(
    spark, sources_of, warehouse, monkeypatch
):
    def write_sources(title, *mandates):
        mandate_records = make_records(
            "mandate", "mandateid mandatename ruleprio", *mandates
        )
        return sources_of(
            code_lists=mandate_records, work_history=[snapshot(1, 1, worktitle=title)]
        )

    def fail_on_dim_work(table, *args):
        if table.name == "dim_work":
            raise OSError("made-up power cut")
        original_publish(table, *args)

    original_publish = StoredTable.publish
    unchanged = (5, "same", None)
    initial_dir = write_sources(
        "Old", unchanged, (1, "gone", 1), (2, "twice", 1), (None, "a", 1)
    )
    updated_dir = write_sources(
        "old", unchanged, (3, "new", 1), *[(2, "twice", 1)] * 2, (None, "a", None)
    )
    plans.load_dimensions(spark, initial_dir, warehouse.root)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StoredTable, "publish", fail_on_dim_work)
        plans.export_changes(spark, updated_dir, warehouse.root)

    assert sorted_rows(plans.export_changes(spark, updated_dir, warehouse.root)) == [
        ("dim_mandate", None, "changed", 1, 1, ["RulePrio"]),
        ("dim_mandate", "1", "removed", 1, 0, []),
        ("dim_mandate", "2", "changed", 1, 2, []),
        ("dim_mandate", "3", "added", 0, 1, []),
        ("dim_work", "1", "changed", 1, 1, ["WorkTitle", "WorkTitleKeyLatest"]),
    ]
    assert plans.export_changes(spark, updated_dir, warehouse.root).isEmpty()
    assert sorted_rows(
        warehouse.table("dim_work_changes").read(), "export", "state", "WorkTitle"
    ) == [
        (1, "after", "old"),
        (1, "before", "Old"),
    ]
    assert warehouse.table(DIMENSION_CHANGES_TABLE).read().count() == 5
