"""Tests for string comparison options: collation-aware max and case-insensitive code matching."""

import pytest

from tantiem import audits, plans
from tantiem.operators.aggregates import SWEDISH_COLLATION, max_by_key
from tests.ledger import (
    commission,
    deduction,
    grade,
    make_source_tables,
    payment,
    process,
    make_records,
    report_row,
    snapshot,
)
from tests.support import make_df, sorted_rows

# The max by code point is "åska". Swedish collation sorts Ä after Å regardless of case.
TEXTS = ["zebra", "åska", "Ärlig", None]


def make_mixed_case_sources():
    lowercase_deduction = {**deduction(4, 3), "typeofright": "pr "}
    lowercase_phase_records = [
        process(processkey=5, distributionphase="d7"),
        commission(processkey=5),
    ]
    analogy_record = {"kind": "analogy", "selectionkey": 5, "selectedprocesskey": 1}
    tables = make_source_tables(
        payments=[
            payment(),
            payment(typeofright="Pr"),
            payment(processkey=5, amount=7),
        ],
        feed_payments=[{"processkey": 8, "workkey": 1, "amount": 3}],
        catalogue_records=make_records(
            "reference", "reference reftype workkey", ("000000001", "ndref", 9)
        ),
        work_history=[grade(1, 1, "B")],
    )
    tables["process_records"] += [
        deduction(3, 1),
        lowercase_deduction,
        *lowercase_phase_records,
        analogy_record,
    ]
    tables["reservations"].append({**tables["reservations"][0], "processkey": 5})
    return tables


def test_max_by_key_uses_swedish_collation_and_breaks_ties_by_code_point(spark):
    groups = {"k": TEXTS, "K": ["abc", "ABC ", "Abc"], "x": ["a", "B"], None: [None]}
    rows = [
        (key, text, len(text or "")) for key, texts in groups.items() for text in texts
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = make_df(spark, ordered_rows, "key string, text string, size int")
        collated_df = max_by_key(df, "key", SWEDISH_COLLATION)
        assert collated_df.dtypes == df.dtypes
        expected = [(None, None, 0), ("K", "abc", 4), ("k", "Ärlig", 5), ("x", "B", 1)]
        assert sorted_rows(collated_df) == expected
    assert sorted_rows(max_by_key(df, "key"))[2:] == [("k", "åska", 5), ("x", "a", 1)]


@pytest.mark.parametrize(
    ("collation", "greatest"), [(None, "åska"), (SWEDISH_COLLATION, "Ärlig")]
)
def test_dimensions_apply_collation_to_string_aggregates(
    spark, sources_of, warehouse, collation, greatest
):
    def make_text_variants(record, column):
        return [{**record, column: text} for text in TEXTS]

    production_keys = {
        "processkey": 1,
        "reportkey": 2,
        "reportrowkey": 3,
        "localprodkey": 1,
    }
    source_dir = sources_of(
        work_history=make_text_variants(snapshot(1, 1, iceworkkeyorig=1), "worktitle")
        + make_text_variants(
            snapshot(1, 1, kind="original_title"), "worktitleoriginal"
        ),
        process_records=make_text_variants(
            process(), "distributioncodegroupdescriptionswe"
        ),
        report_rows=[report_row(selecttype="TV")],
        report_productions=make_text_variants(
            {**production_keys, "distributionkey": 1}, "productionname"
        ),
        code_lists=make_text_variants(
            {"kind": "distribution_code"}, "pdcdescriptionswe"
        )
        + make_records("event_link", "distributionkey", (1,)),
    )
    columns_by_dimension = {
        "dim_work": ["WorkTitle", "OriginalWorkTitle"],
        "dim_production": ["ProductionName"],
        "dim_code_group": ["DistCodeGroupDesc"],
        "dim_distribution_code": ["DistCodeDesc"],
    }
    plans.load_dimensions(
        spark, source_dir, warehouse.root, columns_by_dimension, collation=collation
    )
    for dimension, columns in columns_by_dimension.items():
        assert sorted_rows(warehouse.table(dimension).read(), *columns) == [
            (greatest,) * len(columns)
        ]


def test_audit_reports_impact_of_case_insensitive_load(spark, sources_of):
    assert sorted_rows(
        audits.audit_case_blind_load(spark, sources_of(**make_mixed_case_sources()))
    ) == [
        ("feed", None, 8, 1, 1, 0, 0, 0, 0),
        ("payments", 2017, 1, 2, 2, 0, -5, 15, 0),
        ("payments", 2017, 5, 0, 1, 7, 0, 0, 0),
        ("reservations", 2017, 5, 0, 1, 40, 0, 0, 0),
    ]
