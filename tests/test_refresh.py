"""Test what an incremental refresh rebuilds and that its fact tables match a full load."""

import pytest

from tantiem import plans
from tests.ledger import (
    analogy,
    commission,
    payment,
    process,
    report_row,
    report_work,
    reservation,
)
from tests.support import sorted_rows, count_scanned_rows

# Process 3 bases its payments on the reports of process 1, from the previous year.
YEAR_BY_PROCESS = {1: 2016, 2: 2016, 3: 2017, 4: 2017}


def delivery(**extra_rows):
    def make_rows(factory):
        return [
            factory(processkey=key, load_year=year)
            for key, year in YEAR_BY_PROCESS.items()
        ]

    tables = {
        "process_records": [*make_rows(process), *make_rows(commission), analogy(3, 1)],
        "report_rows": make_rows(report_row),
        "report_works": make_rows(report_work),
        "payments": make_rows(payment),
        "reservations": [],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in tables.items()}


def test_refresh_scans_shared_fact_inputs_and_unchanged_years_once(
    spark, sources_of, warehouse, written_plans
):
    new_payments = [
        payment(processkey=None),
        payment(processkey=4, amount=None),
        payment(processkey=4),
    ]
    reservations = [
        reservation(load_year=2016),
        reservation(processkey=None, load_year=2015),
    ]
    plans.refresh_facts(
        spark, sources_of(**delivery(reservations=reservations)), warehouse.root
    )
    written_plans.clear()
    updated_tables = delivery(
        reservations=reservations,
        payments=new_payments,
        process_records=[analogy(3, None)],
    )
    result_df = plans.refresh_facts(spark, sources_of(**updated_tables), warehouse.root)
    assert sorted_rows(result_df) == [
        ("payments", 2016, "kept", 2, 2, 140, 140),
        ("payments", 2017, "reloaded", 2, 5, 140, 280),
        ("reservations", 2015, "kept", 0, 0, 0, 0),
        ("reservations", 2016, "kept", 1, 1, 40, 40),
    ]
    assert count_scanned_rows(result_df) == 2 + (2 + 5) + 1
    assert sum("EqualTo(kind,analogy)" in plan for plan in written_plans.values()) == 1
    assert sum("xxhash64(report_rows" in plan for plan in written_plans.values()) == 1
