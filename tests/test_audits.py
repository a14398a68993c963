"""Tests for the audits using hand-computed cases and reconciliation against the fact tables."""

import re
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tantiem import audits, marts
from tests.ledger import (
    analogy,
    commission,
    make_source_tables,
    payment,
    process,
    make_records,
    report_row,
    report_work,
    reservation,
    snapshot,
)
from tests.support import sorted_rows


def test_reconciliation_totals_match_fact_table(spark, rough_sources):
    audit_by_year = audits.reconcile_payment_load(spark, rough_sources).groupBy(
        "load_year"
    )
    fact_by_year = marts.fact_payments(spark, rough_sources).groupBy("load_year")
    assert sorted_rows(audit_by_year.sum("fact_rows", "fact_amount")) == sorted_rows(
        fact_by_year.agg(count("*"), F.sum("AmountDistributed"))
    )


def test_report_row_and_work_must_match_through_same_analogy(spark, sources_of):
    tables = make_source_tables(
        process_records=[process(), commission(), analogy(1, 8), analogy(1, 9)],
        report_rows=[report_row(processkey=8)],
        report_works=[report_work(processkey=9)],
    )
    reconciliation_df = audits.reconcile_payment_load(spark, sources_of(**tables))
    assert sorted_rows(reconciliation_df) == [(2017, "no_report_work", 1, 70, 0, 0)]


def test_reconciliation_handles_join_explosion(spark, sources_of):
    num_copies = 1000
    tables = make_source_tables(
        process_records=[*[process()] * num_copies, commission(commissionpercent=100)],
        report_rows=[report_row()] * num_copies,
        report_works=[report_work()] * num_copies,
    )
    reconciliation_df = audits.reconcile_payment_load(spark, sources_of(**tables))
    assert sorted_rows(reconciliation_df) == [
        (2017, "multiplied", 1, 70, num_copies**4, 70 * num_copies**4)
    ]


def test_audits_report_commission_that_fails_the_load(spark, sources_of):
    records = [commission(commissionpercent=percent) for percent in (20, 50, 100)]
    source_dir = sources_of(**make_source_tables(process_records=records))
    unconvertible_df = audits.audit_unconvertible_values(spark, source_dir)
    assert sorted_rows(unconvertible_df) == [("commission", "100.00", 1)]
    assert sorted_rows(audits.audit_commission_conflicts(spark, source_dir)) == [
        (2017, 1, 20, 50, 1, 60)
    ]


def test_duplicate_payments_span_load_years_and_exclude_reversals(spark, sources_of):
    duplicates = [payment(), payment(load_year=2016), payment(typeofright="PR  ")]
    source_dir = sources_of(
        payments=[*duplicates, payment(amount=-70), payment(typeofright="pr")]
    )
    assert sorted_rows(audits.audit_repeated_payments(spark, source_dir)) == [
        (1, 1, 2, 140, 3)
    ]


def test_deductions_are_classified_by_first_matching_rule(spark, sources_of):
    deduction_rows = [
        (2, 3, 5),
        (3, 3, 5),
        (3, 4, -5),
        (4, None, 10),
        (5, 3, 4),
        (6, 3, 10),
        (6, 3, 10),
        (None, 3, 1),
    ]
    deductions = make_records(
        "deduction",
        "typeofright processkey deducttype deductamount",
        *(("PR ", *row) for row in deduction_rows),
    )
    payments = [
        *(payment(processkey=key) for key in (3, 4, 5, 6, 6)),
        payment(deductamount=None),
        payment(typeofright=None),
    ]
    reconciliation_df = audits.reconcile_deductions(
        spark, sources_of(payments=payments, process_records=deductions)
    )
    assert sorted_rows(reconciliation_df.drop("load_year", "typeofright")) == [
        (1, 0, 0, 0, 0, "no_ledger"),
        (2, 0, 5, 0, -5, "no_payments"),
        (3, 10, 0, 0, 10, "zero_ledger"),
        (4, 10, 10, 10, 0, "untyped"),
        (5, 10, 4, 0, 6, "differs"),
        (6, 20, 20, 0, 0, "agrees"),
    ]


def test_orphan_audit_flags_null_keys_and_ignores_dimension_duplicates(
    spark, sources_of
):
    payments = [
        payment(iceworkkey=work_key, distributionkey=5) for work_key in (1, 2, 2)
    ]
    reservations = [
        reservation(),
        reservation(approvedfordistribution=0, reservedamount=None),
    ]
    approvals = make_records("approval", "ascid", (0,), (1,), (1,))
    tables = make_source_tables(
        payments=payments,
        reservations=reservations,
        work_history=[snapshot(1, 1)],
        code_lists=approvals,
    )
    assert sorted_rows(audits.audit_orphan_keys(spark, sources_of(**tables))) == [
        ("ApprovedForDistributionKey", "0", 1, 0),
        ("CountryOfUseCode", "SE", 3, 210),
        ("DistKey", "5", 3, 210),
        ("IceIPBaseKey", None, 3, 210),
        ("IceIPNameKey", None, 3, 210),
        ("IceWorkKey", "2", 2, 140),
        ("ProductionKey", None, 3, 210),
    ]


def test_usage_is_unpaid_without_payment_or_reservation_in_paying_process(
    spark, sources_of
):
    analogy_usages = [
        (1, 10),
        (2, 10),
        (3, 10),
        (3, 30),
        (3, None),
        (4, None),
        (None, 10),
    ]
    source_dir = sources_of(
        process_records=[
            process(),
            process(),
            analogy(1, 8),
            process(processkey=8, distributionstatus="-"),
        ],
        report_works=[
            report_work(processkey=8, workkey=work_key, duration=seconds)
            for work_key, seconds in analogy_usages
        ],
        payments=[
            payment(workkey=1, amount=None, load_year=2013),
            payment(processkey=8, workkey=3),
        ],
        reservations=[reservation(workkey=2, approvedfordistribution=3)],
    )
    assert sorted_rows(audits.unpaid_usage(spark, source_dir)) == [
        (1, 2, 3, 3, 30),
        (1, 2, 3, 4, None),
    ]


def test_reservations_are_classified_by_first_matching_exclusion_reason(
    spark, sources_of
):
    other_processes = [
        process(processkey=2, distributionphase="D1"),
        process(processkey=3),
    ]
    reservations = [
        *(
            reservation(approvedfordistribution=code, processkey=None)
            for code in (None, 3, 0)
        ),
        *(reservation(processkey=key) for key in (1, 1, 2, 3)),
        reservation(reportrowkey=7),
        reservation(reportrowkey=None, reservedamount=None),
    ]
    source_dir = sources_of(
        process_records=[process(), commission(), *other_processes],
        report_rows=[
            report_row(),
            *[report_row(reportrowkey=7)] * 3,
            report_row(reportrowkey=None),
        ],
        reservations=reservations,
    )
    assert sorted_rows(
        audits.reconcile_reservation_load(spark, source_dir).drop("load_year")
    ) == [
        ("excluded", 2, 80, 0, 0),
        ("loaded", 2, 80, 2, 80),
        ("multiplied", 1, 40, 3, 120),
        ("no_commission", 1, 40, 0, 0),
        ("no_process", 1, 40, 0, 0),
        ("no_report_row", 1, 0, 0, 0),
        ("not_complete", 1, 40, 0, 0),
    ]


def test_unmatched_feed_works_are_reported_with_reason(spark, sources_of):
    reference_rows = [(1, 5, "NDREF", 1)] * 2 + [
        (2, 5, "NDREF", 1),
        (2, 5, "OTHER", 2),
        (3, None, "NDREF", 1),
    ]
    reference_rows += [
        (4, 5, "NDREF", 1),
        (4, 6, "NDREF", 1),
        (5, 5, "NDREF", 9),
        (5, 6, "NDREF", None),
    ]
    references = make_records(
        "reference",
        "reference workkey reftype refseqnbr",
        *((f"{key:09}", *rest) for key, *rest in reference_rows),
    )
    payments = [
        {"workkey": key, "amount": 2} for key in (None, 1, 2, 3, 4, 5, 6, 6, 10**9)
    ]
    source_dir = sources_of(feed_payments=payments, catalogue_records=references)
    assert sorted_rows(audits.unmatched_feed_works(spark, source_dir)) == [
        (None, "no_id", 1, 2),
        (2, "superseded", 1, 2),
        (3, "no_work", 1, 2),
        (4, "ambiguous", 1, 2),
        (5, "ambiguous", 1, 2),
        (6, "no_reference", 2, 4),
        (10**9, "too_long", 1, 2),
    ]


def test_profile_orders_by_native_type_and_reports_all_null_columns(spark, sources_of):
    timestamps = [datetime(2016, 5, 4, 1, 2, 3, micros) for micros in (1, 2)]
    rows = [
        {"reportkey": key, "countryofuse": code}
        for key, code in zip((9, 10), ("SE", " "))
    ]
    rows += [{"dateofuse": timestamp, "load_year": 2016} for timestamp in timestamps]
    profile_df = audits.profile_sources(spark, sources_of(report_rows=rows))
    empty_stats = (0, 0, None, None, None, 0)
    timestamp_str = "2016-05-04 01:02:03"
    assert sorted_rows(profile_df.drop("table_name", "kind")) == [
        (2016, "countryofuse", 2, 2, *empty_stats),
        (2016, "dateofuse", 2, 0, 0, 2, timestamp_str, timestamp_str, timestamp_str, 1),
        (2016, "reportkey", 2, 2, *empty_stats),
        (2017, "countryofuse", 2, 0, 1, 2, " ", "SE", " ", 1),
        (2017, "dateofuse", 2, 2, *empty_stats),
        (2017, "reportkey", 2, 0, 0, 2, "9", "10", "9", 1),
    ]


def test_profile_shuffle_partitions_scale_with_source_size(
    spark, sources_of, small_tasks, written_plans
):
    works = [{"workkey": key} for key in [*range(1276), 7, 9, None, None]]
    profile_df = audits.profile_sources(spark, sources_of(report_works=works))
    assert sorted_rows(profile_df) == [
        ("report_works", None, 2017, "workkey", 1280, 2, 0, 1276, "0", "1275", "7", 2)
    ]
    [plan] = written_plans.values()
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plan)) == {
        "20"
    }
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas|InArrow|SinglePartition", plan
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
