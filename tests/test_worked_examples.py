"""Tests for marts, audits and reports using small synthetic datasets and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from tantiem import audits, marts, reports
from tests.ledger import (
    analogy,
    deduction,
    grade,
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


def test_deduction_shares_include_null_types_in_total_and_exclude_zero_totals(
    spark, sources_of
):
    offsetting_deductions = [
        {**deduction(3, amount), "typeofright": "MR"} for amount in (5, -5)
    ]
    deductions = [
        deduction(3, 1),
        deduction(4, 3),
        deduction(9, -1),
        deduction(None, 3),
        *offsetting_deductions,
    ]
    expected_shares = [Decimal("0.166666666667"), 0.5, Decimal("-0.166666666667")]
    shares_df = marts.stg_deduction_shares(
        spark, sources_of(process_records=deductions)
    )
    assert sorted_rows(shares_df) == [(2017, 1, "PR", 1, 3, -1, *expected_shares)]


def test_member_identity_derives_birth_date_or_organisation_number_by_type(
    spark, sources_of
):
    # The members and identity numbers are synthetic.
    members = make_records(
        "member",
        "mdmdnr mdmdty mdnamn mdfnmn mdopnr",
        (1, "01", "Ek", "Ek", 197002280000),
        (2, "03", "Ek", None, 197002300000),
        (3, "02", "Ton AB", "ton ab ", 5500000000),
        (3, "02", "Ton AB", "Noter", 0),
        (4, "05", "No profile"),
    )
    source_dir = sources_of(member_register=members)
    columns = ["MdlMedlemsnr", "MdlNamn", "MdlFodelseDatum", "MdlOrganisationsnr"]
    assert sorted_rows(marts.member_identity(spark, source_dir), *columns) == [
        (1, "Ek, Ek", date(1970, 2, 28), None),
        (2, "Ek", None, None),
        (3, "Ton AB", None, "550000-0000"),
        (3, "Ton AB, Noter", None, "0-"),
    ]
    assert sorted_rows(marts.repeated_member_numbers(spark, source_dir)) == [(3, 2, 2)]


def test_code_group_description_and_label_are_aggregated_independently(
    spark, sources_of
):
    columns = "distributioncodegroup distributioncodegroupdescriptionswe"
    processes = make_records(
        "process", columns, (7, "TV"), (7, "TV & radio"), (None, "Live")
    )
    assert sorted_rows(
        marts.dim_code_group(spark, sources_of(process_records=processes))
    ) == [
        (None, "Live", None),
        (7, "TV & radio", "TV (7)"),
    ]


def test_areas_fall_back_to_default_group_and_mandates_pass_through(spark, sources_of):
    source_dir = sources_of(
        code_lists=make_records("area", "aoaoid aotext", ("R ", "Radio"), ("r", None))
        + make_records(
            "area_group", "distareacodekey distareagroupdesc", ("R", "Air"), ("R", None)
        )
        + make_records(
            "mandate", "mandateid mandatename ruleprio", *[(1, " Online ", 2)] * 2
        )
    )
    assert sorted_rows(marts.dim_area(spark, source_dir)) == [
        ("R", "Radio", "Radio (R)", "Air"),
        ("R", "Radio", "Radio (R)", "Övriga"),
        ("r", None, None, "Övriga"),
    ]
    expected_mandate = (1, " Online ", None, None, 2, None, None)
    assert sorted_rows(marts.dim_mandate(spark, source_dir)) == [expected_mandate] * 2


def test_feed_maps_ignore_superseded_links_even_if_latest_is_unmatched(
    spark, sources_of
):
    references = [
        ("A", "NDREF", seq_number, 10 + i)
        for i, seq_number in enumerate((1, 2, 2, None))
    ]
    references += [("B", "NDREF", 1, 20), ("B ", "ISWC", 2, 21)]
    links = [(1, 1, 50), (1, 2, 0), (2, 1, 50)]
    names = [(50, 5, 6), (50, 7, 8), (0, 9, 9)]
    source_dir = sources_of(
        catalogue_records=make_records(
            "reference", "reference reftype refseqnbr workkey", *references
        )
        + make_records("holder_link", "veikey vetkey vecaen", *links)
        + make_records("holder_name", "ipinamenbr ipbasekey ipnamekey", *names)
    )
    expected_work_map = [("A", None, 13), ("A", 2, 11), ("A", 2, 12)]
    assert sorted_rows(marts.feed_work_map(spark, source_dir)) == expected_work_map
    assert sorted_rows(marts.feed_holder_map(spark, source_dir)) == [
        (1, 2, 0, None, None),
        (2, 1, 50, 5, 6),
        (2, 1, 50, 7, 8),
    ]


def test_unique_key_check_distinguishes_duplicate_keys_from_duplicate_rows(
    spark, sources_of
):
    source_dir = sources_of(
        process_records=[process(), process(), process(load_year=2016)],
        report_rows=[
            report_row(reportkey=None),
            report_row(reportkey=None, load_year=2016),
        ],
    )
    assert sorted_rows(audits.check_unique_keys(spark, source_dir)) == [
        ("process", 2017, 1, None, None, 2, 1),
        ("report_rows", 1, None, 3, None, 2, 2),
    ]


def test_share_totals_subtract_reversals(spark, sources_of):
    payments = [payment(usagekey=key, shareprc=60) for key in (1, 2)]
    source_dir = sources_of(
        payments=[*payments, payment(usagekey=2, shareprc=25, amount=-1)],
        reservations=[
            reservation(usagekey=key, reservedshare="39.99") for key in (1, 2)
        ],
    )
    assert sorted_rows(audits.audit_share_totals(spark, source_dir)) == [
        (1, 2, 3, 35, Decimal("39.99"), Decimal("25.01"))
    ]


def test_uppercase_grade_audit_counts_only_payments_in_same_distribution(
    spark, sources_of
):
    source_dir = sources_of(
        work_history=[
            grade(1, 5, "B"),
            grade(1, 5, "B "),
            grade(2, 5, "B"),
            grade(3, 5, "b"),
        ],
        payments=[payment(iceworkkey=1, distributionkey=key) for key in (5, 5, 6)],
    )
    assert sorted_rows(audits.audit_grade_case(spark, source_dir)) == [
        (5, "B", 2, 1, 2, 140)
    ]


def test_top_works_breaks_ties_by_work_key(spark, sources_of):
    earnings = [(9, 1, 5), (9, 2, 5), (8, 1, 10), (7, 1, 1), (None, 1, 99)]
    payments = [
        payment(iceworkkey=work, iceipbasekey=holder, amount=amount)
        for work, holder, amount in earnings
    ]
    source_dir = sources_of(
        **make_source_tables(
            payments=payments, work_history=[snapshot(9, 1, worktitle="Tune")]
        )
    )
    assert sorted_rows(reports.top_works_by_area(spark, source_dir, places=2)) == [
        (2017, "RR", 1, 8, None, 10, 1),
        (2017, "RR", 2, 9, "Tune", 10, 2),
    ]


def test_usage_with_multiple_payments_is_counted_once(spark, sources_of):
    tables = make_source_tables(
        payments=[payment(numberofuses=2), payment(numberofuses=3), payment(workkey=5)],
        report_rows=[report_row(dateofuse=datetime(2016, 6, 30, 23))],
        report_works=[report_work(), report_work(workkey=5)],
    )
    assert sorted_rows(
        reports.country_usage_by_quarter(spark, sources_of(**tables))
    ) == [("SE", date(2016, 4, 1), 2, 3, 540, 210)]


def test_reverted_title_starts_new_validity_period(spark, sources_of):
    titles = {1: "A", 4: "A", 5: "a", 9: "A"}
    history = [
        snapshot(1, distribution_key, worktitle=title)
        for distribution_key, title in titles.items()
    ]
    assert sorted_rows(
        reports.work_change_history(spark, sources_of(work_history=history * 2))
    ) == [
        (1, 1, 5, "A", None, None, 2),
        (1, 5, 9, "a", None, None, 1),
        (1, 9, None, "A", None, None, 1),
    ]


def test_mandate_share_is_fraction_of_distribution_total_or_null_if_total_is_zero(
    spark, sources_of
):
    feed_rows = [(1, 7, 30), (1, None, 10), (2, 7, 5), (2, 7, -5)]
    source_dir = sources_of(
        feed_payments=[
            dict(zip(["distributionkey", "mandateid", "amount"], row))
            for row in feed_rows
        ],
        code_lists=make_records(
            "mandate", "mandateid mandatename", (7, "Radio"), (7, "Online")
        ),
    )
    assert sorted_rows(reports.mandate_earnings(spark, source_dir)) == [
        (1, None, None, 1, 0, 0, 10, 0.25),
        (1, 7, "Radio", 1, 0, 0, 30, 0.75),
        (2, 7, "Radio", 2, 0, 0, 0, None),
    ]


def test_feed_line_matching_multiple_works_is_counted_once(spark, sources_of):
    references = [("000000001", "NDREF", work_key) for work_key in (8, 9)] + [
        ("000000002", "NDREF", 8)
    ] * 2
    source_dir = sources_of(
        feed_payments=[
            {"distributionkey": 5, "workkey": key, "amount": key} for key in (1, 2, 3)
        ],
        catalogue_records=make_records(
            "reference", "reference reftype workkey", *references
        ),
    )
    assert sorted_rows(audits.feed_match_rates(spark, source_dir)) == [
        (5, "none", "none", 1, 1, 3),
        (5, "one", "none", 1, 1, 2),
        (5, "several", "none", 1, 1, 1),
    ]


def test_split_check_compares_holders_only_for_works_both_paid_and_registered(
    spark, sources_of
):
    payment_keys = [(1, 10), (1, 11), (2, 10)]
    registered_shares = [(1, 10, 60), (1, 12, 30), (3, 10, 100)]
    source_dir = sources_of(
        payments=[
            payment(iceworkkey=work, iceipbasekey=holder)
            for work, holder in payment_keys
        ],
        catalogue_records=make_records(
            "work_share", "workkey ipbasekey shareprc", *registered_shares
        ),
    )
    assert sorted_rows(audits.catalogue_split_check(spark, source_dir)) == [
        (1, 11, "paid_not_registered", 1, 70, 0, 90),
        (1, 12, "registered_not_paid", 0, 0, 30, 90),
    ]


def test_production_earnings_per_music_minute_are_computed_except_for_placeholders(
    spark, sources_of
):
    production_keys = {
        "processkey": 1,
        "reportkey": 2,
        "reportrowkey": 3,
        "localprodkey": 6,
    }
    production_attributes = {
        "distributionkey": 5,
        "productionname": "News",
        "totalmusicduration": 120,
    }
    tables = make_source_tables(
        payments=[
            payment(selectiontype="TV", localprodkey=key) for key in (6, 6, 0, None)
        ],
        report_rows=[report_row(selecttype="TV")],
        report_productions=[production_keys | production_attributes],
        code_lists=make_records("event_link", "distributionkey", (5,)),
    )
    assert sorted_rows(reports.production_earnings(spark, sources_of(**tables))) == [
        ("TV-0", "Ingen produktion", 0, 1, 0, 1, 70, None),
        ("TV-6", "News", 120, 2, 0, 1, 140, 70),
    ]


def test_work_earnings_combine_payment_feed_and_reservation_facts(spark, sources_of):
    settlement_timestamps = [datetime(1, 1, 1), datetime(2017, 1, 1)]
    reference = ("000000001", "NDREF", 9)
    tables = make_source_tables(
        payments=[payment(iceworkkey=9, iceipbasekey=holder) for holder in (10, 11)],
        reservations=[
            reservation(iceworkkey=9, settledtimestp=ts) for ts in settlement_timestamps
        ],
        feed_payments=[{"workkey": 1, "ipkey": 2, "amount": 3}, {"amount": 4}],
        catalogue_records=make_records(
            "reference", "reference reftype workkey", reference
        )
        + make_records("holder_link", "veikey vecaen", (2, 50))
        + make_records("holder_name", "ipinamenbr ipbasekey", (50, 10)),
    )
    assert sorted_rows(
        reports.work_earnings_all_sources(spark, sources_of(**tables))
    ) == [
        (None, 0, 4, 4, 0, 0, 0, 0),
        (9, 140, 3, 143, 80, 40, 2, 1),
    ]


def test_member_earnings_use_lower_median_for_even_holder_count(spark, sources_of):
    earnings = [(1, 1), (1, 1), (2, 3), (3, 5), (4, 90), (5, 7), (None, 8)]
    columns = "iceipbasekey distributionkey localsocietyaffnbr"
    tables = make_source_tables(
        payments=[
            payment(iceipbasekey=holder, amount=amount) for holder, amount in earnings
        ],
        holder_history=make_records(
            "holder", columns, *[(key, 1, "30") for key in (1, 2, 3, 4)]
        ),
        member_register=make_records(
            "member", "mdmdnr mdmdty mdknkd", (30, "01", "2"), (30, "01", "1")
        ),
    )
    assert sorted_rows(
        reports.member_earnings_by_region(spark, sources_of(**tables))
    ) == [
        (2017, None, None, None, 1, 7, 7),
        (2017, "1 - Upphovsperson", "1 - Kvinna", None, 4, 100, 3),
    ]


def test_distribution_on_date_of_death_is_not_flagged(spark, sources_of):
    distributions = [(key, datetime(2017, 3, key, 18)) for key in (5, 6)]
    deceased_holder = (1, 1, datetime(2017, 3, 5))
    tables = make_source_tables(
        payments=[
            payment(iceipbasekey=1, distributionkey=key) for key, _ in distributions
        ],
        holder_history=make_records(
            "holder",
            "iceipbasekey distributionkey dateofdeath",
            deceased_holder,
            deceased_holder,
        ),
        code_lists=make_records(
            "distribution", "distributionkey distributiondate", *distributions
        ),
    )
    assert sorted_rows(
        reports.payments_to_flagged_holders(spark, sources_of(**tables))
    ) == [(1, 6, date(2017, 3, 6), date(2017, 3, 5), True, False, 1, 70)]


def test_analogy_funding_reports_payments_per_source_process(spark, sources_of):
    tables = make_source_tables(
        report_rows=[report_row(processkey=8, load_year=2014)],
        report_works=[report_work(processkey=8)],
    )
    tables["process_records"] += [analogy(1, 8), analogy(1, 9)]
    assert sorted_rows(reports.analogy_funding(spark, sources_of(**tables))) == [
        (2017, 1, 8, 2014, 3, 1, 0, 70),
        (2017, 1, 9, None, None, 0, 0, 0),
    ]


def test_payment_uses_latest_grade_as_of_its_distribution(spark, sources_of):
    tables = make_source_tables(
        payments=[payment(iceworkkey=1, distributionkey=key) for key in (1, 2, 3, 4)],
        work_history=[
            grade(1, 2, "b"),
            grade(1, 2, "c"),
            grade(1, 4, "E"),
            grade(1, 9, "d"),
        ],
    )
    assert sorted_rows(
        reports.earnings_by_grade_as_of(spark, sources_of(**tables))
    ) == [
        (2017, "a", "d", 2, 1, 140),
        (2017, "c", "d", 2, 1, 140),
    ]
