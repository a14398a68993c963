"""Test reports against hand-calculated results and check approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from tantiem import reports
from tests.ledger import (
    make_source_tables,
    payment,
    make_records,
    report_row,
    report_work,
    reservation,
)
from tests.support import read_source, sorted_rows


def _normalize_code(code):
    return None if code is None else code.rstrip(" ")


@pytest.fixture(scope="module", params=["rough", "scrambled"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_sources")


@pytest.fixture(scope="module")
def lines(folder):
    return read_source(folder, "payments")


def test_holder_year_change_tracks_lapsed_and_returning_holders(spark, sources_of):
    payouts = [(1, 2013, 10), (1, 2016, None), (2, 2017, 5)]
    lines = [
        payment(iceipbasekey=key, load_year=year, amount=net)
        for key, year, net in payouts
    ]
    folder = sources_of(**make_source_tables(range(2013, 2018), payments=lines))
    assert sorted_rows(reports.holder_year_change(spark, folder)) == [
        (1, 2013, 10, None, "new"),
        (1, 2014, 0, -10, "lapsed"),
        (1, 2015, 0, 0, "inactive"),
        (1, 2016, 0, 0, "returned"),
        (1, 2017, 0, 0, "lapsed"),
        (2, 2017, 5, None, "new"),
    ]


def test_earnings_concentration_handles_tied_incomes(spark, sources_of):
    incomes = {2016: [5, 5, 5, 5, 0, -3], 2017: [1] * 149 + [50, 50, 51]}
    lines = [
        payment(iceipbasekey=holder, load_year=year, amount=amount)
        for year, amounts in incomes.items()
        for holder, amount in enumerate(amounts)
    ]
    folder = sources_of(**make_source_tables(incomes, payments=lines))
    weighted_sum = sum(rank * amount for rank, amount in enumerate(incomes[2017], 1))
    assert sorted_rows(reports.earnings_concentration(spark, folder)) == [
        (2016, 4, 20, 0, 0.25, 2),
        (
            2017,
            152,
            300,
            *map(pytest.approx, (2 * weighted_sum / 45600 - 153 / 152, 101 / 300)),
            3,
        ),
    ]


def test_reservation_balance_carries_forward_through_inactive_months(spark, sources_of):
    run = {
        "kind": "distribution",
        "distributionkey": 1,
        "distributiondate": datetime(2016, 11, 30),
    }
    settlement_dates = [datetime(2016, 1, 1), datetime(2017, 1, 31), datetime(1, 1, 1)]
    lines = [
        reservation(distributionkey=1, settledtimestp=day) for day in settlement_dates
    ]
    folder = sources_of(**make_source_tables(reservations=lines, code_lists=[run]))
    assert sorted_rows(reports.reservation_balance(spark, folder)) == [
        ("RR", date(2016, 11, 1), 0, 120, 40, 80),
        ("RR", date(2016, 12, 1), 80, 0, 0, 80),
        ("RR", date(2017, 1, 1), 80, 0, 40, 40),
    ]
    for closing_date, age_band in (
        (date(2017, 2, 28), "0-90"),
        (date(2017, 3, 1), "91-365"),
    ):
        ageing_df = reports.reservation_ageing(spark, folder, closing_date=closing_date)
        assert sorted_rows(ageing_df) == [("RR", 1, age_band, 1, 40, 50)]


def test_approx_reach_is_within_tolerance_after_incremental_load(
    spark, folder, lines, warehouse
):
    groups = defaultdict(list)
    for line in lines:
        for year in (line["load_year"], None):
            groups[_normalize_code(line["distributioncode"]), year].append(line)
    *earlier_years, latest_year = sorted({line["load_year"] for line in lines})
    reports.approx_reach(spark, folder, warehouse.root, earlier_years)
    reach = reports.approx_reach(spark, folder, warehouse.root, latest_year).collect()

    assert Counter(row[:3] for row in reach) == Counter(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in reach:
        for estimate, column in (
            (row.works, "iceworkkey"),
            (row.holders, "iceipbasekey"),
        ):
            exact = len({line[column] for line in groups[row[:2]]} - {None})
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_quantiles_are_input_amounts_within_rank_tolerance(spark, folder, lines):
    groups = defaultdict(list)
    for line in (line for line in lines if line["amount"] is not None):
        groups[line["load_year"], _normalize_code(line["selectiontype"])].append(
            line["amount"]
        )
    summaries = reports.approx_amount_quantiles(spark, folder).collect()

    assert Counter(row[:2] for row in summaries) == Counter(list(groups))
    for row in summaries:
        amounts = sorted(groups[row[:2]])
        assert row.line_count == len(amounts)
        assert (row.smallest, row.largest) == (amounts[0], amounts[-1])
        for percentile in (10, 50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = 0.001 * len(amounts) + 1
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, sources_of):
    amounts = [
        Decimal("12345678901234.5678") + Decimal(step) / 10_000 for step in range(200)
    ]
    lines = [{"amount": amount} for amount in amounts] + [
        {"amount": amounts[0], "load_year": 2016}
    ]
    assert sorted_rows(
        reports.approx_amount_quantiles(spark, sources_of(payments=lines))
    ) == [
        (2016, None, 1, *[amounts[0]] * 6),
        (2017, None, 200, *(amounts[rank - 1] for rank in (1, 20, 100, 180, 198, 200))),
    ]


def test_null_society_name_defaults_to_unknown_before_deduplication(spark, sources_of):
    societies = make_records(
        "society", "scslsk scland scakny", ("ZZ", "SE", None), ("ZZ", "SE", "Alpha")
    )
    lines = [payment(societycode="ZZ", usagereportsocietycode="QQ")]
    tables = make_source_tables(
        payments=lines,
        code_lists=societies + make_records("country", "lnland", ("SE",)),
    )
    flows_df = reports.society_flows(spark, sources_of(**tables))
    assert sorted_rows(flows_df, "from_name", "to_name") == [
        ("QQ - Okänt sällskap", "ZZ - Okänt sällskap")
    ]


def test_payout_delay_uses_latest_distribution_date_and_skips_missing_dates(
    spark, sources_of
):
    dates = [
        (1, (2016, 5, 1)),
        (2, (2010, 1, 1)),
        (2, (2017, 5, 4, 23)),
        (3, (2017, 5, 5)),
    ]
    runs = make_records(
        "distribution",
        "distributionkey distributiondate",
        *((run, datetime(*date_parts)) for run, date_parts in dates),
        (4,),
    )
    undated_key = {"reportrowkey": 9}
    tables = make_source_tables(
        payments=[
            *(payment(distributionkey=run) for run in (1, 2, 3, 3, 4, None)),
            payment(distributionkey=3, **undated_key),
        ],
        report_rows=[
            report_row(),
            report_row(dateofuse=datetime(1900, 1, 1), **undated_key),
        ],
        report_works=[report_work(), report_work(**undated_key)],
        code_lists=runs,
    )
    assert sorted_rows(reports.payout_delay(spark, sources_of(**tables))) == [
        (2017, "RR", 4, 273.5, 365, 366, 140)
    ]


def test_finds_frequent_works_when_cardinality_exceeds_sketch_capacity(
    spark, sources_of
):
    works = [
        *range(1000, 61_000),
        *(work for work in range(1, 300) for _ in range(work)),
    ]
    lines = [{"iceworkkey": work} for work in sorted(works, key=lambda work: work % 7)]
    frequent_works = reports.approx_frequent_works(
        spark, sources_of(payments=[*lines, {}])
    ).collect()

    counts, total = Counter(works), len(works)
    assert {row.iceworkkey for row in frequent_works} >= {
        w for w, n in counts.items() if n >= 0.002 * total
    }
    for row in frequent_works:
        assert row.year_lines == total
        assert counts[row.iceworkkey] >= 0.001 * total
        assert abs(row.approx_lines - counts[row.iceworkkey]) <= 0.001 * total
