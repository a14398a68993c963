"""Hand-computed cases for the column functions. Names and identity numbers are fictional."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tantiem.functions import dates, money, text
from tantiem.session import temporary_settings
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that tests an expression over columns a, b, c on (*inputs, expected) cases."""

    def assert_cases(expression, types, cases):
        schema = ", ".join(
            f"{name} {type_}" for name, type_ in zip("abc", types.split())
        )
        df = make_df(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(expression).collect()] == [
            case[-1] for case in cases
        ]

    return assert_cases


def test_labels_are_null_if_any_input_is_null(check):
    cases = [("Radio ", 7, "Radio  (7)"), (None, 7, None), ("Radio", None, None)]
    check(text.label_with_key("a", "b"), "string bigint", cases)
    check(
        text.composite_key("a", "b"),
        "string bigint",
        [("TV", 0, "TV-0"), (None, 1, None)],
    )


def test_label_with_date_uses_placeholder_for_null_date(check):
    cases = [
        ("Vår", date(2017, 3, 5), 9, "Vår -- 2017-03-05 (9)"),
        ("Vår", None, 9, "Vår -- <Saknar datum> (9)"),
        (None, None, 9, None),
    ]
    check(text.label_with_date("a", "b", "c"), "string date bigint", cases)


def test_format_full_name_trims_leading_spaces_only(check):
    cases = [
        ("  Ada ", " Ek ", "Ada  Ek "),
        ("  ", " Ek", "Ek"),
        (None, "Ek", "Ek"),
        ("Ada", "", "Ada "),
        ("\tAda", "Ek", "\tAda Ek"),
        ("Ada", None, None),
    ]
    check(text.format_full_name("a", "b"), "string string", cases)


def test_format_register_name_does_not_repeat_organisation_name(check):
    cases = [
        ("Ek", "Ada", False, "Ek, Ada"),
        ("Ek", "", False, "Ek, "),
        ("Ek", "EK ", False, "Ek, EK "),
        ("Ek", "EK ", True, "Ek"),
        ("Ek", None, True, "Ek"),
        (None, "Ada", True, None),
    ]
    check(text.format_register_name("a", "b", col("c")), "string string boolean", cases)


def test_normalise_text_preserves_tabs_and_non_breaking_spaces(check):
    check(text.normalise_text("a"), "string", [("  Å   B\t\xa0C ", "å b\t\xa0c")])


def test_zero_pad_never_truncates_keys(check):
    cases = [
        (123, "000000123"),
        (123456789, "123456789"),
        (1234567890, None),
        (None, None),
    ]
    check(text.zero_pad("a", 9), "bigint", cases)


def test_parse_number_accepts_only_digits(check):
    invalid_values = ["+1", "-1", "1.0", "1 2", "1\n", "\t1", "١", "9" * 30, None]
    cases = [(" 0042 ", 42), ("", 0), ("  ", 0), ("0" * 30 + "7", 7)]
    check(
        text.parse_number("a"),
        "string",
        cases + [(value, None) for value in invalid_values],
    )


def test_label_numeric_code_includes_raw_value_for_unknown_codes(check):
    cases = [
        (" 01", "1 - Ja"),
        ("", "0 - Nej"),
        (" 7", "? ( 7)"),
        ("X", "? (X)"),
        (None, None),
    ]
    check(text.label_numeric_code("a", {0: "Nej", 1: "Ja"}, "?"), "string", cases)


def test_allowed_or_default_is_case_sensitive(check):
    check(
        text.allowed_or_default("a", ["b"], "a"),
        "string",
        [("b", "b"), ("B", "a"), (None, "a")],
    )


def test_format_organisation_number_splits_by_length(check):
    cases = [
        (1234567890, "123456-7890"),
        (123456789012, "12345678-9012"),
        (0, "0-"),
        (None, None),
    ]
    check(text.format_organisation_number("a"), "bigint", cases)


def test_numeric_dates_are_parsed_only_if_valid(check):
    invalid_dates = [0, 20170229, 20171301, 2017011, 201701011, -2017011, None]
    cases = [
        (20160229, date(2016, 2, 29)),
        *((number, None) for number in invalid_dates),
    ]
    check(dates.date_from_number("a"), "bigint", cases)
    cases = [(198001020000, date(1980, 1, 2)), (198002300000, None), (0, None)]
    check(dates.birth_date("a"), "bigint", cases)


def test_duration_is_parsed_by_position(check):
    cases = [
        ("01:02:03", 3723),
        ("25:00:00", 90000),
        ("", 0),
        ("00:04", 240),
        (" 1: 2", 3720),
    ]
    check(
        dates.parse_duration_seconds("a"),
        "string",
        [*cases, ("3:25", None), (None, None)],
    )


def test_placeholder_dates_become_null(check):
    cases = [
        (datetime(1989, 12, 31, 23, 59), None),
        (datetime(1990, 1, 1), date(1990, 1, 1)),
    ]
    check(dates.date_of_use("a"), "timestamp_ntz", cases)
    cases = [
        (datetime(1, 1, 1), None),
        (datetime(1, 1, 1, 12), date(1, 1, 1)),
        (None, None),
    ]
    check(dates.settled_date("a"), "timestamp_ntz", cases)
    cases = [
        (datetime(1899, 12, 30, 12), None),
        (datetime(2001, 2, 3, 4), date(2001, 2, 3)),
    ]
    check(dates.date_of_death("a"), "timestamp_ntz", cases)


def test_shift_to_first_month_of_quarter_preserves_day(check):
    shifted_date = dates.same_day_in_first_month_of_quarter("a")
    cases = [
        (date(2017, 6, 15), date(2017, 4, 15)),
        (date(2017, 3, 31), date(2017, 1, 31)),
    ]
    check(shifted_date, "date", [*cases, (None, None)])
    with pytest.raises(PySparkException, match="2017-05-31 has no counterpart"):
        check(shifted_date, "date", [(date(2017, 5, 31), None)])


@pytest.mark.parametrize("ansi", [True, False])
def test_commission_of_100_percent_is_an_error(spark, check, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cases = [(Decimal(20), Decimal("0.25")), (Decimal("99.99"), 9999), (None, None)]
        check(money.commission_factor("a"), "decimal(5,2)", cases)
        with pytest.raises(PySparkException, match="100 percent"):
            check(money.commission_factor("a"), "decimal(5,2)", [(Decimal(100), None)])


def _random_decimals(rng, max_digits, scale, count=3000):
    limits = (10 ** rng.randint(1, max_digits) for _ in range(count))
    return [
        Decimal(f"{rng.randrange(1 - limit, limit) or 1}e-{scale}") for limit in limits
    ]


def test_products_and_ratios_are_rounded_exactly_once(check):
    rng = random.Random(1)
    amounts = _random_decimals(rng, 14, 4)
    totals = _random_decimals(rng, 14, 4)
    factors = _random_decimals(rng, 24, 12)
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        products = [
            (a, f, (a * f).quantize(Decimal("1e-4"))) for a, f in zip(amounts, factors)
        ]
        ratios = [
            (a, t, (a / t).quantize(Decimal("1e-12"))) for a, t in zip(amounts, totals)
        ]
    products += [
        (Decimal("0.0001"), Decimal("0.499999999999"), 0),
        (Decimal("-0.0001"), Decimal("0.5"), Decimal("-0.0001")),
    ]
    check(money.multiply_amount("a", "b"), "decimal(20,4) decimal(38,12)", products)
    check(money.ratio("a", "b"), "decimal(38,4) decimal(38,4)", ratios)
