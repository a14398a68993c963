"""Hand-computed cases for nulls, ties and duplicates in the dimensions. All names are fictional."""

from datetime import date, datetime

from tantiem import marts
from tantiem.marts.members import DUPLICATE_MEMBERS_TABLE
from tests.ledger import make_records
from tests.support import sorted_rows

HOLDER_COLUMNS = (
    "iceipbasekey distributionkey ipbfirstname ipbname localsocietyaffnbr dateofdeath"
)


def members(columns, *rows):
    return [{"mdmdty": "01", **row} for row in make_records("member", columns, *rows)]


def test_holders_keep_ties_and_join_members_on_parsed_member_number(spark, sources_of):
    snapshots = make_records(
        "holder",
        HOLDER_COLUMNS,
        (1, 4, "Old", "Name", "7"),
        (1, 5, " Ada", "  Lind ", " 007 ", datetime(1899, 12, 30, 8)),
        (1, 5, "  ", "Lind", "7x", datetime(2001, 2, 3, 4)),
        *[(2, 1, "Bo", None, " ")] * 2,
        (3, 1, None, "Solo", "9"),
        (None, 9, "No", "Key"),
        (4, None, "No", "Run"),
    )
    register = members("mdmdnr", (7,), (0,), (9,), (9,), (None,))
    holders_df = marts.dim_rights_holder(
        spark, sources_of(holder_history=snapshots, member_register=register)
    )
    assert sorted_rows(holders_df, *holders_df.columns[:5]) == [
        (1, "Ada Lind ", "Ada Lind  (1)", None, 7),
        (1, "Lind", "Lind (1)", date(2001, 2, 3), None),
        *[(2, None, None, None, 0)] * 2,
        *[(3, "Solo", "Solo (3)", None, 9)] * 2,
    ]


def test_latest_name_requires_holder_in_same_distribution_run(spark, sources_of):
    holders = make_records(
        "holder",
        HOLDER_COLUMNS,
        (1, 1, "A", "Lind"),
        (1, 2, "Ada", "Lind"),
        (1, 2, "X", None),
        (None, 2),
    )
    names = make_records(
        "name",
        "iceipnamekey iceipbasekey distributionkey ipifirstname ipiname",
        (10, 1, 1, "Early", "Name"),
        (10, 1, 2, "", " DJ "),
        *[(11, 1, 1, "Tie", None)] * 2,
        (12, 1, 2, "Superseded", "Name"),
        (12, 1, 3, "Holder", "Missing"),
        (13, None, 2, "No", "Holder"),
        (None, 1, 2, "No", "Key"),
    )
    source_dir = sources_of(holder_history=holders + names)
    assert sorted_rows(marts.dim_rights_holder_name(spark, source_dir)) == [
        (10, "DJ ", "DJ  (10)", 1, None),
        (10, "DJ ", "DJ  (10)", 1, "Ada Lind (1)"),
        *[(11, None, None, 1, "A Lind (1)")] * 2,
    ]


def test_society_is_unknown_without_matching_country(spark, sources_of):
    payments = [
        {"societycode": "A ", "helpsocietycode": "a", "usagereportsocietycode": "B"},
        {"societycode": "A"},
    ]
    societies = make_records(
        "society",
        "scslsk scland scakny",
        ("A", "SE", "Alfa"),
        ("A", "SE ", None),
        ("B", "XX", "Beta"),
    )
    countries = make_records("country", "lnland lnnamn lnname", ("SE", "Sverige", None))
    unknown_label = "{} - Okänt sällskap".format
    source_dir = sources_of(payments=payments, code_lists=societies + countries)
    assert sorted_rows(marts.dim_society(spark, source_dir)) == [
        (None, None, "--", None, None),
        ("A", unknown_label("A"), "SE", "Sverige", unknown_label("A")),
        ("A", "Alfa", "SE", "Sverige", unknown_label("A")),
        ("B", unknown_label("B"), "--", unknown_label("B"), unknown_label("B")),
        ("a", unknown_label("a"), "--", unknown_label("a"), unknown_label("a")),
    ]


def test_each_code_list_applies_its_own_deduplication_rule(spark, sources_of):
    codes = [
        *make_records(
            "distribution_code",
            "distributioncode pdcdescriptionswe",
            ("R ", "A"),
            ("R", "A !"),
            (None, "B"),
        ),
        *make_records(
            "deduction_type",
            "deductiontype deductiontypecode description",
            *[(0, "C ", "Noll")] * 2,
            (1, "c", "x"),
        ),
        *make_records(
            "approval",
            "ascid description",
            (1, "Ett"),
            (1, "Ett"),
            (0, "x"),
            (3, "x"),
            (9, None),
        ),
        *make_records(
            "reservation_status",
            "resstatus resstatusdescriptionswe",
            *[(None, "Öppen")] * 2,
        ),
    ]
    code_lists_df = marts.dim_code_lists(spark, sources_of(code_lists=codes))
    assert sorted_rows(code_lists_df) == [
        (
            "dim_commission_type",
            "0",
            "Inget kommissionsavdrag",
            "Inget kommissionsavdrag",
        ),
        ("dim_commission_type", "0", "Noll", "Noll (0)"),
        ("dim_distribution_code", None, "B", None),
        ("dim_distribution_code", "R", "A !", "A (R)"),
        *[("dim_reservation_approval", "1", "Ett", "Ett (1)")] * 2,
        ("dim_reservation_approval", "9", None, None),
        *[("dim_reservation_status", None, "Öppen", None)] * 2,
        *(("dim_right_type", code, None, None) for code in ("MR", "PR")),
        *(
            ("dim_role_code", code, None, None)
            for code in "A AD AR C CA E SA SE SR TR".split()
        ),
    ]


def test_only_main_addresses_are_used_and_blank_town_is_treated_as_foreign(
    spark, sources_of
):
    register = [
        *members("mdmdnr", (1,), (2,), (3,), (None,)),
        *make_records("member", "mdmdnr mdmdty", (4, "05")),
        *make_records(
            "address",
            "mdmdnr adadnr adadtp",
            (1, 1, "01"),
            (1, 1, "01 "),
            (2, 1, "01"),
            (3, 1, "02"),
            (None, 1, "01"),
        ),
        *make_records(
            "domestic",
            "mdmdnr adadnr asort asponr",
            (1, 1, "Åby ", "111 "),
            (2, 1, " "),
            (3, 1, "x"),
            (None, 1, "x"),
        ),
        *make_records("foreign", "mdmdnr adadnr auland", (2, 1, "NO ")),
    ]
    postcodes = make_records(
        "postcode", "pnponr pnkomu pnlan", ("111", "Kommun", "Län"), (None, "x", "x")
    )
    source_dir = sources_of(member_register=register, code_lists=postcodes)
    assert sorted_rows(marts.member_address(spark, source_dir)) == [
        (None, None, None, None, None, None),
        *[(1, "SE", "Åby ", "111", "Kommun", "Län")] * 2,
        (2, "NO", " ", None, None, None),
        (3, None, None, None, None, None),
    ]


def test_status_codes_are_parsed_as_numbers_but_reasons_join_on_strings(
    spark, sources_of
):
    register = members(
        "mdmdnr mdmdst mdsokd mdknkd mdaudt",
        (1, "1 ", "A", " ", 0),
        (2, "01", "A", "x", None),
        (3, "5"),
        (4,),
    )
    reasons = make_records(
        "status_reason",
        "somdst sosokd sonamn",
        ("1", "A", "Ny"),
        ("1", "A ", None),
        ("5", None, "x"),
    )
    status_df = marts.member_status(
        spark, sources_of(member_register=register, code_lists=reasons)
    )
    columns = (
        "MdlMedlemsnr",
        "MdlStatus",
        "MdlStatusOrsak",
        "MdlKon",
        "MdlAvlidenUpphort",
    )
    assert sorted_rows(status_df, *columns) == [
        (1, "1 - Ansluten", None, "0 - Okänd", "Ej avliden/upphört"),
        (1, "1 - Ansluten", "A - Ny", "0 - Okänd", "Ej avliden/upphört"),
        (2, "1 - Ansluten", None, "Okänt värde (x)", "Avliden/upphört"),
        (3, "Okänd status (5)", None, None, "Avliden/upphört"),
        (4, None, None, None, "Avliden/upphört"),
    ]


def test_all_duplicate_member_numbers_are_reported(
    spark, sources_of, warehouse, caplog
):
    register = members("mdmdnr", *zip([*range(10), *range(9)]))
    assert (
        marts.stg_member(
            spark, sources_of(member_register=register), warehouse.root
        ).count()
        == 19
    )
    duplicates_table = warehouse.table(DUPLICATE_MEMBERS_TABLE)
    assert sorted_rows(duplicates_table.read()) == [(number, 2) for number in range(9)]
    assert (
        f"9 member numbers occur more than once; all are in {duplicates_table.path}"
        in caplog.text
    )


def test_work_profile_deduplicates_values_but_sums_duplicate_shares(spark, sources_of):
    catalogue = [
        *make_records("header", "workkey label", (1, "B"), (1, "a"), (None, "x")),
        *make_records(
            "title", "workkey label", (1, "b "), (1, ""), (1, "b "), (1, None)
        ),
        *make_records(
            "work_share",
            "workkey ipnamekey ipbasekey shareprc",
            *[(1, 5, 6, 40)] * 2,
            (1, None, None, 1),
        ),
        *make_records(
            "holder_name", "ipnamekey label", (5, "Ek"), (5, "Alm"), (None, "x")
        ),
        *make_records(
            "reference",
            "workkey reference reftype refseqnbr",
            (1, "07 ", "NDREF", 2),
            (2, "07", "NDREF", 1),
        ),
    ]
    source_dir = sources_of(catalogue_records=catalogue)
    assert sorted_rows(marts.catalogue_work_profile(spark, source_dir)) == [
        (1, True, "a", ["", "b "], [], ["Alm", "Ek"], ["07"], 1, 81),
        (2, False, None, [], [], [], [], 0, 0),
    ]
