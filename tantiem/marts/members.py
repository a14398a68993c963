"""Profiles of the authors and publishers in the society's member register.

A profile has three parts, each also available as a separate table: identity, status and address.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, rtrim, when

from tantiem.functions.dates import birth_date
from tantiem.functions.text import (
    label_numeric_code,
    format_organisation_number,
    format_register_name,
)
from tantiem.operators.joins import join_lookup, join_skewed
from tantiem.operators.keys import (
    find_duplicate_keys,
    find_duplicate_keys_with_variants,
)
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize

log = logging.getLogger(__name__)

DUPLICATE_MEMBERS_TABLE = "stg_member_repeated_keys"

# Member type codes, the main address type, and the country code for domestic addresses.
PERSON_TYPES = ("01", "03")
ORGANISATION_TYPES = ("02", "04", "07")
MAIN_ADDRESS_TYPE = "01"
HOME_COUNTRY = "SE"

# Mappings from register codes to the Swedish labels shown in reports.
MEMBER_TYPES = {
    1: "Upphovsperson",
    2: "Förlag",
    3: "Fysisk person",
    4: "Juridisk person",
    7: "Direktlicensgivare",
}
STATUSES = {0: "Registrerad", 1: "Ansluten", 9: "Inaktiv"}
CLOSING_STATES = {
    0: "Ej påbörjat avslut",
    1: "Påbörjat avslut",
    2: "Ärende skapat",
    3: "Slutfört",
}
GENDERS = {0: "Okänd", 1: "Kvinna", 2: "Man"}
YES_NO_LABELS = {0: "Nej", 1: "Ja"}
UNKNOWN_STATUS = "Okänd status"
UNKNOWN_VALUE = "Okänt värde"
NOT_CEASED = "Ej avliden/upphört"
CEASED = "Avliden/upphört"

# Profile columns. Downstream reports depend on these names and their order.
PROFILE_COLUMNS = (
    "MdlMedlemsnr",
    "MdlMedlemstyp",
    "MdlNamn",
    "MdlFodelseDatum",
    "MdlFolkbokforingLand",
    "MdlOrganisationsnr",
    "MdlUpplaggningsdatum",
    "MdlAnslutenFranDatum",
    "MdlAnslutTillDatum",
    "MdlAvlidenUpphort",
    "MdlAvlidenUpphortDatum",
    "MdlStatus",
    "MdlStatusDatum",
    "MdlStatusOrsak",
    "MdlStatusOrsaksdatum",
    "MdlStatusAvslut",
    "MdlKon",
    "MdlSprakKod",
    "MdlSallskapsbyte",
    "MdlStoppadUtbetalning",
    "MdlLandKod",
    "MdlSvenskOrt",
    "MdlPostNr",
    "MdlKommun",
    "MdlLan",
)


def member_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return members' display names, birth dates or organisation numbers, and membership dates."""
    columns = _identity_columns()
    members = get_authors_and_publishers(Sources(spark, source_dir))
    return members.withColumns(columns).selectExpr(*columns)


def member_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map status, closing, gender and payout codes to labels; fallback labels include the code."""
    sources = Sources(spark, source_dir)
    columns = _status_columns()
    members = _join_reason(get_authors_and_publishers(sources), sources)
    return members.withColumns(columns).selectExpr(*columns)


def member_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country, town, postcode, municipality and county of each member's main address."""
    sources = Sources(spark, source_dir)
    columns = _address_columns()
    members = _join_address(get_authors_and_publishers(sources), sources)
    return members.withColumns(columns).selectExpr(*columns)


def member_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return identity, status and address, joining each member row only to its own lookup rows."""
    sources = Sources(spark, source_dir)
    members = _join_address(
        _join_reason(get_authors_and_publishers(sources), sources), sources
    )
    columns = {**_identity_columns(), **_status_columns(), **_address_columns()}
    return members.withColumns(columns).selectExpr(*PROFILE_COLUMNS)


def stg_member(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the full profile of every author and publisher, and report duplicate member numbers.

    A member with two main addresses, or listed twice, gets two rows, which blocks the staging load
    from publishing. All duplicate member numbers are written to ``stg_member_repeated_keys``.
    """
    profiles = materialize(member_profiles(spark, source_dir), "member-profiles")
    duplicates_table = Warehouse(spark, warehouse_dir).table(DUPLICATE_MEMBERS_TABLE)
    duplicates_table.replace(find_duplicate_keys(profiles, ["MdlMedlemsnr"]))
    if duplicate_count := duplicates_table.read().count():
        log.warning(
            "%d member numbers occur more than once; all are in %s",
            duplicate_count,
            duplicates_table.path,
        )
    return profiles


def repeated_member_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return member numbers with multiple profiles, which would fail the entire staging load."""
    return find_duplicate_keys_with_variants(
        member_profiles(spark, source_dir), ["MdlMedlemsnr"]
    )


def get_authors_and_publishers(sources: Sources) -> DataFrame:
    """Read the member register, filtered to the member types that get a profile."""
    members = sources.read("member_register", "member")
    return members.filter(col("mdmdty").isin(*PERSON_TYPES, *ORGANISATION_TYPES))


def _join_reason(members: DataFrame, sources: Sources) -> DataFrame:
    key_renames = {"somdst": "mdmdst", "sosokd": "mdsokd"}
    reasons = sources.code_list("status_reason").withColumnsRenamed(key_renames)
    return join_skewed(members, reasons, list(key_renames.values()), "left")


def _join_address(members: DataFrame, sources: Sources) -> DataFrame:
    addresses = sources.read("member_register", "address")
    main_addresses = addresses.filter(col("adadtp") == MAIN_ADDRESS_TYPE).drop("adadtp")
    for kind in ("domestic", "foreign"):
        details = join_skewed(
            sources.read("member_register", kind), main_addresses, ["mdmdnr", "adadnr"]
        )
        members = join_lookup(members, details.drop("adadnr"), "mdmdnr")
    postcodes = sources.code_list("postcode").withColumnRenamed("pnponr", "asponr")
    return join_skewed(members, postcodes, "asponr", "left")


def _identity_columns() -> dict[str, Column]:
    is_person = col("mdmdty").isin(*PERSON_TYPES)
    return {
        "MdlMedlemsnr": col("mdmdnr"),
        "MdlMedlemstyp": label_numeric_code("mdmdty", MEMBER_TYPES, UNKNOWN_VALUE),
        "MdlNamn": format_register_name("mdnamn", "mdfnmn", is_organisation=~is_person),
        "MdlFodelseDatum": when(is_person, birth_date("mdopnr")),
        "MdlFolkbokforingLand": when(is_person, col("mdmedb")),
        "MdlOrganisationsnr": when(~is_person, format_organisation_number("mdopnr")),
        "MdlUpplaggningsdatum": col("crtdte"),
        "MdlAnslutenFranDatum": col("mdafdt"),
        "MdlAnslutTillDatum": col("mdatdt"),
        "MdlSprakKod": col("mdspkd"),
    }


def _status_columns() -> dict[str, Column]:
    return {
        "MdlMedlemsnr": col("mdmdnr"),
        "MdlAvlidenUpphort": when(col("mdaudt") == 0, NOT_CEASED).otherwise(CEASED),
        "MdlAvlidenUpphortDatum": col("mdaudt"),
        "MdlStatus": label_numeric_code("mdmdst", STATUSES, UNKNOWN_STATUS),
        "MdlStatusDatum": col("mdstdt"),
        "MdlStatusOrsak": concat("mdsokd", lit(" - "), "sonamn"),
        "MdlStatusOrsaksdatum": col("mdsodt"),
        "MdlStatusAvslut": label_numeric_code("mdstav", CLOSING_STATES, UNKNOWN_VALUE),
        "MdlKon": label_numeric_code("mdknkd", GENDERS, UNKNOWN_VALUE),
        "MdlSallskapsbyte": label_numeric_code("mdsbyt", YES_NO_LABELS, UNKNOWN_VALUE),
        "MdlStoppadUtbetalning": label_numeric_code(
            "mdstop", YES_NO_LABELS, UNKNOWN_VALUE
        ),
    }


def _address_columns() -> dict[str, Column]:
    return {
        "MdlMedlemsnr": col("mdmdnr"),
        "MdlLandKod": when(rtrim("asort") != "", HOME_COUNTRY).otherwise(col("auland")),
        "MdlSvenskOrt": col("asort"),
        "MdlPostNr": col("asponr"),
        "MdlKommun": col("pnkomu"),
        "MdlLan": col("pnlan"),
    }
