"""Small lookup dimensions that map codes to descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from tantiem.functions.text import label_with_key
from tantiem.operators.aggregates import max_by_key, distinct_values_across_columns
from tantiem.operators.shape import conform_schema, inline_rows, union_with_source
from tantiem.sources import Sources
from tantiem.sources.schemas import LONG, TEXT

# Rights holder role codes, the subset used by publishers, and right type codes.
ROLE_CODES = ("A", "AD", "AR", "C", "CA", "E", "SA", "SE", "SR", "TR")
PUBLISHER_ROLES = ("E", "SE")
PERFORMING_RIGHT, MECHANICAL_RIGHT = "PR", "MR"

# The deduction type code for commissions, and the approval codes that have a description.
COMMISSION_MARKER = "C"
DESCRIBED_APPROVAL_CODES = (1, 2, 5, 6, 7, 8, 9)

# Swedish fallback labels for values with no match in a code list.
OTHER_AREAS_LABEL = "Övriga"
UNKNOWN_COUNTRY = "Okänt land"
UNKNOWN_COUNTRY_CODE = "--"
UNKNOWN_SOCIETY_LABEL = "Okänt sällskap"
NO_COMMISSION_LABEL = "Inget kommissionsavdrag"

_SOCIETY_CODE_COLUMNS = ("societycode", "usagereportsocietycode", "helpsocietycode")
_CODE_LIST_SCHEMA = {"code": TEXT, "description": TEXT, "labelled": TEXT}
_MANDATE_SCHEMA = {
    "MandateId": LONG,
    "MandateName": TEXT,
    "MandateRights": TEXT,
    "TypeOfRule": TEXT,
    "RulePrio": LONG,
    "AllWriters": TEXT,
    "InclWriter": TEXT,
}


def dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution areas with their reporting groups."""
    sources = Sources(spark, source_dir)
    areas = sources.code_list("area")
    groups = sources.code_list("area_group")
    return areas.join(groups, areas.aoaoid == groups.distareacodekey, "left").select(
        *_code_dimension_columns("aoaoid", "aotext", "DistAreaCodeKey", "DistAreaDesc"),
        coalesce("distareagroupdesc", lit(OTHER_AREAS_LABEL)).alias(
            "DistAreaGroupDesc"
        ),
    )


def get_known_societies(sources: Sources) -> DataFrame:
    """Join societies to their countries. Those with no match are dropped and count as unknown."""
    societies = sources.code_list("society")
    countries = sources.code_list("country")
    return societies.join(countries, societies.scland == countries.lnland)


def society_name_or_unknown(name_col: str, code_col: str) -> Column:
    """Return a name from :func:`get_known_societies`, or a fallback label with the society code."""
    return coalesce(name_col, concat(code_col, lit(f" - {UNKNOWN_SOCIETY_LABEL}")))


def dim_society(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every society on a payment, whether the holder's, the reporter or an intermediary."""
    sources = Sources(spark, source_dir)
    codes = distinct_values_across_columns(
        sources.read("payments"), _SOCIETY_CODE_COLUMNS, "SocietyCode"
    )
    societies = get_known_societies(sources)
    return codes.join(societies, codes.SocietyCode == societies.scslsk, "left").select(
        "SocietyCode",
        society_name_or_unknown("scakny", "SocietyCode").alias("SocietyName"),
        coalesce("scland", lit(UNKNOWN_COUNTRY_CODE)).alias("SocietyCountryCode"),
        society_name_or_unknown("lnnamn", "SocietyCode").alias("SocietyCountryNameSwe"),
        society_name_or_unknown("lnname", "SocietyCode").alias("SocietyCountryNameEng"),
    )


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every reported country. Each unmatched country yields a row with an empty code."""
    sources = Sources(spark, source_dir)
    codes = sources.read("report_rows").select("countryofuse").distinct()
    countries = sources.code_list("country")
    return codes.join(countries, codes.countryofuse == countries.lnland, "left").select(
        coalesce("lnland", lit("")).alias("CountryCode"),
        coalesce("lnnamn", lit(UNKNOWN_COUNTRY)).alias("CountryNameSwe"),
        coalesce("lnname", lit(UNKNOWN_COUNTRY)).alias("CountryNameEng"),
    )


def dim_mandate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mandates that the second feed's payments are made under."""
    return conform_schema(
        Sources(spark, source_dir).code_list("mandate"), _MANDATE_SCHEMA
    )


def dim_distribution_code(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return one row per distribution code, deduplicating codes with multiple descriptions."""
    codes = Sources(spark, source_dir).code_list("distribution_code")
    columns = _code_dimension_columns(
        "distributioncode", "pdcdescriptionswe", "DistCodeKey", "DistCodeDesc"
    )
    return max_by_key(codes.select(*columns), "DistCodeKey", collation)


def dim_role_code(spark: SparkSession, _source_dir: str) -> DataFrame:
    """Return the roles that a rights holder can have in a work."""
    return inline_rows(spark, zip(ROLE_CODES), {"CAECode": TEXT})


def dim_right_type(spark: SparkSession, _source_dir: str) -> DataFrame:
    """Return the two payable right types: performing and mechanical."""
    return inline_rows(
        spark, zip([PERFORMING_RIGHT, MECHANICAL_RIGHT]), {"TypeOfRight": TEXT}
    )


def dim_commission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the commission deduction types, plus a default row (type 0) for no commission."""
    deductions = Sources(spark, source_dir).code_list("deduction_type")
    commissions = deductions.filter(
        deductions.deductiontypecode == COMMISSION_MARKER
    ).select(
        *_code_dimension_columns(
            "deductiontype", "description", "CommissionTypeKey", "CommissionType"
        )
    )
    default_row = inline_rows(
        spark, [(0, NO_COMMISSION_LABEL, NO_COMMISSION_LABEL)], dict(commissions.dtypes)
    )
    return commissions.distinct().unionByName(default_row)


def dim_reservation_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reservation reasons. Code 0 occurs in the fact table but has no row here."""
    approvals = Sources(spark, source_dir).code_list("approval")
    return approvals.filter(approvals.ascid.isin(*DESCRIBED_APPROVAL_CODES)).select(
        *_code_dimension_columns(
            "ascid",
            "description",
            "ApprovedForDistributionKey",
            "AppForDistDescription",
        )
    )


def dim_reservation_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reservation statuses."""
    statuses = Sources(spark, source_dir).code_list("reservation_status")
    return statuses.select(
        *_code_dimension_columns(
            "resstatus",
            "resstatusdescriptionswe",
            "ResStatusKey",
            "ResStatusDescription",
        )
    )


CODE_DIMENSIONS = (
    dim_distribution_code,
    dim_role_code,
    dim_right_type,
    dim_commission_type,
    dim_reservation_approval,
    dim_reservation_status,
)


def dim_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the six simple code dimensions into one table of codes, descriptions and labels."""
    dimensions = {}
    for build_dimension in CODE_DIMENSIONS:
        df = build_dimension(spark, source_dir)
        renamed = df.withColumnsRenamed(dict(zip(df.columns, _CODE_LIST_SCHEMA)))
        dimensions[build_dimension.__name__] = conform_schema(
            renamed, _CODE_LIST_SCHEMA
        )
    return union_with_source(dimensions, "list_name")


def _code_dimension_columns(
    key_col: str, desc_col: str, key_alias: str, desc_alias: str
) -> list[Column]:
    """Return the key, description and combined ``<desc_alias>AndKey`` columns of a dimension."""
    return [
        col(key_col).alias(key_alias),
        col(desc_col).alias(desc_alias),
        label_with_key(desc_col, key_col).alias(f"{desc_alias}AndKey"),
    ]
