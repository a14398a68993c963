"""The payment and reservation fact tables.

A source line is loaded only if its process is complete and has a commission, and its usage was
reported. Duplicate lookup rows cause join fan-out. Both effects are part of the facts' definition;
``reconcile_payment_load`` and ``check_unique_keys`` report the amounts affected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lower,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

from tantiem.functions.dates import date_of_use, settled_date
from tantiem.functions.money import AMOUNT_TYPE, amount_or_zero, multiply_amount
from tantiem.functions.text import composite_key
from tantiem.marts.staging import PROCESS_KEY, USAGE_KEY, Staging, staging_from_sources
from tantiem.operators.joins import join_in_blocks, join_skewed
from tantiem.operators.shape import conform_schema
from tantiem.sources import Sources, Years
from tantiem.sources.schemas import DATE, INT, LONG, MONEY, PERCENT, SHARE, TEXT
from tantiem.storage import materialize

# Approval codes that mean "reserved"; 3 and 4 are other kinds of payment hold.
RESERVATION_APPROVAL_CODES = (0, 1, 2, 5, 6, 7, 8, 9)

REPORTED_ROW_KEY = ["ReportProcessKey", "reportkey", "reportrowkey"]
REPORTED_WORK_KEY = [*REPORTED_ROW_KEY, "workkey"]
# This join key alone determines whether a payment line is loaded into the fact table.
PAYMENT_KEY = ["load_year", *USAGE_KEY]
# Rows of a report whose keys differ only in this many low-order bits share a shuffle partition.
_BLOCK_BITS = 6

# Fact table schemas. Downstream reports depend on these column names and their order.
_COMMON_FACT_SCHEMA = {
    "load_year": INT,
    "DistKey": LONG,
    "DistAreaCodeKey": TEXT,
    "DistCodeGroupKey": LONG,
    "DistCodeKey": TEXT,
    "ProcessKey": LONG,
    "ReportKey": LONG,
    "ReportRowKey": LONG,
    "IceWorkKey": LONG,
}

PAYMENT_SCHEMA = {
    **_COMMON_FACT_SCHEMA,
    "IceIPBaseKey": LONG,
    "IceIPNameKey": LONG,
    "CommissionTypeKey": LONG,
    "SocietyCode": TEXT,
    "UsageReportSocietyCode": TEXT,
    "HelpSocietyCode": TEXT,
    "ProductionKey": TEXT,
    "CountryOfUseCode": TEXT,
    "CAECode": TEXT,
    "TypeOfRight": TEXT,
    "WorkKey": LONG,
    "UsageKey": LONG,
    "CAR": LONG,
    "DateOfUse": DATE,
    "CurrencyCode": TEXT,
    "NumberOfUsesByWork": LONG,
    "DurationSecByWork": LONG,
    "SharePrc": SHARE,
    "AmountToDistribute": AMOUNT_TYPE,
    "CommissionAmount": AMOUNT_TYPE,
    "CommissionPercent": PERCENT,
    "AmountAfterCommission": AMOUNT_TYPE,
    "DeductAmountTot": MONEY,
    "DeductAmountStip": AMOUNT_TYPE,
    "DeductAmountMem": AMOUNT_TYPE,
    "DeductAmountOther": AMOUNT_TYPE,
    "AmountDistributed": MONEY,
}

RESERVATION_SCHEMA = {
    **_COMMON_FACT_SCHEMA,
    "CommissionTypeKey": LONG,
    "CountryOfUseCode": TEXT,
    "ApprovedForDistributionKey": LONG,
    "ResStatusKey": LONG,
    "WorkKey": LONG,
    "UsageKey": LONG,
    "DateOfUse": DATE,
    "SettledDate": DATE,
    "ReservedSharePrc": SHARE,
    "AmountToReserve": AMOUNT_TYPE,
    "CommissionAmount": AMOUNT_TYPE,
    "CommissionPercent": PERCENT,
    "AmountReserved": MONEY,
}

# Source-to-fact column mapping, for names that differ by more than case.
FACT_COLUMN_RENAMES = {
    "amount": "AmountDistributed",
    "approvedfordistribution": "ApprovedForDistributionKey",
    "countryofuse": "CountryOfUseCode",
    "currency": "CurrencyCode",
    "deductamount": "DeductAmountTot",
    "distributionareacode": "DistAreaCodeKey",
    "distributioncode": "DistCodeKey",
    "distributioncodegroupcode": "DistCodeGroupKey",
    "distributionkey": "DistKey",
    "duration": "DurationSecByWork",
    "numberofuses": "NumberOfUsesByWork",
    "reservedamount": "AmountReserved",
    "reservedshare": "ReservedSharePrc",
    "resstatus": "ResStatusKey",
    "workduration": "DurationSecByWork",
}

_DEDUCTION_SHARE_COLUMNS = {
    "DeductAmountStip": "dedamstipshare",
    "DeductAmountMem": "dedammemshare",
    "DeductAmountOther": "dedamothershare",
}
# Payment terms have one of these map columns. The name records whether the keys are lowercased,
# so that this is still known after the terms are persisted.
_SHARES = "shares_by_right"
_CASE_BLIND_SHARES = "shares_by_lower_case_right"


@dataclass(frozen=True)
class FactLookups:
    """The lookup tables that a fact's source lines are joined to.

    Attributes:
        terms: area, commission and report process per load year and process. Materialized once,
            so that Spark uses the actual size to decide whether to broadcast it.
        reported: usage data from the report processes. Includes the load year when read from
            persisted staging tables.
    """

    terms: DataFrame
    reported: DataFrame

    def combined(self) -> DataFrame:
        """Join reported usage to the process terms, giving one row per usage and paying process."""
        return join_skewed(
            self.reported,
            self.terms,
            _key_with_load_year(self.reported, ["ReportProcessKey"]),
        )


def build_payment_lookups(staging: Staging) -> FactLookups:
    """Build the usage and terms lookups, with deduction shares as a map keyed by right type."""
    map_entry = struct("typeofright", struct(*_DEDUCTION_SHARE_COLUMNS.values()))
    shares_by_right = map_from_entries(collect_list(map_entry))
    shares = staging.read("stg_deduction_shares").groupBy(*PROCESS_KEY)
    shares = shares.agg(
        shares_by_right.alias(_CASE_BLIND_SHARES if staging.case_blind else _SHARES)
    )
    rates = staging.read("stg_commission").join(shares, PROCESS_KEY, "left")
    return FactLookups(
        _build_process_terms(staging, rates), _rename_report_columns(staging.usages())
    )


def build_reservation_lookups(staging: Staging) -> FactLookups:
    """Build the report row and terms lookups. Reservations need no reported works or deductions."""
    terms = _build_process_terms(staging, staging.read("stg_commission"))
    return FactLookups(terms, _rename_report_columns(staging.read("stg_report_rows")))


def match_payments(payments: DataFrame, usages: DataFrame) -> DataFrame:
    """Join payment lines to their terms and reported usage, keeping the source column names.

    Payment lines are by far the largest input. Pre-joining the lookups into ``usages`` means the
    lines go through one join instead of six, on a key that spreads even the largest process
    across partitions.
    """
    return add_deduction_shares(join_skewed(payments, usages, PAYMENT_KEY))


def join_by_report(
    payments: DataFrame, usages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join payment lines to usages, clustered by report, for jobs that write the full rows.

    Lines of the same report share their codes and process terms, so those columns compress well.
    """
    block_key = ["processkey", "reportkey", shiftright("reportrowkey", _BLOCK_BITS)]
    return join_in_blocks(payments, usages, PAYMENT_KEY, block_key, how)


def add_deduction_shares(matched: DataFrame) -> DataFrame:
    """Add the deduction ``shares`` for each line's right type to lines already joined to usages."""
    shares = try_element_at(_SHARES, "typeofright")
    if _CASE_BLIND_SHARES in matched.columns:
        shares = try_element_at(_CASE_BLIND_SHARES, lower("typeofright"))
    return matched.withColumn("shares", shares)


def build_payment_fact(payments: DataFrame, usages: DataFrame) -> DataFrame:
    """Transform payment lines into fact rows."""
    return compute_payment_amounts(match_payments(payments, usages))


def compute_payment_amounts(matched: DataFrame) -> DataFrame:
    """Transform matched lines into fact rows: add back the commission and split the deduction."""
    paid_amount = col("amount")
    deduction = col("deductamount")
    after_commission = paid_amount + deduction
    commission = multiply_amount(after_commission, "comfact")
    derived_columns = {
        "ProductionKey": composite_key("selectiontype", "localprodkey"),
        "DateOfUse": date_of_use("used_at"),
        "AmountAfterCommission": after_commission,
        "CommissionAmount": commission,
        "AmountToDistribute": after_commission + commission,
    }
    for name, share_field in _DEDUCTION_SHARE_COLUMNS.items():
        derived_columns[name] = amount_or_zero(
            multiply_amount(deduction, f"shares.{share_field}")
        )
    lines = matched.withColumns(derived_columns)
    renamed = lines.withColumnsRenamed(
        {**FACT_COLUMN_RENAMES, "commisiontype": "CommissionTypeKey"}
    )
    return conform_schema(renamed, PAYMENT_SCHEMA)


def build_reservation_fact(reservations: DataFrame, lookups: FactLookups) -> DataFrame:
    """Transform reservation lines into fact rows, adding back the process's commission."""
    reserved = reservations.filter(
        col("approvedfordistribution").isin(*RESERVATION_APPROVAL_CODES)
    )
    with_terms = join_skewed(reserved, lookups.terms, PROCESS_KEY)
    commission = multiply_amount("reservedamount", "comfact")
    matched = join_skewed(
        with_terms,
        lookups.reported,
        _key_with_load_year(lookups.reported, REPORTED_ROW_KEY),
    )
    lines = matched.withColumns(
        {
            "DateOfUse": date_of_use("used_at"),
            "SettledDate": settled_date("settledtimestp"),
            "CommissionAmount": commission,
            "AmountToReserve": commission + col("reservedamount"),
        }
    )
    renamed = lines.withColumnsRenamed(
        {**FACT_COLUMN_RENAMES, "commtype": "CommissionTypeKey"}
    )
    return conform_schema(renamed, RESERVATION_SCHEMA)


def fact_payments(
    spark: SparkSession, source_dir: str, years: Years | None = None
) -> DataFrame:
    """Return payments per usage and owner, broken down from gross amount to net payout."""
    sources = Sources(spark, source_dir)
    lookups = build_payment_lookups(staging_from_sources(sources, years))
    return build_payment_fact(sources.read("payments", years=years), lookups.combined())


def payments_by_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows of :func:`fact_payments` clustered by report, for jobs that write them."""
    sources = Sources(spark, source_dir)
    usages = build_payment_lookups(staging_from_sources(sources)).combined()
    return compute_payment_amounts(
        add_deduction_shares(join_by_report(sources.read("payments"), usages))
    )


def fact_reservations(
    spark: SparkSession, source_dir: str, years: Years | None = None
) -> DataFrame:
    """Return reserved amounts per usage, with the reason and settlement date."""
    sources = Sources(spark, source_dir)
    lookups = build_reservation_lookups(staging_from_sources(sources, years))
    return build_reservation_fact(sources.read("reservations", years=years), lookups)


def _build_process_terms(staging: Staging, rates: DataFrame) -> DataFrame:
    completed = join_skewed(staging.read("stg_completed_process"), rates, PROCESS_KEY)
    terms = join_skewed(staging.read("stg_report_process"), completed, PROCESS_KEY)
    return materialize(terms, "process-terms")


def _rename_report_columns(reports: DataFrame) -> DataFrame:
    return reports.withColumnsRenamed(
        {"processkey": "ReportProcessKey", "dateofuse": "used_at"}
    )


def _key_with_load_year(reported: DataFrame, join_key: list[str]) -> list[str]:
    return ["load_year", *join_key] if "load_year" in reported.columns else join_key
