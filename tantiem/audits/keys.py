"""Key uniqueness checks for lookup tables and referential integrity checks for fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem import marts
from tantiem.functions.columns import as_text
from tantiem.functions.money import totals
from tantiem.marts.codes import dim_reservation_approval
from tantiem.marts.staging import PROCESS_KEY, REPORT_ROW_KEY, USAGE_KEY
from tantiem.marts.star import Star
from tantiem.operators.aggregates import row_count
from tantiem.operators.keys import find_duplicate_keys_with_variants
from tantiem.operators.shape import conform_schema, union_by_name, union_with_source
from tantiem.sources import Sources
from tantiem.sources.schemas import LONG

# Check name -> (source table, record kind, unique key columns).
_EXPECTED_UNIQUE_KEYS = {
    "process": ("process_records", "process", PROCESS_KEY),
    "analogy": ("process_records", "analogy", ["load_year", "selectionkey"]),
    "report_rows": ("report_rows", None, REPORT_ROW_KEY),
    "report_works": ("report_works", None, USAGE_KEY),
    "member": ("member_register", "member", ["mdmdnr"]),
}
_FINDING_COLUMNS = dict.fromkeys(
    ["key1", "key2", "key3", "key4", "copies", "variants"], LONG
)

# Foreign key column -> builder of the dimension whose first column it references.
_PAYMENT_FOREIGN_KEYS = {
    "DistKey": marts.dim_distribution,
    "IceWorkKey": marts.dim_work,
    "IceIPBaseKey": marts.dim_rights_holder,
    "IceIPNameKey": marts.dim_rights_holder_name,
    "ProductionKey": marts.dim_production,
    "CountryOfUseCode": marts.dim_country,
}
_RESERVATION_FOREIGN_KEYS = {"ApprovedForDistributionKey": dim_reservation_approval}


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate lookup keys, which inflate fact amounts or cause staging to be rejected.

    ``variants`` is 1 for exact duplicates and greater than 1 if the rows conflict.
    """
    sources = Sources(spark, source_dir)
    findings = {}
    for name, (table, kind, key_cols) in _EXPECTED_UNIQUE_KEYS.items():
        df = (
            sources.raw(table).filter(col("kind") == kind)
            if kind
            else sources.raw(table)
        )
        duplicates = find_duplicate_keys_with_variants(df, key_cols)
        renamed = duplicates.withColumnsRenamed(dict(zip(key_cols, _FINDING_COLUMNS)))
        findings[name] = conform_schema(renamed, _FINDING_COLUMNS)
    return union_with_source(findings, "check_name")


def audit_orphan_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find foreign keys with no matching dimension row, and the amount an inner join would drop."""
    star = Star(spark, source_dir, warehouse_dir)
    fact_keys = union_by_name(
        [
            _aggregate_by_column_value(
                star.payments(), list(_PAYMENT_FOREIGN_KEYS), "AmountDistributed"
            ),
            _aggregate_by_column_value(
                star.reservations(), list(_RESERVATION_FOREIGN_KEYS), "AmountReserved"
            ),
        ]
    )
    dimension_keys = {}
    for name, build_dimension in {
        **_PAYMENT_FOREIGN_KEYS,
        **_RESERVATION_FOREIGN_KEYS,
    }.items():
        dimension = star.read(build_dimension)
        keys = dimension.select(dimension.columns[0]).distinct()
        dimension_keys[name] = keys.select(as_text(keys.columns[0]).alias("key_value"))
    return fact_keys.join(
        union_with_source(dimension_keys, "column_name"),
        ["column_name", "key_value"],
        "anti",
    )


def _aggregate_by_column_value(
    fact: DataFrame, columns: list[str], amount_col: str
) -> DataFrame:
    """Count rows and sum amounts per value of each column, in a single scan of the fact table."""
    string_keys = fact.select(
        amount_col, *(as_text(name).alias(name) for name in columns)
    )
    unpivoted = string_keys.unpivot(amount_col, columns, "column_name", "key_value")
    return unpivoted.groupBy("column_name", "key_value").agg(
        row_count("fact_rows"), *totals(amount=amount_col)
    )
