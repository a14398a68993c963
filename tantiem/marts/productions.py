"""The production dimension: programmes and films that music was used in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tantiem.functions.text import composite_key, label_with_key
from tantiem.marts.staging import REPORT_ROW_KEY
from tantiem.operators.aggregates import max_by_key
from tantiem.operators.joins import join_skewed
from tantiem.operators.versions import get_latest_state
from tantiem.sources import Sources

# Sentinel production number and display name for payments without a production.
NO_PRODUCTION = 0
NO_PRODUCTION_NAME = "Ingen produktion"

_PRODUCTION_USAGE_KEY = ["selecttype", "localprodkey", "reportkey", "reportrowkey"]


def dim_production(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return one row per reporting system and production, plus placeholders for no production.

    A report can be redelivered under a later process, and only the latest delivery is used.
    That delivery supplies the production's attributes if its run is linked to a payout event.
    """
    sources = Sources(spark, source_dir)
    return _build_reported_productions(sources, collation).unionByName(
        _build_placeholder_productions(sources)
    )


def _build_reported_productions(sources: Sources, collation: str | None) -> DataFrame:
    systems = (
        sources.read("report_rows").select(*REPORT_ROW_KEY, "selecttype").distinct()
    )
    paid_runs = sources.code_list("event_link").selectExpr(
        "distributionkey", "true AS paid_out"
    )
    productions = sources.read("report_productions").filter("localprodkey IS NOT NULL")
    deliveries = join_skewed(productions, systems, REPORT_ROW_KEY)
    deliveries = join_skewed(
        deliveries, paid_runs.distinct(), "distributionkey", "left"
    )

    production_key = composite_key("selecttype", "localprodkey")
    attributes = {
        "ProductionName": col("productionname"),
        "ProductionNameAndKey": label_with_key("productionname", production_key),
        "ProductionMusicDurationSec": col("totalmusicduration"),
    }
    # Rows from unpaid runs still supersede older deliveries, but their attributes are set to null.
    is_paid_out = col("paid_out")
    paid_attributes = [
        when(is_paid_out, value).alias(name) for name, value in attributes.items()
    ]
    usages = deliveries.select(
        *_PRODUCTION_USAGE_KEY, "processkey", is_paid_out, *paid_attributes
    )
    usages = get_latest_state(usages, _PRODUCTION_USAGE_KEY, "processkey", collation)
    paid_productions = usages.filter(is_paid_out).select(
        production_key.alias("ProductionKey"), *attributes
    )
    return max_by_key(paid_productions, "ProductionKey", collation)


def _build_placeholder_productions(sources: Sources) -> DataFrame:
    payments = sources.read("payments").filter(col("localprodkey") == NO_PRODUCTION)
    systems = payments.select("selectiontype", "localprodkey").distinct()
    return systems.select(
        composite_key("selectiontype", "localprodkey").alias("ProductionKey"),
        lit(NO_PRODUCTION_NAME).alias("ProductionName"),
        lit(NO_PRODUCTION_NAME).alias("ProductionNameAndKey"),
        lit(0).cast("bigint").alias("ProductionMusicDurationSec"),
    )
