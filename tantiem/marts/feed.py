"""The second payment feed, with its work and holder ids mapped to catalogue ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tantiem.functions.text import zero_pad
from tantiem.marts.facts import FACT_COLUMN_RENAMES, PAYMENT_SCHEMA
from tantiem.operators.joins import join_lookup
from tantiem.operators.shape import conform_schema, project
from tantiem.operators.versions import drop_superseded
from tantiem.sources import Sources
from tantiem.sources.schemas import LONG

# Type and zero-padded width of the catalogue references that hold a feed work id.
FEED_REFERENCE_TYPE = "NDREF"
FEED_REFERENCE_WIDTH = 9


def _build_feed_schema() -> dict[str, str]:
    """Adapt the payment schema: drop the load year, add the mandate and use the feed's spelling."""
    schema = {}
    for name, data_type in PAYMENT_SCHEMA.items():
        schema["AmountAfterComission" if name == "AmountAfterCommission" else name] = (
            data_type
        )
        if name == "SharePrc":
            schema["MandateID"] = LONG
    del schema["load_year"]
    return schema


FEED_SCHEMA = _build_feed_schema()


def format_feed_reference(work_id_col: str) -> Column:
    """Zero-pad a feed work id to match the catalogue's reference format."""
    return zero_pad(work_id_col, FEED_REFERENCE_WIDTH)


def feed_work_map(spark: SparkSession, source_dir: str | Sources) -> DataFrame:
    """Return the current mapping from feed work ids to catalogue works.

    A reference is superseded by a newer one of any type, so the type filter is applied last.
    """
    sources = Sources.at(spark, source_dir)
    references = sources.read("catalogue_records", "reference")
    references = references.withColumn("compared", sources.compared("reference"))
    current_references = drop_superseded(references, "compared", "refseqnbr")
    links = current_references.filter(sources.is_code("reftype", FEED_REFERENCE_TYPE))
    return links.select("reference", "refseqnbr", "workkey")


def map_feed_holders(links: DataFrame, holder_names: DataFrame) -> DataFrame:
    """Join the current link of each feed holder id to the holder names on IPI name number."""
    ipi_names = holder_names.filter("ipinamenbr > 0").withColumnRenamed(
        "ipinamenbr", "vecaen"
    )
    current_links = drop_superseded(links, "veikey", "vetkey")
    joined = join_lookup(current_links, ipi_names, "vecaen")
    return joined.select("veikey", "vetkey", "vecaen", "ipbasekey", "ipnamekey")


def feed_holder_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current mapping from feed holder ids to catalogue holders and names."""
    sources = Sources(spark, source_dir)
    return map_feed_holders(
        sources.read("catalogue_records", "holder_link"),
        sources.read("catalogue_records", "holder_name"),
    )


def build_feed_fact(
    lines: DataFrame, work_map: DataFrame, holder_map: DataFrame
) -> DataFrame:
    """Transform feed lines into payment fact rows. Unmatched lines are kept, with null ids."""
    works = project(work_map, reference="reference", IceWorkKey="workkey")
    holders = project(
        holder_map, ipkey="veikey", IceIPBaseKey="ipbasekey", IceIPNameKey="ipnamekey"
    )
    lines = lines.withColumn("reference", format_feed_reference("workkey"))
    lines = join_lookup(lines, works, "reference")
    lines = join_lookup(lines, holders, "ipkey")
    return conform_schema(lines.withColumnsRenamed(FACT_COLUMN_RENAMES), FEED_SCHEMA)


def fact_feed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the second feed's payments, mapped to catalogue works and holders."""
    return build_feed_fact(
        Sources(spark, source_dir).read("feed_payments"),
        feed_work_map(spark, source_dir),
        feed_holder_map(spark, source_dir),
    )
