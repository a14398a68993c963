"""Settlement runs and their processes, for the main ledger and for the second feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, struct, when

from tantiem.functions.dates import date_from_number, same_day_in_first_month_of_quarter
from tantiem.functions.text import label_with_date, label_with_key
from tantiem.operators.aggregates import max_by_key
from tantiem.operators.shape import conform_schema, project
from tantiem.sources import Sources
from tantiem.sources.schemas import DATE, LONG, TEXT

# External agency runs: the status and steps of a completed job, the key offset, the modulus for
# joining to event links (which store only the low-order digits), and the description prefix.
AGENCY_SUCCEEDED = "+"
AGENCY_FINAL_STEPS = ("08", "11")
AGENCY_KEY_OFFSET = 1_000_000
AGENCY_LINK_MODULUS = 100_000
AGENCY_PREFIX = "NCB - "

# Default values for runs that are not linked to a payout event.
NO_EVENT_DEFAULTS = {
    "DistEventKey": -1,
    "DistEventDesc": "Ej kopplade avräkningar",
    "DistEventOrderDate": date(2200, 1, 1),
}
# Case-insensitive match on the description prefix of regular quarterly payouts.
REGULAR_EVENT_PATTERN = "(?iu)^Avräkning"

# The schema shared by both process dimensions, and its source column mapping.
PROCESS_SCHEMA = {
    "ProcessKey": LONG,
    "DistKey": LONG,
    "DistAreaCodeKey": TEXT,
    "DistCodeGroupKey": LONG,
    "DistCodeGroupDesc": TEXT,
    "DCGFromDate": DATE,
    "DCGToDate": DATE,
    "DistPhase": TEXT,
    "DistStatus": TEXT,
    "DistComment": TEXT,
}

_PROCESS_COLUMN_RENAMES = {
    "distributionkey": "DistKey",
    "distributionareacode": "DistAreaCodeKey",
    "distributioncodegroup": "DistCodeGroupKey",
    "distributioncodegroupdescriptionswe": "DistCodeGroupDesc",
    "distributioncodegroupfromdate": "DCGFromDate",
    "distributioncodegrouptodate": "DCGToDate",
    "distributionphase": "DistPhase",
    "distributionstatus": "DistStatus",
}


def dim_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the society and agency runs, each with its payout event.

    ``DistDateEventAligned`` moves a run that was dated early into the quarter of its regular
    payout, so that reports by quarter agree with reports by event.
    """
    sources = Sources(spark, source_dir)
    run_key = col("DistKey")
    society_links = _read_linked_events(sources, "event_link", "own_event")
    agency_links = _read_linked_events(sources, "agency_link", "agency_event")
    runs = (
        _read_society_runs(sources)
        .unionByName(_read_agency_runs(sources))
        .join(society_links, run_key == society_links.distributionkey, "left")
        .join(
            agency_links, run_key % AGENCY_LINK_MODULUS == agency_links.distatnr, "left"
        )
    )
    event = when(run_key >= AGENCY_KEY_OFFSET, runs.agency_event).otherwise(
        runs.own_event
    )
    event_columns = [
        coalesce(event[name], lit(default)).alias(name)
        for name, default in NO_EVENT_DEFAULTS.items()
    ]

    run_date = col("DistDate")
    is_regular = run_date.isNotNull() & col("DistEventDesc").rlike(
        REGULAR_EVENT_PATTERN
    )
    earliest_date = same_day_in_first_month_of_quarter("DistEventOrderDate")
    aligned_date = when(is_regular, greatest(run_date, earliest_date)).otherwise(
        run_date
    )
    return runs.select(*_run_columns(), *event_columns).withColumn(
        "DistDateEventAligned", aligned_date
    )


def feed_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the second feed's runs, with numeric dates parsed and the standard run labels."""
    runs = Sources(spark, source_dir).code_list("feed_distribution")
    renamed = runs.withColumnsRenamed(
        {"distributionkey": "DistKey", "description": "DistDesc"}
    )
    return renamed.withColumn("DistDate", date_from_number("distributionymd")).select(
        *_run_columns()
    )


def get_run_dates(sources: Sources) -> DataFrame:
    """Return the latest ``run_date`` per ``DistKey`` for the society's own runs."""
    return max_by_key(
        _read_society_runs(sources).selectExpr("DistKey", "DistDate AS run_date"),
        "DistKey",
    )


def dim_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the processes for all years, including incomplete ones."""
    return _read_processes(Sources(spark, source_dir), "process")


def feed_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the second feed's processes in the ``dim_process`` schema, padded with nulls."""
    return _read_processes(Sources(spark, source_dir), "feed_process")


def dim_code_group(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return one row per distribution code group, deduplicating descriptions across processes."""
    key_col = "DistCodeGroupKey"
    desc_col = "DistCodeGroupDesc"
    label = label_with_key(desc_col, key_col).alias("DistCodeGroupDescAndKey")
    return max_by_key(
        dim_process(spark, source_dir).select(key_col, desc_col, label),
        key_col,
        collation,
    )


def _read_processes(sources: Sources, kind: str) -> DataFrame:
    processes = sources.read("process_records", kind)
    return conform_schema(
        processes.withColumnsRenamed(_PROCESS_COLUMN_RENAMES), PROCESS_SCHEMA
    )


def _read_society_runs(sources: Sources) -> DataFrame:
    return project(
        sources.code_list("distribution").filter("distributiondate IS NOT NULL"),
        DistKey="distributionkey",
        DistDesc="description",
        DistDate="date(distributiondate)",
    )


def _read_agency_runs(sources: Sources) -> DataFrame:
    jobs = sources.code_list("agency_distribution")
    completed_jobs = jobs.filter(
        (jobs.anjbss == AGENCY_SUCCEEDED) & jobs.anjbst.isin(*AGENCY_FINAL_STEPS)
    )
    return completed_jobs.select(
        (jobs.anatnr + AGENCY_KEY_OFFSET).alias("DistKey"),
        concat(lit(AGENCY_PREFIX), "anatxt").alias("DistDesc"),
        jobs.chgdte.cast("date").alias("DistDate"),
    )


def _read_linked_events(
    sources: Sources, link_kind: str, event_alias: str
) -> DataFrame:
    """Read links with their event as a struct column, which is null if no event matches."""
    events = sources.code_list("event").select(
        "disteventkey", struct("*").alias(event_alias)
    )
    return (
        sources.code_list(link_kind)
        .join(events, "disteventkey", "left")
        .drop("disteventkey")
    )


def _run_columns() -> list[Column | str]:
    return [
        "DistKey",
        "DistDesc",
        label_with_key("DistDesc", "DistKey").alias("DistDescAndKey"),
        label_with_date("DistDesc", "DistDate", "DistKey").alias(
            "DistDescWithDateAndKey"
        ),
        "DistDate",
    ]
