"""Stream-stream join of reservations to report rows, either of which may arrive first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from tantiem.marts.facts import REPORTED_ROW_KEY
from tantiem.marts.staging import PROCESS_KEY, REPORT_ROW_KEY
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_by_name
from tantiem.sources import tidy
from tantiem.storage import Warehouse
from tantiem.streaming.runtime import (
    DEFAULT_STREAM_OPTIONS,
    AppendSink,
    StreamOptions,
    start,
)

RESERVATION_PAIRS = "reservation_pairs"

# These columns fully determine whether a reservation has a match.
_JOIN_KEY = ["load_year", *REPORT_ROW_KEY]
_RESERVATION_COLUMNS = [*_JOIN_KEY, "usagekey", "reservedamount"]
_USAGE_COLUMNS = ["countryofuse", "dateofuse"]


def pair_reservations(
    reservations: DataFrame,
    report_rows: DataFrame,
    report_process: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    process_salts: int = 128,
    row_salts: int = 1,
) -> StreamingQuery:
    """Append each reservation on arrival, and each matched pair once both sides have arrived.

    ``report_process`` holds the rows of ``stg_report_process``. Spark cannot split skewed streaming
    joins at run time, so the join to it salts each process's reservations over ``process_salts``
    keys. That join is stateless, so the value can be raised at any restart.

    The two streams are then joined by report row, with state that never expires. If individual
    report rows are hot keys, ``row_salts`` salts that join too, at the cost of keeping that many
    copies of each report row in state. This value cannot be changed for an existing table.
    """
    incoming = reservations.select(*_RESERVATION_COLUMNS)
    cleaned_reports = tidy(report_rows, "report_rows").withColumnRenamed(
        "processkey", "ReportProcessKey"
    )
    # Force a sort-merge join: Spark's size estimate ignores the salted copies, so it could
    # broadcast too much data.
    salted_lookup = _explode_salts(report_process.distinct(), process_salts).hint(
        "merge"
    )
    enriched = _with_salt(incoming, process_salts).join(
        salted_lookup, [*PROCESS_KEY, "salt"]
    )
    matched_df = _with_salt(enriched, row_salts).join(
        _explode_salts(
            cleaned_reports.select(*REPORTED_ROW_KEY, *_USAGE_COLUMNS), row_salts
        ),
        [*REPORTED_ROW_KEY, "salt"],
    )
    events = union_by_name(
        [
            matched_df.select(
                *_RESERVATION_COLUMNS, lit(True).alias("matched"), *_USAGE_COLUMNS
            ),
            incoming.withColumn("matched", lit(False)),
        ]
    )
    table = warehouse.table(RESERVATION_PAIRS)
    return start(
        events.writeStream.foreachBatch(AppendSink(table, ["matched"])), table, options
    )


def reservations_with_reports(warehouse: Warehouse) -> DataFrame:
    """Return all matched pairs so far, plus the unmatched reservations with ``matched`` false."""
    events = warehouse.table(RESERVATION_PAIRS).read()
    matched_df = events.filter("matched")
    all_reservations = events.filter("NOT matched")
    unmatched_df = join_skewed(
        all_reservations, matched_df.select(*_JOIN_KEY).distinct(), _JOIN_KEY, "anti"
    )
    return matched_df.unionByName(unmatched_df)


def _with_salt(reservations: DataFrame, num_salts: int) -> DataFrame:
    return reservations.withColumn(
        "salt", pmod(F.hash(*_RESERVATION_COLUMNS), lit(num_salts))
    )


def _explode_salts(df: DataFrame, num_salts: int) -> DataFrame:
    return df.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
