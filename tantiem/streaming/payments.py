"""Incremental loading of the payment fact table, without rebuilding whole years."""

from __future__ import annotations

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, shiftleft, shiftright
from pyspark.sql.streaming import StreamingQuery

from tantiem.marts.facts import join_by_report, build_payment_lookups
from tantiem.marts.staging import PROCESS_KEY, Staging
from tantiem.operators.pruning import in_ranges, join_semi, compute_key_ranges
from tantiem.plans.facts import (
    PAYMENT_FACT,
    PAYMENT_FOLDERS,
    arrange_joined_payments,
    save_fact,
)
from tantiem.sources import tidy
from tantiem.storage import Warehouse
from tantiem.storage.layout import cluster_by_partition
from tantiem.storage.scratch import materialized
from tantiem.storage.sizes import rows_per_task
from tantiem.storage.warehouse import COMPRESSION
from tantiem.streaming.runtime import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    batch_progress,
    is_batch_committed,
    start,
)

PAYMENT_USAGES = "payment_usages"
UNMATCHED_PAYMENTS = "unplaced_payments"

MIN_RANGE_PARTITIONS = 32

# Each usage partition holds the process keys from its own value up to the next partition's value.
_RANGE_PARTITION_COLUMN = "from_process"
_SORT_COLUMNS = ["processkey", "reportkey"]
# These columns fully determine which usages a payment line needs.
_REPORT_KEY = [*PROCESS_KEY, "reportkey"]


def store_payment_usages(
    staged: Staging, warehouse: Warehouse, least_ranges: int = MIN_RANGE_PARTITIONS
) -> None:
    """Write the pre-joined lookup table for streamed payments, range-partitioned by process key.

    The processes of a run have adjacent keys, so its payment lines need only one or two partitions.
    The ranges get narrower as the volume of reported usage grows.
    """
    lookups = build_payment_lookups(staged)
    num_tasks = staged.read("stg_report_works").count() // rows_per_task(
        warehouse.spark
    )
    shift_bits = _range_shift_bits(lookups.terms, max(num_tasks, least_ranges))
    range_start = shiftleft(shiftright("processkey", shift_bits), shift_bits)
    clustered = cluster_by_partition(
        lookups.combined().withColumn(_RANGE_PARTITION_COLUMN, range_start),
        [_RANGE_PARTITION_COLUMN],
        _SORT_COLUMNS,
    )
    warehouse.table(PAYMENT_USAGES).replace(clustered, [_RANGE_PARTITION_COLUMN])


def read_matching_usages(payment_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read only the stored usages for the processes and reports in ``payment_lines``.

    Only the partitions of those processes are listed, and the keys are pushed down to the scan.
    This takes several passes over ``payment_lines``, which needs only one row per report.
    """
    table = warehouse.table(PAYMENT_USAGES)
    key_ranges = compute_key_ranges(payment_lines, "processkey")
    partition_paths = {
        int(key): paths for key, paths in table.paths_by_partition().items()
    }
    matching_paths = [
        path
        for range_start, next_start in pairwise([*sorted(partition_paths), inf])
        if any(
            min_key < next_start and range_start <= max_key
            for min_key, max_key in key_ranges
        )
        for path in partition_paths[range_start]
    ]
    usages = table.read_paths(matching_paths).filter(
        in_ranges("processkey", key_ranges)
    )
    return join_semi(usages, payment_lines, _REPORT_KEY, ordered_by=["reportkey"])


def extend_payment_fact(
    payments: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Append streamed payment lines to the fact table's year partitions, as the batch load would.

    Each micro-batch joins to the latest output of :func:`store_payment_usages`. Unmatched lines
    are written unchanged to the ``unplaced_payments`` table. A single join feeds both tables.
    """
    fact_table = warehouse.table(PAYMENT_FACT)
    unmatched_table = warehouse.table(UNMATCHED_PAYMENTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(fact_table, batch_id):
            return
        # Spark cannot prune a micro-batch's columns, so every pass over it decodes whole rows.
        with materialized(
            batch_df.select(*_REPORT_KEY).distinct(), "batch-reports"
        ) as report_keys:
            join_and_write(
                batch_df, read_matching_usages(report_keys, warehouse), batch_id
            )

    def join_and_write(batch_df: DataFrame, usages: DataFrame, batch_id: int) -> None:
        joined = join_by_report(batch_df, usages, "left")
        is_matched = isnotnull("ReportProcessKey")
        with materialized(
            joined, "joined-payments", compression=COMPRESSION
        ) as materialized_df:
            matched_df = tidy(
                materialized_df.filter(is_matched), "payments", keep=usages.columns
            )
            draft = fact_table.draft(
                arrange_joined_payments(matched_df), PAYMENT_FOLDERS, save_fact
            )
            if not is_batch_committed(unmatched_table, batch_id):
                unmatched_df = materialized_df.filter(~is_matched).select(
                    *batch_df.columns
                )
                unmatched_table.append(unmatched_df, progress=batch_progress(batch_id))
        fact_table.publish_addition(draft, batch_progress(batch_id))

    return start(payments.writeStream.foreachBatch(process_batch), fact_table, options)


def unplaced_payments(warehouse: Warehouse) -> DataFrame:
    """Return the streamed lines with no matching completed process, commission or reported usage."""
    return warehouse.table(UNMATCHED_PAYMENTS).read()


def _range_shift_bits(processes: DataFrame, min_ranges: int) -> int:
    """Return the largest right shift that leaves at least about ``min_ranges`` distinct keys."""
    keys_by_shift = processes.selectExpr(
        "processkey", "explode(sequence(0, 63)) AS bits"
    ).groupBy("bits")
    distinct_counts = keys_by_shift.agg(
        expr("approx_count_distinct(shiftright(processkey, bits))")
    ).collect()
    return max(
        (bits for bits, count in distinct_counts if count >= min_ranges), default=0
    )
