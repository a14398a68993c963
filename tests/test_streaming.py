"""Tests for streaming jobs with late data, duplicates, restarts and mid-batch failures."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tantiem import marts, streaming
from tantiem.session import temporary_settings
from tantiem.storage.files import HadoopFileSystem
from tantiem.streaming.holders import HOLDER_SNAPSHOTS, HOLDER_TOTALS
from tests.ledger import analogy, payment, process, report_row, reservation
from tests.support import data_files, sorted_rows, source_table


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new file in a table's input directory and return a stream over that directory."""
    file_ids = count()

    def append_and_read_stream(table_name, *rows):
        input_dir = tmp_path / "inbox" / table_name
        input_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                source_table(table_name, rows), input_dir / f"{next(file_ids)}.parquet"
            )
        return streaming.read_arrivals(spark, table_name, str(input_dir))

    return append_and_read_stream


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a job with a failure injected right after its first commit, then restart it."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_then_fail(fs, path, text):
        original_create_text(fs, path, text)
        raise OSError("made-up power cut")

    def fail_and_restart(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystem, "create_text", create_text_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(*args).awaitTermination()
        job(*args).awaitTermination()

    return fail_and_restart


@pytest.mark.parametrize(
    ("job", "read", "source", "name"),
    [
        (
            streaming.maintain_holder_totals,
            streaming.holder_totals,
            "payments",
            HOLDER_TOTALS,
        ),
        (
            streaming.maintain_holder_snapshots,
            streaming.latest_holder_snapshots,
            "holder_history",
            HOLDER_SNAPSHOTS,
        ),
    ],
)
def test_small_batch_writes_only_its_own_rows_until_compaction(
    warehouse, deliver, run_with_a_stop, job, read, source, name
):
    table = warehouse.table(name)
    options = streaming.StreamOptions(fold_every=2)

    def deliver_holders(num_holders, distribution_key):
        extra_fields = {"kind": "holder"} if source == "holder_history" else {}
        return deliver(
            source,
            *(
                {
                    "iceipbasekey": key,
                    "distributionkey": distribution_key,
                    **extra_fields,
                }
                for key in range(num_holders)
            ),
        )

    job(deliver_holders(20_000, 1), warehouse, options).awaitTermination()
    initial_files = set(data_files(table))
    job(deliver_holders(10, 2), warehouse, options).awaitTermination()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(data_files(table)) - initial_files
        )
        == 10
    )
    assert (table.read().count(), read(warehouse).count()) == (20_010, 20_000)

    run_with_a_stop(job, deliver_holders(5, 3), warehouse, options)
    assert sorted_rows(table.read().groupBy("batch").count()) == [
        (0, 19_990),
        (1, 5),
        (2, 5),
    ]
    assert table.folder_counts() == {"": 1}


def test_holder_totals_include_late_rows_and_null_holders(
    warehouse, deliver, run_with_a_stop
):
    first_batch = [
        payment(iceipbasekey=1, distributionkey=5),
        payment(),
        payment(load_year=2016),
    ]
    second_batch = [
        payment(amount=-20, deductamount=None),
        payment(iceipbasekey=1, load_year=2013),
    ]
    streaming.maintain_holder_totals(
        deliver("payments", *first_batch), warehouse
    ).awaitTermination()
    run_with_a_stop(
        streaming.maintain_holder_totals, deliver("payments", *second_batch), warehouse
    )
    assert sorted_rows(streaming.holder_totals(warehouse)) == [
        (2013, 1, 1, 0, 70, 10, None),
        (2016, None, 1, 0, 70, 10, None),
        (2017, None, 2, 1, 50, 10, None),
        (2017, 1, 1, 0, 70, 10, 5),
    ]


def test_snapshots_keep_late_ties_and_ignore_older_distributions(
    warehouse, deliver, run_with_a_stop
):
    def deliver_snapshots(*rows):
        columns = ("iceipbasekey", "distributionkey", "ipbname")
        return deliver(
            "holder_history", *(dict(zip(columns, row), kind="holder") for row in rows)
        )

    job = streaming.maintain_holder_snapshots
    stream_df = deliver_snapshots((1, 5, "tied "), (2, 1, "old"), (3, None, "no run"))
    job(stream_df, warehouse).awaitTermination()
    run_with_a_stop(
        job,
        deliver_snapshots((1, 5, "tied "), (1, 4, "late"), (2, 2, "new")),
        warehouse,
    )
    latest_df = streaming.latest_holder_snapshots(warehouse)
    assert sorted_rows(latest_df, "iceipbasekey", "ipbname") == [
        (1, "tied "),
        (1, "tied "),
        (2, "new"),
    ]


def test_weekly_usage_includes_arbitrarily_late_rows(
    warehouse, deliver, run_with_a_stop
):
    monday = datetime(2012, 12, 31)
    sunday = datetime(2013, 1, 6, 23, 59)
    first_batch = [
        report_row(dateofuse=day, load_year=2013)
        for day in (monday, datetime(2017, 1, 2))
    ]
    second_batch = [
        report_row(dateofuse=day) for day in (sunday, datetime(1900, 1, 1), None)
    ]
    streaming.maintain_usage_weeks(
        deliver("report_rows", *first_batch), warehouse
    ).awaitTermination()
    run_with_a_stop(
        streaming.maintain_usage_weeks, deliver("report_rows", *second_batch), warehouse
    )
    assert sorted_rows(streaming.usage_weeks(warehouse)) == [
        (date(2012, 12, 31), None, 2, 1, monday, sunday),
        (date(2017, 1, 2), None, 1, 0, datetime(2017, 1, 2), datetime(2017, 1, 2)),
    ]


def test_feed_lines_are_deduplicated(warehouse, deliver, run_with_a_stop):
    def deliver_lines(*rows):
        return deliver(
            "feed_payments",
            *({"caecode": role, "amount": amount} for role, amount in rows),
        )

    job = streaming.store_distinct_feed_lines
    job(deliver_lines(("C", 1), ("C ", 1), (None, None)), warehouse).awaitTermination()
    run_with_a_stop(job, deliver_lines(("C", -1), ("c", 1), (None, None)), warehouse)
    job(deliver_lines(("C", 1), ("c", 1)), warehouse).awaitTermination()
    stored_rows = sorted_rows(
        streaming.distinct_feed_lines(warehouse), "caecode", "amount"
    )
    assert stored_rows == [(None, None), ("C", -1), ("C", 1), ("c", 1)]


def test_reservation_report_join_state_survives_restart(
    spark, sources_of, warehouse, deliver, run_with_a_stop
):
    records = [process(), process(), analogy(1, 8), analogy(1, 9)]
    report_process_df = marts.stg_report_process(
        spark, sources_of(process_records=records)
    )

    def get_joined_rows():
        joined_df = streaming.reservations_with_reports(warehouse)
        return sorted_rows(joined_df, "usagekey", "matched", "countryofuse")

    query = streaming.pair_reservations(
        deliver(
            "reservations",
            reservation(usagekey=1),
            reservation(usagekey=2, reportkey=None),
        ),
        deliver(
            "report_rows", report_row(processkey=8, reportrowkey=7, countryofuse="NO ")
        ),
        report_process_df,
        warehouse,
    )
    query.awaitTermination()
    assert get_joined_rows() == [(1, False, None), (2, False, None)]
    # The join state holds one reservation twice (once per report process) and the report row once.
    assert query.recentProgress[0].stateOperators[0].numRowsTotal == 3

    run_with_a_stop(
        streaming.pair_reservations,
        deliver("reservations", reservation(usagekey=3, reportrowkey=7)),
        deliver(
            "report_rows",
            report_row(processkey=9),
            report_row(processkey=9),
            report_row(),
        ),
        report_process_df,
        warehouse,
    )
    assert get_joined_rows() == [
        (1, True, "SE"),
        (1, True, "SE"),
        (2, False, None),
        (3, True, "NO"),
    ]


def test_processing_time_trigger_reads_new_files_and_preserves_session_config(
    spark, warehouse, deliver
):
    original_conf = spark.conf.getAll
    options = streaming.StreamOptions(every="1 second", state_partitions=3)
    query = streaming.maintain_holder_totals(
        deliver("payments", payment()), warehouse, options
    )
    try:
        query.processAllAvailable()
        deliver("payments", payment())
        query.processAllAvailable()
        state_operator = query.recentProgress[0].stateOperators[0]
        assert (
            "rocksdbPutCount" in state_operator.customMetrics
            and state_operator.numShufflePartitions == 3
        )
    finally:
        query.stop()
    assert sorted_rows(streaming.holder_totals(warehouse), "line_count") == [(2,)]
    assert spark.conf.getAll == original_conf
