"""Tests for the CLI, run against the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from tantiem import cli, streaming
from tests.ledger import make_source_tables, payment
from tests.support import sorted_rows, source_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_is_a_command_with_a_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_yearly_load_requires_year_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_warehouse_year", "--sources", "anywhere"])
    assert "required: --year" in capsys.readouterr().err


def test_stream_command_reads_from_inbox(sources_of, warehouse, tmp_path):
    (tmp_path / "payments").mkdir()
    pq.write_table(
        source_table("payments", [payment(workkey=9)]), tmp_path / "payments/1.parquet"
    )
    command = [
        "stream",
        "payment_fact",
        "--inbox",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(SystemExit, match="needs --sources"):
        cli.main(command)
    cli.main([*command, "--sources", sources_of(**make_source_tables())])
    assert sorted_rows(streaming.unplaced_payments(warehouse), "workkey") == [(9,)]
