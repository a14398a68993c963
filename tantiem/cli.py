"""Command-line interface with one subcommand per batch job, plus ``stream`` and ``unused``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tantiem import audits, graphs, marts, matching, models, plans, reports, streaming
from tantiem.marts.staging import staging_from_sources
from tantiem.models.registry import list_unused_model_folders
from tantiem.operators.aggregates import SWEDISH_COLLATION
from tantiem.plans.compaction import compact_table
from tantiem.plans.dimensions import DIMENSIONS
from tantiem.plans.facts import lookup_processes
from tantiem.plans.landing import land_payment_extracts, load_facts_from_extracts
from tantiem.plans.publishing import publish_views
from tantiem.session import build_session
from tantiem.sources import Sources, SourceSchemaError
from tantiem.storage import MissingTableError, Warehouse, materialize
from tantiem.streaming.payments import PAYMENT_USAGES

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, marts, audits, reports, graphs, matching, models)
JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in _JOB_PACKAGES
    for name in package.__all__
}
# Jobs that read no source tables.
_MAINTENANCE_COMMANDS = (
    land_payment_extracts,
    load_facts_from_extracts,
    publish_views,
    compact_table,
    lookup_processes,
)

_DATE_RANGE_ARGS = {
    "type": date.fromisoformat,
    "nargs": 2,
    "metavar": "DATE",
    "required": True,
}
# Job parameter name -> (CLI flag, keyword arguments for add_argument).
_OPTIONS = {
    "source_dir": ("--sources", {"help": "folder with the source tables"}),
    "extract_dir": (
        "--extracts",
        {"help": "folder of extracts, each in load_year=<year>"},
    ),
    "warehouse_dir": ("--warehouse", {"help": "folder with the stored tables"}),
    "year": ("--year", {"type": int, "required": True}),
    "years": (
        "--years",
        {"type": int, "nargs": "+", "help": "load years; all if left out"},
    ),
    "from_staging": (
        "--from-staging",
        {"action": "store_true", "help": "use the stored staging"},
    ),
    "case_blind": (
        "--case-blind",
        {"action": "store_true", "help": "ignore the case of codes"},
    ),
    "collation": (
        "--collation",
        {"help": f"text order, such as {SWEDISH_COLLATION}; else code points"},
    ),
    "compare_all": (
        "--compare-all",
        {"action": "store_true", "help": "distrust stored digests"},
    ),
    "processes": ("--processes", {"type": int, "nargs": "+", "help": "process keys"}),
    "target_megabytes": (
        "--target-megabytes",
        {"type": float, "help": "per file (%(default)s)"},
    ),
    "tables": (
        "--tables",
        {"nargs": "+", "choices": DIMENSIONS, "help": "all if left out"},
    ),
    "table": ("--table", {"help": "name of a stored table"}),
    "namespace": ("--namespace", {"help": "namespace in Spark's catalog"}),
    "max_units": (
        "--max-units",
        {"type": int, "help": "stop after this many fact years"},
    ),
    "split_files": (
        "--split-files",
        {
            "action": "store_true",
            "help": "no field spans lines, which speeds up large extracts",
        },
    ),
    "closing_date": ("--closing-date", {"type": date.fromisoformat, "required": True}),
    "used": ("--used", _DATE_RANGE_ARGS),
    "settled": ("--settled", _DATE_RANGE_ARGS),
    "places": ("--places", {"type": int, "help": "length of each chart (%(default)s)"}),
    "share": (
        "--share",
        {"type": float, "help": "least share of a year's lines (%(default)s)"},
    ),
    "max_edits": (
        "--max-edits",
        {"type": int, "help": "edits between names (%(default)s)"},
    ),
    "threshold": (
        "--threshold",
        {"type": float, "help": "least similarity (%(default)s)"},
    ),
    "segments": (
        "--segments",
        {"type": int, "help": "number of segments (%(default)s)"},
    ),
}

# Stream name -> (streaming job, input source tables).
_STREAMING_JOBS = {
    "payment_fact": (streaming.extend_payment_fact, ["payments"]),
    "holder_totals": (streaming.maintain_holder_totals, ["payments"]),
    "holder_snapshots": (streaming.maintain_holder_snapshots, ["holder_history"]),
    "usage_weeks": (streaming.maintain_usage_weeks, ["report_rows"]),
    "feed_lines": (streaming.store_distinct_feed_lines, ["feed_payments"]),
    "reservation_pairs": (streaming.pair_reservations, ["reservations", "report_rows"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tantiem").setLevel(logging.INFO)
    spark = build_session(f"tantiem {options.pop('command')}")
    try:
        options.pop("run")(spark, **options)
    except (MissingTableError, SourceSchemaError) as exc:
        raise SystemExit(f"tantiem: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tantiem", description="A music-royalty warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in (
        {job.__name__: job for job in _MAINTENANCE_COMMANDS} | JOBS
    ).items():
        job_parser = _add_command(subparsers, name, job, partial(_run_job, job))
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(job_parser, parameter.name, parameter.default)
        job_parser.add_argument(
            "--output", help="new folder for the result; else a preview is shown"
        )

    stream_parser = _add_command(subparsers, "stream", _run_stream, _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per source table"
    )
    _add_option(stream_parser, "warehouse_dir")
    _add_option(stream_parser, "source_dir", default=None)
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or so'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument("--state-partitions", type=int)
    _add_option(
        _add_command(subparsers, "unused", _list_unused, _list_unused), "warehouse_dir"
    )
    return parser


def _add_command(
    subparsers, name: str, doc_source: Callable, run: Callable
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(doc_source)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(run=run)
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: object = inspect.Parameter.empty,
) -> None:
    flag, kwargs = _OPTIONS[name]
    kwargs = {"required": default is inspect.Parameter.empty, **kwargs}
    parser.add_argument(flag, dest=name, default=default, **kwargs)


def _run_job(
    job: Job, spark: SparkSession, output: str | None, **arguments: object
) -> None:
    result = job(spark, **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    warehouse_dir: str,
    source_dir: str | None,
    every: str | None,
    files_per_batch: int | None,
    state_partitions: int | None,
) -> None:
    """Incrementally update a warehouse table from Parquet files arriving in the inbox folder."""
    job, tables = _STREAMING_JOBS[name]
    inputs = [
        streaming.read_arrivals(spark, table, f"{inbox}/{table}", files_per_batch)
        for table in tables
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    if name == "payment_fact" and source_dir:
        streaming.store_payment_usages(
            staging_from_sources(Sources(spark, source_dir)), warehouse
        )
    elif name == "payment_fact" and not warehouse.table(PAYMENT_USAGES).exists():
        raise SystemExit(
            f"the {name} stream needs --sources the first time, and when they change"
        )
    elif name == "reservation_pairs":
        if source_dir is None:
            raise SystemExit(f"the {name} stream needs --sources")
        inputs.append(
            materialize(marts.stg_report_process(spark, source_dir), "routes")
        )
    job(
        *inputs, warehouse, streaming.StreamOptions(every, state_partitions)
    ).awaitTermination()


def _list_unused(spark: SparkSession, warehouse_dir: str) -> None:
    """List the folders of replaced tables and models, for a retention job to remove."""
    warehouse = Warehouse(spark, warehouse_dir)
    for table in warehouse.tables():
        for folder in table.unused_folders() + list_unused_model_folders(
            warehouse, table.name
        ):
            print(folder)
