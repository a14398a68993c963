"""Refresh the facts incrementally after a delivery, at a cost that scales with what changed.

Lines match reports from any year, so a late-arriving report can add rows to an earlier year. Each
refresh stores digests of the fact's inputs in ``<fact>_inputs``. The next refresh rebuilds only the
processes whose digest changed, to check whether their rows changed too. If nothing changed, no
lines are joined.

Digests are valid only for the exact files they were stored with. A year that another job has since
written, or that an interrupted refresh left behind, is compared in full.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tantiem.functions.money import total
from tantiem.marts.facts import FactLookups
from tantiem.marts.staging import PROCESS_KEY, staging_from_sources, stg_report_process
from tantiem.operators.pruning import join_semi, prune_by_key_ranges
from tantiem.operators.shape import inline_rows, project, union_by_name
from tantiem.plans.digests import (
    find_changed_processes,
    digest,
    compute_input_digests,
    compute_lookup_digests,
)
from tantiem.plans.facts import FACT_SOURCES, FACTS, Fact
from tantiem.session import run_concurrently
from tantiem.sources import Sources, of_years, years_in
from tantiem.sources.schemas import INT, TEXT
from tantiem.storage import Warehouse, materialize

log = logging.getLogger(__name__)

LOADED = "loaded"
RELOADED = "reloaded"
KEPT = "kept"


def refresh_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    case_blind: bool = False,
    compare_all: bool = False,
) -> DataFrame:
    """Load each fact's missing years, reload its stale years, and count rows before and after.

    The result has a row for every delivered year with its ``action``: loaded, reloaded or kept.
    ``compare_all`` ignores the stored digests; use it after a fact's business logic has changed.
    """
    sources = Sources(spark, source_dir, case_blind)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify(FACT_SOURCES)
    # Both facts depend on these, and reuse report_process for every comparison and load.
    report_process = materialize(stg_report_process(spark, sources), "report-process")
    lookup_digests_df = materialize(
        compute_lookup_digests(sources, report_process), "lookup-digests"
    )
    steps = [
        partial(
            _RefreshPlan,
            fact,
            sources,
            warehouse,
            report_process,
            lookup_digests_df,
            compare_all,
        )
        for fact in FACTS
    ]
    plans = run_concurrently(spark, steps)
    report_dfs = []
    for fact, plan in zip(FACTS, plans):
        log.info("%s: %s", fact.table, plan.actions)
        action_rows = [
            (fact.source, *year_action, None, 0) for year_action in plan.actions.items()
        ]
        schema = {
            "fact": TEXT,
            "load_year": INT,
            "action": TEXT,
            "state": TEXT,
            "amount": INT,
        }
        before_dfs = _select_stored_amounts(
            fact, warehouse, "before", plan.years(RELOADED)
        )
        report_dfs += [inline_rows(spark, action_rows, schema), *before_dfs]
    run_concurrently(spark, [plan.carry_out for plan in plans])
    for fact, plan in zip(FACTS, plans):
        report_dfs += _select_stored_amounts(
            fact, warehouse, "after", plan.years(LOADED, RELOADED)
        )
        # A kept year has the same files before and after, so one scan serves both states.
        report_dfs += _select_stored_amounts(fact, warehouse, KEPT, plan.years(KEPT))
    state_filters = {
        state: col("state").isin(state, KEPT) for state in ("before", "after")
    }
    grouped_by_year = union_by_name(report_dfs).groupBy("fact", "load_year")
    return grouped_by_year.agg(
        F.max("action").alias("action"),
        *(
            count_if(condition).alias(f"rows_{state}")
            for state, condition in state_filters.items()
        ),
        *(
            total("amount", where=condition).alias(f"amount_{state}")
            for state, condition in state_filters.items()
        ),
    ).filter("action IS NOT NULL")


class _RefreshPlan:
    """The refresh ``actions`` for one fact, by year. Building the plan modifies no tables."""

    def __init__(
        self,
        fact: Fact,
        sources: Sources,
        warehouse: Warehouse,
        report_process: DataFrame,
        lookup_digests_df: DataFrame,
        compare_all: bool,
    ):
        self._fact = fact
        self._sources = sources
        self._warehouse = warehouse
        self._report_process = report_process
        self._table = warehouse.table(fact.table)
        self._inputs = warehouse.table(f"{fact.table}_inputs")
        digests_df = materialize(
            compute_input_digests(fact, sources, lookup_digests_df), "input-digests"
        )
        self._digests = digests_df

        self.actions = dict.fromkeys(years_in(digests_df), LOADED)
        partitions = self._table.folder_counts()
        signatures = {} if compare_all else self._inputs.progress()
        stored_years = [
            year for year in self.actions if f"load_year={year}" in partitions
        ]
        verified_years = [
            year
            for year in stored_years
            if signatures.get(str(year)) == self._signature(year)
        ]
        stale_years = self._stale(sorted({*stored_years} - {*verified_years}))
        self._touched = []
        if verified_years:
            digest_dfs = (
                of_years(df, verified_years) for df in (self._inputs.read(), digests_df)
            )
            changed_df = materialize(
                find_changed_processes(*digest_dfs), "changed-processes"
            )
            self._touched = years_in(changed_df)
            process_filter = partial(
                join_semi, keys=changed_df, on=PROCESS_KEY, ordered_by=["processkey"]
            )
            stale_years += self._stale(self._touched, process_filter)
        self.actions |= dict.fromkeys(stored_years, KEPT) | dict.fromkeys(
            stale_years, RELOADED
        )

    def years(self, *actions: str) -> list[int]:
        """Return the years assigned any of the given actions."""
        return [year for year, action in self.actions.items() if action in actions]

    def carry_out(self) -> None:
        """Write the missing and stale years, and only then store their input digests."""
        if years_to_load := self.years(LOADED, RELOADED):
            lines_df = self._sources.read(self._fact.source)
            self._fact.store(
                self._warehouse, lines_df, self._lookups(years_to_load), years_to_load
            )
        else:
            self._table.update_views()
        signatures = {str(year): self._signature(year) for year in self.actions}
        if self._touched or signatures != self._inputs.progress():
            self._inputs.replace(self._digests, progress=signatures)

    def _stale(
        self,
        years: list[int],
        process_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[int]:
        """Return the years whose stored rows differ from a rebuild of all or filtered processes."""
        if not years:
            return []
        lines_df = self._sources.read(self._fact.source, years=years)
        lookups, stored_df = self._lookups(years), self._table.read_partitions(years)
        if process_filter:
            lines_df, stored_df, terms_df = map(
                process_filter, (lines_df, stored_df, lookups.terms)
            )
            lookups = FactLookups(
                terms_df,
                prune_by_key_ranges(lookups.reported, terms_df, ["ReportProcessKey"]),
            )
        rebuilt_df = self._fact.build(lines_df, lookups)
        digest_steps = (
            df.groupBy("load_year").agg(digest(rebuilt_df)).collect
            for df in (rebuilt_df, stored_df)
        )
        expected, actual = map(
            dict, run_concurrently(self._sources.spark, digest_steps)
        )
        return [year for year in years if expected.get(year) != actual.get(year)]

    def _lookups(self, years: list[int]) -> FactLookups:
        return self._fact.lookups(
            staging_from_sources(self._sources, years, self._report_process)
        )

    def _signature(self, year: int) -> int:
        """Return a hash of a year's current file paths and the case sensitivity setting."""
        state = repr((self._table.paths_of([year]), self._sources.case_blind))
        return int(hashlib.sha256(state.encode()).hexdigest()[:15], 16)


def _select_stored_amounts(
    fact: Fact, warehouse: Warehouse, state: str, years: list[int]
) -> list[DataFrame]:
    if not years:
        return []
    stored_df = warehouse.table(fact.table).read_partitions(years)
    literal_columns = {"fact": repr(fact.source), "state": repr(state)}
    return [
        project(stored_df, **literal_columns, load_year="load_year", amount=fact.net)
    ]
