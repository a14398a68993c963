"""Permanent views in the Spark catalog that let other tools query stored tables with SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

log = logging.getLogger(__name__)


def define_view(
    spark: SparkSession,
    view: str,
    fields: Sequence[StructField],
    paths: Mapping[str, str],
) -> None:
    """Atomically create or replace a view over the Parquet ``paths`` of the given partitions.

    Each partition, such as "load_year=2017", is one branch of a union with its value as a literal,
    so a filter on that value prunes the other branches.
    """

    def build_select(literals: dict[str, str]) -> str:
        exprs = (literals.get(field.name, f"`{field.name}`") for field in fields)
        return "SELECT " + ", ".join(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(exprs, fields)
        )

    if not spark.catalog.databaseExists(view.rpartition(".")[0]):
        log.warning(
            "%s is not in this session's catalog and was not brought up to date", view
        )
        return
    branches = []
    for partition, path in paths.items():
        column, _, value = partition.partition("=")
        branches.append(f"{build_select({column: repr(value)})} FROM parquet.`{path}`")
    empty_query = (
        f"{build_select({field.name: 'NULL' for field in fields})} WHERE false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(branches) or empty_query}"
    )
