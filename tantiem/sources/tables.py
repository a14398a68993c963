"""Read the source tables from a directory of Parquet datasets."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from tantiem.functions.columns import ColumnOrName, column
from tantiem.operators.shape import union_by_name
from tantiem.session import run_concurrently
from tantiem.sources import schemas
from tantiem.sources.schemas import CODE, SOURCE_TABLES, to_ddl
from tantiem.storage.files import HadoopFileSystem

Years = int | Collection[int]

# A sentinel value for each type, outside the range of any real data.
_NULL_SENTINELS = {
    schemas.INT: "-2147483647",
    schemas.LONG: "-9223372036854775807L",
    schemas.TEXT: "'\U0010ffff'",
    schemas.DATE: "DATE '+99999-01-01'",
    schemas.TIMESTAMP: "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
    schemas.MONEY: "-899999999999999.9999",
    schemas.SHARE: "-99999.9999",
    schemas.PERCENT: "-999.99",
}


class SourceSchemaError(ValueError):
    """Raised when a source is missing columns from its declared schema."""


def as_years(years: Years) -> list[int]:
    """Normalize one or more years to a sorted list without duplicates."""
    return [years] if isinstance(years, int) else sorted(set(years))


def of_years(df: DataFrame, years: Years) -> DataFrame:
    """Filter rows to the given ``load_year`` values."""
    return df.filter(col("load_year").isin(as_years(years)))


def years_in(df: DataFrame) -> list[int]:
    """Return the distinct load years in ascending order."""
    return sorted(row.load_year for row in df.select("load_year").distinct().collect())


def tidy(
    df: DataFrame, table: str, kind: str | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Select one relation from a raw batch or streaming DataFrame and right-trim its codes.

    Extra columns listed in ``keep`` are passed through unchanged.
    """
    columns = SOURCE_TABLES[table].relation(kind)
    columns |= {name: None for name in keep if name not in columns}
    if kind is not None:
        df = df.filter(f"kind = '{kind}'")
    return df.selectExpr(
        *(
            f"rtrim({name}) AS {name}" if type_ == CODE else name
            for name, type_ in columns.items()
        )
    )


@dataclass(frozen=True)
class Sources:
    """Reader for the source tables in ``folder``, each a ``<table>.parquet`` file or dataset.

    A dataset may be partitioned by ``load_year`` or ``kind``, which enables partition pruning.
    With ``case_blind``, staging and the facts compare source codes case-insensitively.
    """

    spark: SparkSession
    folder: str
    case_blind: bool = False

    @classmethod
    def at(cls, spark: SparkSession, source: str | Sources) -> Sources:
        """Create a ``Sources`` for a directory, or return an existing instance unchanged."""
        return source if isinstance(source, Sources) else cls(spark, source)

    def raw(self, table: str) -> DataFrame:
        """Read all rows and declared columns of a table, without any cleaning."""
        schema = to_ddl(SOURCE_TABLES[table].columns)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def read(
        self, table: str, kind: str | None = None, years: Years | None = None
    ) -> DataFrame:
        """Read one relation with right-trimmed codes, optionally filtered by load year."""
        df = tidy(self.raw(table), table, kind)
        return df if years is None else of_years(df, years)

    def code_list(self, kind: str) -> DataFrame:
        """Read one of the small lookup tables of runs, events and codes."""
        return self.read("code_lists", kind)

    def load_years(self, table: str) -> list[int]:
        """Return the load years present in a table, in ascending order."""
        return years_in(self.raw(table))

    def compared(self, code: ColumnOrName) -> Column:
        """Normalize a code for grouping and matching, lowercasing it if ``case_blind`` is set."""
        return lower(code) if self.case_blind else column(code)

    def is_code(self, code: ColumnOrName, value: str) -> Column:
        """Return a condition that a code equals ``value``, respecting ``case_blind``."""
        return self.compared(code) == self.compared(lit(value))

    def verify(self, tables: Iterable[str]) -> None:
        """Raise if any file in the tables lacks a declared column, which would be read as nulls."""
        run_concurrently(self.spark, [partial(self._verify, table) for table in tables])

    def _verify(self, table: str) -> None:
        path = self._path(table)
        self._verify_footer(table, path)
        if HadoopFileSystem(self.spark, path).last_name(path, "*"):
            for row in self._suspect_files(table).toLocalIterator():
                self._verify_footer(table, unquote(row.file_path), basePath=path)

    def _verify_footer(self, table: str, path: str, **options: str) -> None:
        columns = self.spark.read.options(**options).parquet(path).columns
        actual_columns = {name.lower() for name in columns}
        if missing := [
            name for name in SOURCE_TABLES[table].columns if name not in actual_columns
        ]:
            raise SourceSchemaError(f"{path} lacks {', '.join(missing)}")

    def _suspect_files(self, table: str) -> DataFrame:
        """Find non-empty files that appear to lack a column, using a distributed scan.

        Missing columns default to a sentinel value on read, and the scan filters for those
        sentinels. Predicate pushdown skips valid files using their footer statistics. Timestamps
        and possible partition columns cannot be pushed down this way, so each gets its own scan.
        """
        columns = SOURCE_TABLES[table].columns
        schema = StructType.fromDDL(to_ddl(columns))
        for field in schema:
            field.metadata = {"EXISTS_DEFAULT": _NULL_SENTINELS[columns[field.name]]}
        df = self.spark.read.schema(schema).parquet(self._path(table))
        is_missing = {
            name: f"{name} = {_NULL_SENTINELS[type_]}"
            for name, type_ in columns.items()
        }
        predicates = [
            is_missing.pop(name)
            for name, type_ in columns.items()
            if name in ("kind", "load_year") or type_ == schemas.TIMESTAMP
        ]
        predicates.append(" OR ".join(is_missing.values()))
        return union_by_name(
            df.filter(predicate).select("_metadata.file_path")
            for predicate in predicates
        ).distinct()

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
