"""Read and write yearly source extracts: CSV files with a header, partitioned by ``load_year``.

An empty field is null and a quoted empty field is an empty string. Whitespace is preserved, quotes
are escaped by doubling, and a quoted field may span lines. Line endings are LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from tantiem.session import run_concurrently
from tantiem.sources.records import cut_records
from tantiem.sources.schemas import SOURCE_TABLES, TEXT, to_ddl
from tantiem.sources.tables import of_years, years_in
from tantiem.storage.files import HadoopFileSystem
from tantiem.storage.sizes import get_setting_bytes

CORRUPT_RECORD_COLUMN = "unreadable_line"

_YEAR_PARTITION_PREFIX = "load_year="
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_extracts(df: DataFrame, base_path: str) -> None:
    """Write ``df`` as yearly CSV extracts under ``base_path``, which must not exist yet.

    Each year is read and written separately to avoid a shuffle or sort.
    """

    def write_year(year: int) -> None:
        year_df = of_years(df, year).drop("load_year")
        year_df.write.options(**_CSV_OPTIONS, **_CSV_WRITE_OPTIONS).csv(
            f"{base_path}/{_YEAR_PARTITION_PREFIX}{year}"
        )

    # An empty write creates the directory and fails if it already exists.
    df.limit(0).write.partitionBy("load_year").csv(base_path)
    run_concurrently(
        df.sparkSession, [partial(write_year, year) for year in years_in(df)]
    )


def list_extract_years(spark: SparkSession, base_path: str) -> list[int]:
    """Return the years that have an extract under ``base_path``, in ascending order."""
    partition_dirs = HadoopFileSystem(spark, base_path).names(
        base_path, f"{_YEAR_PARTITION_PREFIX}*"
    )
    return sorted(
        int(name.removeprefix(_YEAR_PARTITION_PREFIX)) for name in partition_dirs
    )


def read_extracts(
    spark: SparkSession,
    table: str,
    base_path: str,
    years: Sequence[int],
    split_files: bool = False,
) -> DataFrame:
    """Read extracts with the table's declared schema, taking ``load_year`` from partition paths.

    Malformed records keep their raw text in ``unreadable_line``. A file whose header does not
    match the schema fails the job that reads it.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are split across tasks. They are first
    scanned for multiline fields and, if any are found, their lines are materialized to locate
    record boundaries. Set ``split_files`` to skip that scan when there are no multiline fields.
    """
    header = [name for name in SOURCE_TABLES[table].columns if name != "load_year"]
    fields = {**SOURCE_TABLES[table].columns, CORRUPT_RECORD_COLUMN: TEXT}
    paths = [f"{base_path}/{_YEAR_PARTITION_PREFIX}{year}" for year in years]
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    options = {
        **_CSV_OPTIONS,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "nullValue": uuid4().hex,
    }
    reader = spark.read.schema(to_ddl(fields)).options(
        **options, basePath=base_path, enforceSchema=False
    )
    csv_df = reader.csv(paths, multiLine=not split_files)
    if split_files or not paths:
        return csv_df

    is_large_file = col("_metadata.file_size") > get_setting_bytes(
        spark, _MAX_PARTITION_BYTES_SETTING
    )
    large_file_lines = (
        spark.read.option("basePath", base_path)
        .text(paths, lineSep="\n")
        .filter(is_large_file)
    )
    if large_file_lines.isEmpty():
        return csv_df
    records, unsplittable_paths = cut_records(large_file_lines, header)
    del fields["load_year"]
    parsed_df = records.select(
        "load_year", from_csv("value", to_ddl(fields), options).alias("line")
    )
    unsplit_df = csv_df.filter(
        ~is_large_file | col("_metadata.file_path").isin(unsplittable_paths)
    )
    return unsplit_df.unionByName(parsed_df.select("load_year", "line.*"))
