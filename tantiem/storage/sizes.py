"""Broadcast thresholds and target task sizes, derived from the Spark configuration."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tantiem.storage.files import file_size

# Estimated shuffle size of a narrow row with a few keys and codes.
_ROW_BYTES = 64
_WIDE_FACTOR = 4
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting, such as ``64MB``, into bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def rows_per_task(spark: SparkSession) -> int:
    """Return how many narrow rows fit in adaptive execution's advisory partition size."""
    advisory_bytes = get_setting_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(advisory_bytes // _ROW_BYTES, 1)


def wide_rows_per_task(spark: SparkSession) -> int:
    """Return :func:`rows_per_task` for rows with dozens of columns, such as fact table rows."""
    return max(rows_per_task(spark) // _WIDE_FACTOR, 1)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within the auto-broadcast threshold.

    For inputs this small, an extra job to prepare the join costs more than it saves. A DataFrame
    with no input files has an unknown size and is treated as not broadcastable.
    """
    # Keep the file list in the JVM: a large table has many files, and the first few already
    # exceed the threshold.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    threshold = get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    cumulative_sizes = accumulate(file_size(spark, file) for file in files)
    return bool(files) and all(size <= threshold for size in cumulative_sizes)
