"""Semi-joins that hand their keys to the scan, so that unwanted rows are not even read.

A join drops rows only after reading them. Ranges of keys, on the other hand, are an ordinary
filter, by which Parquet skips whole files, row groups and pages. The gain depends on how well the
files are ordered by the key; the result never does.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, shiftright

from tantiem.operators.joins import join_skewed
from tantiem.storage.sizes import is_broadcastable

# Every row that is read is tested against the ranges, so they must stay few.
MAX_RANGES = 64
_MAX_CELLS = 4096

Ranges = list[tuple[int, int]]


def compute_key_ranges(keys: DataFrame, key: str, most: int = MAX_RANGES) -> Ranges:
    """At most so many ascending ranges that hold all non-null values of an integer column.

    The ranges leave out the widest gaps. To find these, executors merge the keys into cells of
    neighbouring values, and the cells are widened until they are few enough to collect.
    """
    known = keys.filter(isnotnull(key)).select(col(key).cast("long").alias("key"))
    for bits in range(0, 64, 8):
        cells = known.groupBy(shiftright("key", bits)).agg(F.min("key"), F.max("key"))
        spans = sorted(cell[1:] for cell in cells.take(_MAX_CELLS + 1))
        if len(spans) <= _MAX_CELLS:
            break
    gaps = {
        at: after[0] - before[1]
        for at, (before, after) in enumerate(pairwise(spans), 1)
    }
    cuts = sorted(at for at in nlargest(most - 1, gaps, gaps.get) if gaps[at] > 1)
    edges = pairwise([0, *cuts, len(spans)])
    return [(spans[start][0], spans[end - 1][1]) for start, end in edges if end]


def in_ranges(key: str, ranges: Ranges) -> Column:
    """Whether a column's value lies in any of the ranges, both ends included."""
    tests = [f"{key} >= {first} AND {key} <= {last}" for first, last in ranges]
    return expr(" OR ".join(tests) or "false")


def prune_by_key_ranges(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rows that a join to ``keys`` on these integer columns may need, and few of the others.

    This runs a job over ``keys`` for each column, unless the rows are too few to be worth it.
    """
    if not is_broadcastable(rows):
        for name in columns:
            rows = rows.filter(in_ranges(name, compute_key_ranges(keys, name)))
    return rows


def join_semi(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], ordered_by: Sequence[str]
) -> DataFrame:
    """The rows that match any of ``keys``. Files are skipped by what they are ``ordered_by``."""
    wanted = keys.select(*on).distinct()
    return join_skewed(
        prune_by_key_ranges(rows, keys, ordered_by), wanted, on, "semi"
    ).select(*rows.columns)
