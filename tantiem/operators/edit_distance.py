"""Exact edit-distance join of two sets of strings that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and shift it
by a small, bounded offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). These segments serve as
blocking keys: only strings in the same block are compared. A very common segment, such as a
company name suffix, would make its block quadratic to compare. Oversized blocks are therefore
split recursively on the remainder of their strings, to which the same argument applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.storage import materialize

# A block is not split further if either of its sides has at most this many strings.
MAX_BLOCK_SIDE_SIZE = 32


def edit_distance_join(
    probes_df: DataFrame,
    targets_df: DataFrame,
    max_edits: int,
    max_side_size: int = MAX_BLOCK_SIDE_SIZE,
) -> DataFrame:
    """Return all ``probe``/``target`` pairs within ``max_edits``, with their distance as ``edits``.

    Both inputs must have a ``text`` column. Probes are several times more expensive than targets,
    so pass the smaller set as the probe side.
    """
    # Replicate each probe once per possible length difference from a target.
    length_diffs = explode(sequence(lit(-max_edits), lit(max_edits)))
    sides = [
        _prepare_join_side(probes_df, is_probe=True).withColumn(
            "longer_by", length_diffs
        ),
        _prepare_join_side(targets_df, is_probe=False).withColumn("longer_by", lit(0)),
    ]
    pending_df = union_by_name(sides)
    final_blocks = []
    while not final_blocks or not pending_df.isEmpty():
        blocks_df = _flag_oversized_blocks(
            _split_blocks(pending_df, max_edits), max_edits, max_side_size
        )
        blocks_df = materialize(blocks_df, "text-blocks")
        final_blocks.append(blocks_df.filter("NOT crowded"))
        pending_df = blocks_df.filter("crowded")

    blocks_df = union_by_name(final_blocks)
    candidates_df = join_skewed(
        project(blocks_df.filter("is_probe"), block="block", probe="text"),
        project(blocks_df.filter("NOT is_probe"), block="block", target="text"),
        "block",
    )
    distance = levenshtein("probe", "target", max_edits).alias("edits")
    return (
        candidates_df.select("probe", "target", distance)
        .filter("edits >= 0")
        .distinct()
    )


def _prepare_join_side(texts_df: DataFrame, is_probe: bool) -> DataFrame:
    distinct_df = texts_df.select("text").dropna().distinct()
    return project(
        distinct_df, text="text", is_probe=str(is_probe), block="0L", rest="text"
    )


def _split_blocks(df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one sub-block per segment of ``rest`` that could be unedited.

    Segment i only needs to be matched with up to i edits before it and the remaining edits after.
    """
    segment_index = col("piece")
    length_diff = col("longer_by")
    remainder = col("rest")
    target_length = length(remainder) - length_diff
    edits_after = max_edits - segment_index
    shifts = sequence(
        greatest(-segment_index, length_diff - edits_after),
        least(segment_index, length_diff + edits_after),
    )
    segments_df = df.withColumn(
        "piece", explode(sequence(lit(0), lit(max_edits)))
    ).withColumn(
        "shift", explode(when(col("is_probe"), shifts).otherwise(array(lit(0))))
    )
    start, end = (
        (target_length * boundary / (max_edits + 1)).cast("int") + col("shift")
        for boundary in (segment_index, segment_index + 1)
    )
    segment = substring(remainder, start + 1, end - start)
    return segments_df.filter(
        (target_length >= 0) & (start >= 0) & (end <= length(remainder))
    ).select(
        "text",
        "is_probe",
        "longer_by",
        xxhash64("block", target_length, segment_index, segment).alias("block"),
        concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
    )


def _flag_oversized_blocks(
    blocks_df: DataFrame, max_edits: int, max_side_size: int
) -> DataFrame:
    """Drop blocks with no probes or no targets, and flag oversized blocks that can be split."""
    sizes_df = blocks_df.groupBy("block").agg(
        expr("least(count_if(is_probe), count_if(NOT is_probe)) AS smaller_side")
    )
    is_splittable = length("rest") - col("longer_by") > max_edits
    should_split = (col("smaller_side") > max_side_size) & is_splittable
    with_sizes_df = join_skewed(blocks_df, sizes_df.filter("smaller_side > 0"), "block")
    return with_sizes_df.withColumn("crowded", should_split).drop("smaller_side")
