"""Near-duplicate text detection on three-character shingles that avoids a cross join.

MinHash LSH assigns similar texts to the same bucket. In a small bucket, every pair is a candidate.
In an oversized bucket, where many texts share long boilerplate, only pairs that also share one of
their rarest shingles are candidates. This prefix filtering adds no false negatives (Xiao, Wang,
Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). The exact similarity
is then computed for every candidate pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    expr,
    length,
    lit,
    row_number,
    shiftleft,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.storage import materialize

SHINGLE_LENGTH = 3
HASHES_PER_BAND = 6
# Probability of missing a pair exactly at the threshold. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.0025
MAX_PAIRWISE_BUCKET_SIZE = 32

_BITS_PER_CODE_POINT = 21
_ROUNDING_TOLERANCE = 1e-9


def pieces(text_col: str) -> Column:
    """Return a text's distinct three-code-point shingles, each packed losslessly into a bigint."""
    code_points = transform(
        split(text_col, ""), lambda char: F.ascii(char).cast("bigint")
    )
    num_shingles = length(text_col) - (SHINGLE_LENGTH - 1)
    shingles = F.slice(code_points, 1, num_shingles)
    for start in range(2, SHINGLE_LENGTH + 1):
        shingles = zip_with(
            shingles,
            F.slice(code_points, start, num_shingles),
            lambda acc, code_point: shiftleft(acc, _BITS_PER_CODE_POINT) + code_point,
        )
    return array_distinct(shingles)


def find_similar_texts(
    texts_df: DataFrame,
    threshold: float,
    largest_paired: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return row pairs whose shingle sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``texts_df`` must have a ``text`` column of unique values. The rows are returned as the structs
    ``a`` and ``b``, with the text that sorts first in ``a``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    shingles_df = texts_df.filter(length("text") >= SHINGLE_LENGTH).select(
        xxhash64("text").alias("id"),
        struct("*").alias("row"),
        pieces("text").alias("pieces"),
    )
    shingles_df = materialize(shingles_df, "piece-sets")

    buckets_df = materialize(
        _assign_lsh_buckets(shingles_df, threshold), "minhash-buckets"
    )
    sizes_df = buckets_df.groupBy("bucket").agg(row_count("texts")).filter("texts > 1")
    collisions_df = materialize(
        join_skewed(buckets_df, sizes_df, "bucket"), "shared-buckets"
    )
    is_oversized = col("texts") > largest_paired
    small_df = collisions_df.filter(~is_oversized)
    oversized_df = collisions_df.filter(is_oversized)
    candidates_df = _generate_candidate_pairs(small_df, small_df, ["bucket"], threshold)
    if not oversized_df.isEmpty():
        candidates_df = candidates_df.union(
            _prefix_filter_candidates(oversized_df, shingles_df, threshold)
        )
    return _verify_candidates(candidates_df.distinct(), shingles_df, threshold)


def _assign_lsh_buckets(shingles_df: DataFrame, threshold: float) -> DataFrame:
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )
    # Shuffle the shingle sets instead of their many hashes; this also parallelizes the hashing.
    num_partitions = int(
        shingles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded_df = (
        shingles_df.repartition(num_partitions, "id")
        .selectExpr("id", "size(pieces) AS size", "explode(pieces) AS piece")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    )
    min_hashes = [
        F.min(xxhash64(lit(seed), "band", "piece")) for seed in range(HASHES_PER_BAND)
    ]
    signatures_df = exploded_df.groupBy("id", "size", "band").agg(
        xxhash64(*min_hashes).alias("bucket")
    )
    return signatures_df.drop("band")


def _prefix_filter_candidates(
    oversized_df: DataFrame, shingles_df: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs in oversized buckets that share one of their rarest shingles in that bucket."""
    join_keys = ["bucket", "piece"]
    exploded_df = oversized_df.join(shingles_df, "id").withColumn(
        "piece", explode("pieces")
    )
    exploded_df = exploded_df.select(*join_keys, "id", "size")
    frequencies_df = join_skewed(
        exploded_df, exploded_df.groupBy(*join_keys).agg(row_count("owners")), join_keys
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("bucket", "id").orderBy("owners", "piece"))
        - 1
    )

    def in_prefix(min_overlap: float) -> Column:
        return col("rarer") <= col("size") * (1 - min_overlap) + _ROUNDING_TOLERANCE

    # The larger set must share at least `threshold` of its shingles, the smaller a higher fraction.
    larger_df = materialize(
        frequencies_df.withColumn("rarer", rarity_rank).filter(in_prefix(threshold)),
        "rare-pieces",
    )
    smaller_df = larger_df.filter(in_prefix(2 * threshold / (1 + threshold)))
    return _generate_candidate_pairs(smaller_df, larger_df, join_keys, threshold)


def _generate_candidate_pairs(
    smaller_df: DataFrame, larger_df: DataFrame, join_keys: list[str], threshold: float
) -> DataFrame:
    """Return id pairs that match on ``join_keys`` and have close enough sizes to be similar."""
    pairs_df = join_skewed(
        smaller_df.selectExpr(*join_keys, "id AS one", "size AS fewer"),
        larger_df.selectExpr(*join_keys, "id AS other", "size AS more"),
        join_keys,
    )
    passes_size_filter = col("fewer") >= col("more") * threshold - _ROUNDING_TOLERANCE
    is_ordered = expr("fewer < more OR fewer = more AND one < other")
    return pairs_df.filter(is_ordered & passes_size_filter).select("one", "other")


def _verify_candidates(
    candidates_df: DataFrame, shingles_df: DataFrame, threshold: float
) -> DataFrame:
    for side in ("one", "other"):
        candidates_df = join_skewed(
            candidates_df, shingles_df.toDF(side, f"{side}_row", f"{side}_pieces"), side
        )
    intersection_size = size(array_intersect("one_pieces", "other_pieces"))
    similarity = intersection_size / (
        size("one_pieces") + size("other_pieces") - intersection_size
    )
    is_ordered = "one_row.text < other_row.text"
    return candidates_df.filter(similarity >= threshold).select(
        expr(f"if({is_ordered}, one_row, other_row) AS a"),
        expr(f"if({is_ordered}, other_row, one_row) AS b"),
        similarity.alias("similarity"),
    )
