"""Candidate pair generation for texts that share a template, without an all-pairs comparison.

Pages generated from one template collide in many LSH bands even if none are near-duplicates. Only
their rare shingles distinguish them. A text is *template-dominated* if its common shingles alone
could meet the similarity threshold. Two texts that are not template-dominated can be similar only
if they share a rare shingle. Rare shingles have a bounded document frequency, so the number of such
pairs grows linearly with the number of texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tantiem.llm.batches import checkpoint
from tantiem.llm.odd_sketches import SimilarityConfig
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project

# A shingle is rare if it occurs in at most this many input texts. Does not affect final results.
RARE_MAX_DOC_FREQUENCY = 32


class RareShingleCandidates(NamedTuple):
    """Two similar texts with different labels are either in ``pairs``, or one is in ``plain``.

    Attributes:
        pairs: candidate ``node`` and ``partner`` pairs, with their labels ``one`` and ``other``.
        plain: each ``node`` that has a template-dominated text.
    """

    pairs: DataFrame
    plain: DataFrame


def filter_by_rare_shingles(
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    rare_holders: int = RARE_MAX_DOC_FREQUENCY,
) -> RareShingleCandidates:
    """Find candidates in rows of ``node``, ``label``, ``n_shingles`` and distinct ``shingles``."""
    text_key = struct(
        "label", "node", "n_shingles", xxhash64("shingles").alias("content")
    )
    postings = shingle_sets.withColumn("text", text_key).select(
        "text", explode("shingles").alias("shingle")
    )
    shared_shingles = checkpoint(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    is_rare = col("count") <= rare_holders
    texts = join_skewed(postings, shared_shingles, "shingle").groupBy("text")
    texts = texts.agg(
        count_if(~is_rare).alias("common"),
        collect_list(when(is_rare, col("shingle"))).alias("rare"),
    )
    texts = checkpoint(texts, "sifted")
    n_shingles = col("text.n_shingles")
    is_template_dominated = similarity.holds(col("common"), n_shingles, n_shingles)
    return RareShingleCandidates(
        _find_candidate_pairs(texts.filter(~is_template_dominated), similarity),
        texts.filter(is_template_dominated).select("text.node"),
    )


def _find_candidate_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return pairs that share a rare shingle and could be similar if all common ones matched."""
    postings = texts.select(struct("text.*", "common").alias("holder"), explode("rare"))
    posting_lists = postings.groupBy("col").agg(
        sort_array(collect_list("holder")).alias("circle")
    )
    # Shingles of a shared passage have identical posting lists; deduplicate to pair them only once.
    posting_lists = (
        posting_lists.groupBy("circle").count().withColumn("a", explode("circle"))
    )
    pairs = posting_lists.withColumn("b", explode("circle")).filter("a.label < b.label")
    pairs = pairs.groupBy("a", "b").agg(F.sum("count").alias("rare"))
    max_overlap = expr("rare + least(a.common, b.common)")
    candidates = pairs.filter(
        similarity.holds(max_overlap, col("a.n_shingles"), col("b.n_shingles"))
    )
    projected = project(
        candidates, node="a.node", partner="b.node", one="a.label", other="b.label"
    )
    return projected.distinct()
