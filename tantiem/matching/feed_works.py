"""Match works in the second feed to the catalogue by owners, shares and duration.

Both sides generate the same match keys (the ``clue`` column), ranging from a work's complete
ownership to a single owner plus duration. Catalogue works that share a key form a block. Each
key's weight is divided by its block size, and a candidate's score (``evidence``) is the sum over
all keys it shares with the feed work.

Every work in a small block is a candidate. Large blocks, such as that of a major publisher, are
first refined by the feed work's other keys, so that no feed work is compared with an entire
large block. Catalogue references are not used to generate suggestions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    row_number,
    when,
    xxhash64,
)

from tantiem.functions.dates import parse_duration_seconds
from tantiem.marts.feed import feed_holder_map, format_feed_reference, feed_work_map
from tantiem.models.evaluation import is_held_out
from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import extend, project, union_by_name
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize

REVIEW_TABLE = "feed_work_review"

# The columns and weight of each match key type. `ownership` hashes all of a work's owners with
# their roles and shares; `split` hashes only the roles and shares.
_MATCH_KEY_WEIGHTS = {
    "ownership, seconds": 8,
    "ownership": 4,
    "holder, role, share, split, seconds": 4,
    "holder, role, share, seconds": 2,
    "holder, seconds": 1,
    "holder, role, share, split": 1,
    "holder, role, share": 0.5,
}
# Blocks with more catalogue works than this are refined rather than compared in full.
_MAX_SMALL_BLOCK_SIZE = 32


def suggest_feed_work_matches(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest a catalogue work for each feed work ID, alongside the known match if one exists.

    Suggestions for IDs without a known match are written to the ``feed_work_review`` table with
    their scores.
    """
    sources = Sources(spark, source_dir)
    references = feed_work_map(spark, source_dir).groupBy("reference")
    known_matches = references.agg(
        expr("if(min(workkey) = max(workkey), min(workkey), NULL) AS known_work")
    )
    feed_works = _read_feed_works(sources)
    suggestions = _find_best_candidates(
        _build_match_keys(_read_feed_owners(sources), feed_works),
        _build_match_keys(
            _read_catalogue_owners(sources), _read_catalogue_works(sources)
        ),
    )
    works = (
        feed_works.join(suggestions, "work", "left")
        .withColumn("reference", format_feed_reference("work"))
        .transform(join_skewed, known_matches, "reference", "left")
        .select(
            col("work").alias("feed_workkey"),
            is_held_out("work").alias("held_out"),
            "known_work",
            "suggested_work",
            "evidence",
        )
    )
    works = materialize(works, "feed-work-suggestions")
    new_matches = works.filter("known_work IS NULL AND suggested_work IS NOT NULL")
    review_table = Warehouse(spark, warehouse_dir).table(REVIEW_TABLE)
    review_table.replace(
        new_matches.select("feed_workkey", "suggested_work", "evidence")
    )
    return works.drop("evidence")


def _read_feed_works(sources: Sources) -> DataFrame:
    payments = sources.read("feed_payments")
    return _get_most_common_duration(
        project(payments, work="workkey", seconds="workduration")
    )


def _read_catalogue_works(sources: Sources) -> DataFrame:
    snapshots = sources.read("work_history", "work")
    seconds = parse_duration_seconds("workduration").cast("bigint")
    return _get_most_common_duration(
        snapshots.select("iceworkkey", seconds).toDF("work", "seconds")
    )


def _get_most_common_duration(df: DataFrame) -> DataFrame:
    """Return the most frequent duration for each work, treating 0 as null."""
    durations = project(
        df.filter("work IS NOT NULL"), work="work", seconds="nullif(seconds, 0)"
    )
    counts = durations.groupBy("work", "seconds").agg(count("seconds").alias("times"))
    return counts.groupBy("work").agg(expr("max((times, seconds)).seconds AS seconds"))


def _read_feed_owners(sources: Sources) -> DataFrame:
    holder_map = feed_holder_map(sources.spark, sources.folder)
    holders = project(holder_map, ipkey="veikey", ipbasekey="ipbasekey").distinct()
    shares = sources.read("feed_payments").select(
        "workkey", "ipkey", "caecode", "shareprc"
    )
    return _get_distinct_owners(
        join_skewed(shares.distinct(), holders, "ipkey", "left")
    )


def _read_catalogue_owners(sources: Sources) -> DataFrame:
    return _get_distinct_owners(sources.read("catalogue_records", "work_share"))


def _get_distinct_owners(shares: DataFrame) -> DataFrame:
    owners = project(
        shares, work="workkey", holder="ipbasekey", role="caecode", share="shareprc"
    )
    return owners.filter("work IS NOT NULL").distinct()


def _build_match_keys(owners: DataFrame, durations: DataFrame) -> DataFrame:
    """Return the distinct match keys of each work, skipping keys with a null component."""
    all_holders_known = bool_and(isnotnull("holder"))
    works = owners.groupBy("work").agg(
        when(all_holders_known, bit_xor(xxhash64("holder", "role", "share"))).alias(
            "ownership"
        ),
        expr("sum(hash(role, share)) AS split"),
    )
    enriched_owners = join_skewed(owners, works.join(durations, "work", "left"), "work")
    match_keys = [
        when(
            expr(
                " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))
            ),
            expr(
                f"struct(xxhash64('{columns}', {columns}) AS clue, {weight}D AS weight)"
            ),
        )
        for columns, weight in _MATCH_KEY_WEIGHTS.items()
    ]
    return (
        enriched_owners.select("work", inline(array(*match_keys))).dropna().distinct()
    )


def _find_best_candidates(feed_keys: DataFrame, catalogue_keys: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate per feed work, breaking exact ties by lowest work key.

    The search starts with the whole catalogue as the parent block (``crowd``), in which each
    match key selects a sub-block (``part``). Every work in a small block is scored, but only the
    lowest-keyed work in a large one. A large block that could still contain a better candidate
    becomes a parent in the next iteration. Feed works with the same refinement path share blocks.
    """
    catalogue = materialize(
        project(catalogue_keys, candidate="work", clue="clue"), "clues"
    )
    block_stats = row_count("size"), F.min("candidate").alias("first")
    key_score = expr("CAST(weight / size AS decimal(24,12)) AS worth")
    feed = join_skewed(feed_keys, catalogue.groupBy("clue").agg(*block_stats), "clue")
    feed = materialize(feed.select("work", "clue", "size", "first", key_score), "clues")
    frequent_keys = feed.filter(feed.size > _MAX_SMALL_BLOCK_SIZE)
    large_block_members = join_skewed(
        catalogue, frequent_keys.select("clue").distinct(), "clue", "semi"
    )

    def score_candidates(candidates: DataFrame, *extra_matches: DataFrame) -> DataFrame:
        pair_key = ["work", "candidate"]
        candidate_keys = join_skewed(
            candidates.select(*pair_key).distinct(), large_block_members, "candidate"
        )
        matches = union_by_name(
            [
                *extra_matches,
                join_skewed(candidate_keys, frequent_keys, ["work", "clue"]),
            ]
        )
        return matches.groupBy(*pair_key).agg(F.sum("worth").alias("evidence"))

    rare_matches = join_skewed(
        feed.filter(feed.size <= _MAX_SMALL_BLOCK_SIZE), catalogue, "clue"
    )
    best = _select_top_candidates(
        score_candidates(
            union_by_name([rare_matches, extend(frequent_keys, candidate="first")]),
            rare_matches,
        )
    )
    blocks = extend(frequent_keys, part="clue", crowd="0L", divides="true", held="0")
    members = large_block_members.withColumnRenamed("clue", "part")
    while not (
        refinements := materialize(_find_blocks_to_refine(blocks, best), "crowds")
    ).isEmpty():
        members = join_skewed(
            members, project(refinements, part="crowd").distinct(), "part", "semi"
        )
        members = join_skewed(members, large_block_members, "candidate")
        members = project(members, part="xxhash64(part, clue)", candidate="candidate")
        members = join_skewed(
            members, refinements.select("part").distinct(), "part", "semi"
        )
        members = materialize(members, "crowd-parts")
        blocks = join_skewed(
            refinements, members.groupBy("part").agg(*block_stats), "part"
        )
        blocks = materialize(
            extend(blocks, divides="size < crowd_size"), "crowd-options"
        )
        small_block_pairs = join_skewed(
            blocks.filter(blocks.size <= _MAX_SMALL_BLOCK_SIZE), members, "part"
        )
        # Candidates that share a rare key were already fully scored before the loop.
        best = _select_top_candidates(
            union_by_name(
                [
                    best,
                    score_candidates(
                        union_by_name(
                            [small_block_pairs, extend(blocks, candidate="first")]
                        )
                    ),
                ]
            )
        )
    return best.withColumnRenamed("candidate", "suggested_work")


def _select_top_candidates(scored: DataFrame) -> DataFrame:
    best = scored.groupBy("work").agg(
        expr("min_by(candidate, (-evidence, candidate)) AS candidate"),
        F.max("evidence").alias("evidence"),
    )
    return materialize(best, "best-candidates")


def _find_blocks_to_refine(blocks: DataFrame, best: DataFrame) -> DataFrame:
    """Pair each large block that could contain a better candidate with its remaining match keys.

    A candidate is searched for in the smallest block that contains it. Its score there is bounded
    above by the score common to the whole parent block (``held``) plus the key scores of this
    block and the larger ones (``open``).
    """
    parent_window = Window.partitionBy("work", "crowd")
    largest_first = parent_window.orderBy(desc("size"), "clue")
    large_blocks = blocks.filter(blocks.size > _MAX_SMALL_BLOCK_SIZE).withColumn(
        "held", col("held") + F.sum(expr("if(divides, 0, worth)")).over(parent_window)
    )
    large_blocks = extend(
        large_blocks.filter("divides"), held="CAST(held AS decimal(24,12))"
    ).withColumns(
        {
            "turn": row_number().over(largest_first),
            "open": F.sum("worth").over(largest_first),
        }
    )
    viable_blocks = large_blocks.join(best, "work").filter(
        "held + open > evidence OR held + open = evidence AND first < candidate"
    )
    viable_blocks = viable_blocks.selectExpr(
        "work", "crowd", "part", "size", "held + worth AS held", "turn AS own_turn"
    )
    match_keys = large_blocks.select("work", "crowd", "clue", "worth", "turn")
    refinements = viable_blocks.join(match_keys, ["work", "crowd"]).filter(
        "turn < own_turn"
    )
    sub_block_exprs = (
        "part AS crowd",
        "size AS crowd_size",
        "xxhash64(part, clue) AS part",
    )
    return refinements.selectExpr("work", "clue", "worth", "held", *sub_block_exprs)
