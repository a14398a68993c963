"""Detect benchmark items in documents, even if their sentences are reordered or split by other text.

Documents are hash-joined to items on seeds: token n-grams of the minimum tile length. When the
shared seeds could cover enough of an item, greedy string tiling measures the actual coverage.
Items are broadcast in blocks of bounded size, with one corpus scan per block, so the corpus is
never shuffled and a passage shared by many documents does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tantiem.llm.arrays import (
    change_mask,
    concat_ranges,
    reduce_segments,
    rolling_hashes,
)
from tantiem.llm.batches import (
    Columns,
    add_computed_columns,
    checkpoint,
    broadcast_with_code,
    sanitise_text,
)
from tantiem.llm.texts import hash_words
from tantiem.llm.tiling import find_greedy_tiles
from tantiem.operators.shape import union_by_name

MIN_TILE_TOKENS = 4
COVERAGE_PERCENT = 50
# A block's index is about five times the size of its text.
BLOCK_BYTES = 16 * 2**20

# Token separators other than ASCII whitespace.
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+"
# Scripts written without spaces, in which each character is a token.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_FILTER_BITS = 22

_LEAKS_SCHEMA = "leaks array<struct<item_id: long, item_tokens: long, covered_tokens: long, n_tiles: long>>"


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile_tokens: int = MIN_TILE_TOKENS,
    coverage_percent: int = COVERAGE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where tiles cover at least ``coverage_percent`` of the item.

    The result also has ``item_tokens``, ``covered_tokens``, ``n_tiles`` and ``coverage``. Tokens
    are lowercased runs of letters and digits, or single characters in scripts without spaces.
    An item shorter than ``min_tile_tokens`` must match in full, so exclude very common items such
    as "Yes". Null texts and texts without tokens match nothing. Running time is linear in text
    length, even for long or repetitive texts. Duplicate ``benchmark`` rows count once, while
    duplicate ``documents`` rows each produce results. Null ids are passed through, other columns
    are ignored, and empty input gives an empty result.
    """
    texts_df = documents.select("doc_id", "text")
    leak_dfs = []
    for index in _build_seed_indexes(
        _split_benchmark(benchmark, block_bytes), min_tile_tokens, coverage_percent
    ):
        leaks_df = _with_leaks(texts_df, index).select("doc_id", inline("leaks"))
        leak_dfs.append(checkpoint(leaks_df, "leaks"))
        index.destroy()
    return union_by_name(leak_dfs).withColumn(
        "coverage", expr("covered_tokens / item_tokens")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile_tokens: int = MIN_TILE_TOKENS,
    coverage_percent: int = COVERAGE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that :func:`find_benchmark_leaks` would flag, preserving all columns."""
    clean_df = documents.select(struct("*").alias("row"), "text")
    blocks = _split_benchmark(benchmark, block_bytes)
    for block_number, index in enumerate(
        _build_seed_indexes(blocks, min_tile_tokens, coverage_percent), 1
    ):
        clean_df = _with_leaks(clean_df, index).filter("size(leaks) = 0").drop("leaks")
        if block_number < len(blocks):
            clean_df = checkpoint(clean_df.select("row"), "clean").select(
                "row", "row.text"
            )
            index.destroy()
    return clean_df.select("row.*")


class _SeedIndex:
    """Sorted index from seed hashes to their token positions in a set of benchmark items."""

    def __init__(
        self, items: pa.Table, min_tile_tokens: int, coverage_percent: int
    ) -> None:
        self.width = min_tile_tokens
        self.percent = coverage_percent
        self.item_ids = items["item_id"].to_pylist()
        self.tokens, self.bounds = _tokens(items["text"].combine_chunks())
        positions = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - self.width + 1, 0)
        )
        seeds = rolling_hashes(self.tokens, self.width)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.places = positions[order]
        self.maybe = np.zeros(2**_FILTER_BITS, bool)
        self.maybe[self.seeds >> (64 - _FILTER_BITS)] = True

    def leaks(self, tokens: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return, for each document, the items whose tile coverage meets the threshold."""
        seeds = rolling_hashes(tokens, self.width)
        hits = np.flatnonzero(self.maybe[seeds >> (64 - _FILTER_BITS)])
        doc_idx = np.searchsorted(offsets, hits, "right") - 1
        is_match = (hits + self.width <= offsets[doc_idx + 1]) & (
            self._entries(seeds[hits])[1] > 0
        )
        hits = hits[is_match]
        doc_idx = doc_idx[is_match]
        leaks_by_doc = [[] for _ in offsets[1:]]
        group_starts = np.flatnonzero(change_mask(doc_idx))
        for doc, doc_hits in zip(
            doc_idx[group_starts], np.split(hits, group_starts[1:])
        ):
            for item in self._promising_items(np.unique(seeds[doc_hits])):
                pattern = self.tokens[self.bounds[item] : self.bounds[item + 1]]
                seed_starts = doc_hits[
                    np.isin(seeds[doc_hits], rolling_hashes(pattern, self.width))
                ]
                tiles = find_greedy_tiles(
                    pattern, self._excerpts(tokens, seed_starts), self.width
                )
                covered = sum(length for _, _, length in tiles)
                if 100 * covered >= self.percent * len(pattern):
                    leaks_by_doc[doc].append(
                        (self.item_ids[item], len(pattern), covered, len(tiles))
                    )
        return leaks_by_doc

    def _entries(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self.seeds, seeds, "left")
        return starts, np.searchsorted(self.seeds, seeds, "right") - starts

    def _promising_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return candidate items whose coverage by ``seeds`` meets the threshold.

        Tiles consist of shared seeds, so seed coverage is an upper bound on tile coverage.
        """
        positions = np.sort(self.places[concat_ranges(*self._entries(seeds))])
        items = np.searchsorted(self.bounds, positions, "right") - 1
        newly_covered = np.minimum(np.diff(positions, prepend=-self.width), self.width)
        group_starts = np.flatnonzero(change_mask(items))
        covered = reduce_segments(
            np.add, newly_covered, np.append(group_starts, len(newly_covered))
        )
        items = items[group_starts]
        return items[
            100 * covered
            >= self.percent * (self.bounds[items + 1] - self.bounds[items])
        ]

    def _excerpts(self, tokens: np.ndarray, seed_starts: np.ndarray) -> np.ndarray:
        """Return the tokens covered by the seeds, replacing each gap with a non-matching sentinel."""
        positions = np.unique(seed_starts[:, None] + np.arange(self.width))
        return np.insert(
            tokens[positions], np.flatnonzero(np.diff(positions) > 1) + 1, 0
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spaced = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return hash_words(
        pc.utf8_lower(pc.replace_substring_regex(spaced, _PUNCTUATION, " "))
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(col("item_id").cast("long"), sanitise_text()).distinct()
    num_blocks = (
        items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items_df.filter(block_id == i) for i in range(num_blocks)]


def _build_seed_indexes(
    blocks: list[DataFrame], min_tile_tokens: int, coverage_percent: int
) -> Iterator[Broadcast]:
    """Yield one broadcast per block, holding an index for each seed length.

    An item shorter than ``min_tile_tokens`` is indexed whole, as a single seed.
    """
    for block in blocks:
        items = block.toArrow()
        widths = np.minimum(
            np.diff(_tokens(items["text"].combine_chunks())[1]), min_tile_tokens
        )
        indexes = [
            _SeedIndex(items.filter(widths == width), width, coverage_percent)
            for width in set(widths.tolist()) - {0}
        ]
        yield broadcast_with_code(block.sparkSession, indexes)


def _with_leaks(df: DataFrame, indexes: Broadcast) -> DataFrame:
    def find_leaks(texts: pa.Array) -> Columns:
        tokens, offsets = _tokens(texts)
        leaks_by_index = [index.leaks(tokens, offsets) for index in indexes.value]
        return [
            [
                [leak for leaks_by_doc in leaks_by_index for leak in leaks_by_doc[doc]]
                for doc in range(len(texts))
            ]
        ]

    return add_computed_columns(df, [sanitise_text()], find_leaks, _LEAKS_SCHEMA)
