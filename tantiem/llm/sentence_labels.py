"""Propagation of text-level toxicity labels to sentences.

All sentences of a clean text are clean. A sentence of a toxic text is toxic if it contains a word
that is significantly associated with toxic texts. Texts without such a word get a second pass over
stems, since each inflection of an insult may be too rare on its own, and over phrases of harmless
words. Features are hashed and counted on the executors. Only histograms and the few significant
features are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tantiem.llm.arrays import (
    change_mask,
    hash_spans,
    mix64,
    segment_ids,
    reduce_segments,
    rolling_hashes,
)
from tantiem.llm.batches import Columns, add_computed_columns, map_chunks
from tantiem.llm.sentences import TEXT_BYTES, SentenceBatch, WordSpans

# Maximum letters in a phrase, regardless of word count. Longer phrases are matched by their parts.
PHRASE_LETTERS = 24

# Assumed fraction of the texts containing an insult that are labelled toxic.
_MIN_PURITY = 0.97
_STEM_LENGTHS = (4, 5, 7)


class _SpanFeatures(NamedTuple):
    """Word spans of one feature type, each with the hash key it is counted under."""

    firsts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


_FeatureExtractor = Callable[[SentenceBatch], Sequence[_SpanFeatures]]


def find_toxic_windows(sample: DataFrame) -> pa.Table:
    """Return the highest-scoring span of each toxic sentence, most frequent first.

    The result has the span's ``letters``, an ``is_word`` flag and its sentence ``count``.
    ``sample`` must have ``text``, ``toxic`` and a unique text ID in ``turn``.
    """
    toxic_df = sample.filter("toxic")
    deduplicated_df = sample.filter(
        ~(sample.toxic & sample.turn.isin(_find_near_duplicates(toxic_df)))
    )
    log_odds = _clue_log_odds(deduplicated_df, _extract_words)
    is_unexplained = sample.turn.isin(_find_unexplained_texts(toxic_df, log_odds))
    windows = _select_strongest_clues(toxic_df, _extract_words, log_odds)
    remaining_df = deduplicated_df.filter(~sample.toxic | is_unexplained)
    # A phrase occurs no more often than any of its words.
    shared_words = (
        _counts(remaining_df.filter("toxic"), _extract_words)
        .filter("seen > 1")
        .toArrow()["key"]
    )
    extractor = partial(
        _extract_stems_and_phrases, shared=np.asarray(shared_words, np.int64)
    )
    if not remaining_df.filter("toxic").isEmpty():
        windows = windows.union(
            _select_strongest_clues(
                toxic_df.filter(is_unexplained),
                extractor,
                _clue_log_odds(remaining_df, extractor),
            )
        )
    window_counts = windows.groupBy("letters").agg(
        expr("bool_or(is_word) is_word"), count("*")
    )
    sort_keys = [("count", "descending"), ("letters", "ascending")]
    return (
        window_counts.toDF("letters", "is_word", "count").toArrow().sort_by(sort_keys)
    )


def _extract_words(
    sentences: SentenceBatch, length: int | None = None
) -> list[_SpanFeatures]:
    """Hash every word, or only its first ``length`` letters if given."""
    starts = sentences.word_bounds[:-1]
    ends = sentences.word_bounds[1:]
    ends = np.minimum(ends, starts + length) if length else ends
    keys = hash_spans(sentences.letters, starts, ends)
    word_ids = np.arange(len(starts))
    return [_SpanFeatures(word_ids, word_ids + 1, keys.view(np.int64) ^ (length or 0))]


def _extract_stems_and_phrases(
    sentences: SentenceBatch, shared: np.ndarray
) -> list[_SpanFeatures]:
    """Extract stems of each length, and phrases of each length made up of ``shared`` words."""
    features = [
        stems for length in _STEM_LENGTHS for stems in _extract_words(sentences, length)
    ]
    [(_, _, word_keys)], bounds = _extract_words(sentences), sentences.word_bounds
    can_extend = np.append(pc.is_in(word_keys, pa.array(shared)), False)
    starts = np.flatnonzero(can_extend)
    can_extend[sentences.sentence_bounds] = False
    ends, keys = starts + 1, word_keys[starts]
    while len(starts):
        n_letters = bounds.take(ends + 1, mode="clip") - bounds[starts]
        fits = can_extend[ends] & (n_letters <= PHRASE_LETTERS)
        keys = mix64(keys[fits].view(np.uint64)).view(np.int64) ^ word_keys[ends[fits]]
        starts, ends = starts[fits], ends[fits] + 1
        features.append(_SpanFeatures(starts, ends, keys))
    return features


def _counts(texts: DataFrame, extractor: _FeatureExtractor) -> DataFrame:
    """Count total (``seen``) and toxic document frequency per feature ``kind`` and ``key``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sentences = SentenceBatch(batch["text"])
            is_toxic = np.asarray(batch["toxic"])
            word_text_ids = segment_ids(np.diff(sentences.text_bounds))
            for kind, (starts, _, keys) in enumerate(extractor(sentences)):
                keys, key_ids = np.unique(keys, return_inverse=True)
                postings = np.sort(key_ids * len(batch) + word_text_ids[starts])
                key_ids, text_ids = np.divmod(
                    postings[change_mask(postings)], len(batch)
                )
                counts = np.bincount(key_ids), np.bincount(
                    key_ids[is_toxic[text_ids]], minlength=len(keys)
                )
                yield np.full(len(keys), kind), keys, *counts

    partial_counts = map_chunks(
        texts,
        count_features,
        "kind int, key long, seen long, in_toxic long",
        TEXT_BYTES,
    )
    return (
        partial_counts.groupBy("kind", "key")
        .sum("seen", "in_toxic")
        .toDF(*partial_counts.columns)
    )


def _clue_log_odds(texts: DataFrame, extractor: _FeatureExtractor) -> dict[int, float]:
    """Return the log odds of each feature that is more likely than not to be an insult.

    The prior assumes one insult among all features of the same kind that are at least as frequent.
    """
    candidate_keys = expr(
        "collect_list(key) FILTER (WHERE in_toxic > 1 AND 2 * in_toxic > seen) keys"
    )
    histogram_df = (
        _counts(texts, extractor)
        .groupBy("kind", "seen", "in_toxic")
        .agg(count("*"), candidate_keys)
    )
    histograms: dict[int, list[Row]] = {}
    for row in histogram_df.collect():
        histograms.setdefault(row.kind, []).append(row)
    log_odds_by_key = {}
    for rows in histograms.values():
        seen, in_toxic, n_features = np.array([row[1:4] for row in rows]).T
        base_rate = (n_features @ in_toxic + 1) / (n_features @ seen + 2)
        toxic_weight = np.log(_MIN_PURITY / base_rate)
        clean_weight = np.log((1 - base_rate) / (1 - _MIN_PURITY))
        n_as_frequent = np.cumsum(np.bincount(seen, n_features)[::-1])[::-1][seen]
        log_odds = (
            toxic_weight * in_toxic
            - clean_weight * (seen - in_toxic)
            - np.log(n_as_frequent)
        )
        log_odds_by_key |= {
            key: score
            for row, score in zip(rows, log_odds)
            if score > 0
            for key in row.keys
        }
    return log_odds_by_key


def _lookup_log_odds(keys: np.ndarray, log_odds: Mapping[int, float]) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(log_odds.keys(), pa.int64())).fill_null(
        len(log_odds)
    )
    return np.array([*log_odds.values(), 0])[indices]


def _find_unexplained_texts(
    texts: DataFrame, log_odds: Mapping[int, float]
) -> list[int]:
    def has_toxic_word(batch: pa.Array) -> Columns:
        [words] = _extract_words(sentences := SentenceBatch(batch))
        return [
            reduce_segments(
                np.logical_or,
                _lookup_log_odds(words.keys, log_odds) > 0,
                sentences.text_bounds,
            )
        ]

    flagged_df = add_computed_columns(
        texts, ["text"], has_toxic_word, "explained boolean", TEXT_BYTES
    )
    return [
        row.turn for row in flagged_df.filter("NOT explained").select("turn").collect()
    ]


def _select_strongest_clues(
    texts: DataFrame, extractor: _FeatureExtractor, log_odds: Mapping[int, float]
) -> DataFrame:
    """Select the highest-scoring feature of each sentence, if any. Ties go to the shortest."""

    def select_best_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sentences in (SentenceBatch(batch["text"]) for batch in batches):
            starts, ends, keys = map(np.concatenate, zip(*extractor(sentences)))
            significant = np.flatnonzero(scores := _lookup_log_odds(keys, log_odds))
            sentence_ids = sentences.sentence_numbers()[starts[significant]]
            order = np.lexsort((-scores[significant], sentence_ids))
            best = significant[order[change_mask(sentence_ids[order])]]
            spans = WordSpans(starts[best], ends[best])
            yield sentences.closed_up(spans), spans.ends - spans.firsts == 1

    return map_chunks(
        texts, select_best_spans, "letters binary, is_word boolean", TEXT_BYTES
    )


def _find_near_duplicates(texts: DataFrame) -> list[int]:
    """Return the IDs of texts whose word trigrams mostly occur in earlier texts.

    If they were counted, every rare word in them would look like an insult.
    """

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            [words] = _extract_words(sentences := SentenceBatch(batch["text"]))
            text_ids = np.repeat(
                np.asarray(batch["turn"]), np.diff(sentences.text_bounds)
            )
            hashes = rolling_hashes(words.keys.view(np.uint64), 3)
            in_same_text = text_ids[2:] == text_ids[:-2]
            yield text_ids[2:][in_same_text], hashes[in_same_text].view(np.int64)

    trigrams = map_chunks(
        texts, extract_trigrams, "turn long, triple long", TEXT_BYTES
    ).distinct()
    first_occurrences = trigrams.groupBy("triple").agg(F.min("turn").alias("turn"))
    votes = trigrams.selectExpr("turn", "1 AS vote").union(
        first_occurrences.selectExpr("turn", "-2")
    )
    duplicates = (
        votes.groupBy("turn").agg(F.sum("vote").alias("votes")).filter("votes > 0")
    )
    return [row.turn for row in duplicates.collect()]
