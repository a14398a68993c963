"""SVM training for the toxicity model, on a bounded sample of labelled sentences.

This is multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): a sentence is
represented by its highest-scoring window, so a clean sentence is classified correctly only if all
its windows are. Few clean windows lie near the margin. Executors mine these hard negatives, and the
solver sees only them and the windows from toxic sentences.

Single words and subsequence matches use separate SVMs, because a character sequence that is an
insult within a word may be common across a word boundary.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tantiem.llm.batches import Columns, add_computed_columns, checkpoint, map_chunks
from tantiem.llm.sentence_labels import PHRASE_LETTERS, find_toxic_windows
from tantiem.llm.sentences import TEXT_BYTES, SentenceBatch, SubsequenceMatcher
from tantiem.llm.string_kernel import ANY_GAP, Landmarks, make_window_batch
from tantiem.session import run_concurrently

# Augmented spellings per insult, and the sample weight of each relative to a sentence.
_RESPELLINGS, _RESPELLING_WEIGHT = 6, 0.5
# A subsequence variant must be over this many times as similar to its insult as any clean match is.
_SAFETY_MARGIN = 2
# Number of hard negative mining rounds, and the maximum number of clean windows added per round.
_REFITS, _CLEAN_WINDOWS = 2, 4000
_MAX_COMMON_WORDS = 20_000

# Maps a window's (letters, topic) to its sample weight: positive if toxic, negative if clean.
_SampleWeights = dict[tuple[bytes, int], float]


class SvmParams(NamedTuple):
    """SVM hyperparameters: the maximum kernel gap, the margin ``offset`` and the error penalty."""

    most_skipped: int
    offset: float
    cost: float


# Every word in a corpus is scored, so the word kernel must run in linear time. Wider gaps are left
# to the subsequence SVM. Its matches all resemble their insult, so it uses a larger offset for a
# sharper decision boundary.
WORD_SVM_PARAMS = SvmParams(most_skipped=2, offset=1, cost=30)
SUBSEQUENCE_SVM_PARAMS = SvmParams(most_skipped=ANY_GAP, offset=7, cost=4000)


@dataclass(frozen=True)
class KernelSvm:
    """A kernel SVM whose margin is ``kernel(window, landmarks) @ coefficients - offset``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    offset: float

    def margins(self, windows: pa.RecordBatch) -> np.ndarray:
        """Return each window's margin, which is positive for toxic windows."""
        return self.landmarks.project(windows, self.coefficients) - self.offset


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM for single words, a subsequence matcher, and an SVM that scores its matches."""

    words: KernelSvm
    finder: SubsequenceMatcher
    spreads: KernelSvm


def fit_model(sample_df: DataFrame, landmarks: int) -> ToxicityModel:
    """Train on a checkpointed DataFrame of ``text``, ``toxic`` and the per-text key ``turn``."""
    toxic_rows, clean_df = find_toxic_windows(sample_df).to_pylist(), sample_df.filter(
        "NOT toxic"
    ).select("text")
    word_weights = {
        (row["letters"], 0): row["count"] ** 0.5 for row in toxic_rows if row["is_word"]
    }
    toxic_rows = [row for row in toxic_rows if len(row["letters"]) <= PHRASE_LETTERS]
    insult_weights = {
        (row["letters"], topic): row["count"] ** 0.5
        for topic, row in enumerate(toxic_rows)
    }
    clean_words_df = _count_windows(
        clean_df, lambda sentences: make_window_batch(sentences.words())
    )
    phrases = {row["letters"] for row in toxic_rows if not row["is_word"]}
    finder = SubsequenceMatcher(
        [row["letters"] for row in toxic_rows], phrases, _shares(clean_words_df)
    )
    fit_jobs = [
        partial(_fit_word_svm, word_weights, clean_words_df, landmarks),
        partial(_fit_subsequence_svm, insult_weights, clean_df, landmarks, finder),
    ]
    word_svm, subsequence_svm = run_concurrently(sample_df.sparkSession, fit_jobs)
    return ToxicityModel(word_svm, finder, subsequence_svm)


def fit_svm(
    sample_weights: _SampleWeights,
    landmarks: list[tuple[bytes, int]],
    params: SvmParams,
) -> KernelSvm:
    """Fit an SVM on the landmark features by minimising L2-regularised squared hinge loss."""
    basis = Landmarks(_pairs_to_window_batch(landmarks), params.most_skipped)
    whitening = basis.whitening()
    features = basis.project(_pairs_to_window_batch(list(sample_weights)), whitening)
    weights = _solve_newton(
        features, params.cost * np.array(list(sample_weights.values())), params.offset
    )
    return KernelSvm(basis, whitening @ weights, params.offset)


def _shares(word_counts_df: DataFrame) -> dict[bytes, float]:
    """Return the relative frequencies of the most common words."""
    total = word_counts_df.agg(F.sum("count")).first()[0]
    top_words = (
        word_counts_df.orderBy(desc("count"), "letters")
        .limit(_MAX_COMMON_WORDS)
        .toArrow()
        .to_pylist()
    )
    return {row["letters"]: row["count"] / total for row in top_words}


def _fit_word_svm(
    insults: _SampleWeights, harmless: DataFrame, landmarks: int
) -> KernelSvm:
    rng = random.Random(0)
    augmented = [
        (word[:pos] + b"?" + word[pos:], topic)
        for word, topic in list(insults)[: _CLEAN_WINDOWS // _RESPELLINGS]
        for pos in rng.sample(range(1, len(word)), min(_RESPELLINGS, len(word) - 1))
    ]
    return _fit_with_hard_negatives(
        harmless, insults, augmented, landmarks, WORD_SVM_PARAMS
    )


def _fit_subsequence_svm(
    insults: _SampleWeights,
    clean: DataFrame,
    landmarks: int,
    finder: SubsequenceMatcher,
) -> KernelSvm:
    """Fit the subsequence SVM, augmenting it with insult variants separable from clean text."""
    insult_windows = _pairs_to_window_batch(list(insults))

    def extract_matches(sentences: SentenceBatch) -> pa.RecordBatch:
        spans, topics = finder.find(sentences)
        # Skip insults that appear verbatim in clean text, as they say nothing about obfuscation.
        first_words = np.asarray(sentences.words().take(spans.firsts))
        is_obfuscated = first_words != np.asarray(insult_windows["letters"])[topics]
        return make_window_batch(sentences.closed_up(spans), topics).filter(
            is_obfuscated
        )

    clean_matches_df = _count_windows(clean, extract_matches)
    similarity_svm = KernelSvm(
        Landmarks(insult_windows), np.ones(len(insults), np.float32), offset=0
    )
    max_clean_similarity = dict(
        _add_margins(clean_matches_df, similarity_svm)
        .groupBy("topic")
        .max("margin")
        .collect()
    )
    variants = [
        (variant, topic)
        for letters, topic in insults
        for variant in _generate_insertion_variants(letters)
    ]
    augmented = [
        (letters, topic)
        for (letters, topic), similarity in zip(
            variants, similarity_svm.margins(_pairs_to_window_batch(variants))
        )
        if similarity > _SAFETY_MARGIN * max_clean_similarity.get(topic, 0)
    ]
    return _fit_with_hard_negatives(
        clean_matches_df,
        insults,
        augmented,
        max(landmarks, 2 * len(insults)),
        SUBSEQUENCE_SVM_PARAMS,
    )


def _generate_insertion_variants(letters: bytes) -> Iterator[bytes]:
    """Yield variants with a placeholder inserted in one gap, then two, and so on up to all gaps."""
    parts = [bytes([letter]) for letter in letters]
    for pos in random.Random(0).sample(range(len(parts) - 1), len(parts) - 1):
        parts[pos] += b"?"
        yield b"".join(parts)


def _fit_with_hard_negatives(
    harmless: DataFrame,
    insults: _SampleWeights,
    augmented: list[tuple[bytes, int]],
    landmarks: int,
    params: SvmParams,
) -> KernelSvm:
    """Fit an SVM, then repeatedly mine the clean windows for hard negatives and refit.

    The most frequent insults are the initial landmarks, and any other insult is added if it would
    otherwise be classified as clean. The hardest negatives fill the remaining landmark slots.
    """
    selected = list(insults)[: landmarks // 2]
    sample_weights = dict.fromkeys(augmented, _RESPELLING_WEIGHT) | insults
    slots_per_round = (landmarks - len(selected)) // _REFITS
    svm = fit_svm(insults, selected, params)
    for _ in range(_REFITS if insults else 0):
        ranked_df = _add_margins(harmless, svm).orderBy(
            desc("margin"), "letters", "topic"
        )
        top_rows = ranked_df.limit(_CLEAN_WINDOWS).toArrow().to_pylist()
        negatives = {
            (row["letters"], row["topic"]): -(row["count"] ** 0.5) for row in top_rows
        }
        # A window that occurs in both classes takes the label with the larger absolute weight.
        negatives = {
            window: weight
            for window, weight in negatives.items()
            if -weight > insults.get(window, 0)
        }
        sample_weights |= negatives
        new_landmarks = [window for window in negatives if window not in selected][
            :slots_per_round
        ]
        while True:
            selected += new_landmarks
            svm = fit_svm(sample_weights, selected, params)
            margins = zip(insults, svm.margins(_pairs_to_window_batch(list(insults))))
            if not (
                new_landmarks := [
                    insult
                    for insult, margin in margins
                    if margin < 0 and insult not in selected
                ]
            ):
                break
    return svm


def _count_windows(
    texts_df: DataFrame, extract_windows: Callable[[SentenceBatch], pa.RecordBatch]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            windows = pa.table(extract_windows(SentenceBatch(batch["text"])))
            batch_counts = windows.group_by(["letters", "topic"], False).aggregate(
                [([], "count_all")]
            )
            yield [column.combine_chunks() for column in batch_counts.columns]

    partial_df = map_chunks(
        texts_df, count_partition, "letters binary, topic long, count long", TEXT_BYTES
    )
    counts_df = partial_df.groupBy("letters", "topic").agg(
        F.sum("count").alias("count")
    )
    return checkpoint(counts_df, "clean-windows")


def _add_margins(windows_df: DataFrame, svm: KernelSvm) -> DataFrame:
    def score_batch(letters: pa.Array, topics: pa.Array) -> Columns:
        return [svm.margins(make_window_batch(letters, topics))]

    return add_computed_columns(
        windows_df, ["letters", "topic"], score_batch, "margin float"
    )


def _pairs_to_window_batch(pairs: list[tuple[bytes, int]]) -> pa.RecordBatch:
    return make_window_batch(
        [letters for letters, _ in pairs], [topic for _, topic in pairs]
    )


def _solve_newton(
    features: np.ndarray, signed_costs: np.ndarray, offset: float
) -> np.ndarray:
    labels = np.sign(signed_costs)
    costs = np.abs(signed_costs).astype(np.float32)
    weights, ridge = np.zeros(features.shape[1], np.float32), np.eye(features.shape[1])

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ candidate - offset))

    def loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + costs @ hinge_losses(candidate) ** 2

    for _ in range(30):
        support = hinge_losses(weights) > 0
        weighted = features[support].T * costs[support]
        hessian = ridge + weighted @ features[support]
        targets = labels[support] + offset
        step = (np.linalg.solve(hessian, weighted @ targets) - weights).astype(
            np.float32
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(next_weights) >= 0.999 * loss(weights):
            break
        weights = next_weights
    return weights
