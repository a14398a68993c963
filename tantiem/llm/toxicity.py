"""Toxicity scoring using an SVM with a subsequence string kernel and Nyström landmarks.

Each sentence is split into overlapping windows: every word, and every span of words that contains a
known insult as a subsequence. A sentence takes the maximum score of its windows, and a text the
maximum of its sentences, so a long document does not dilute a single insult. Scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from tantiem.llm.arrays import reduce_segments
from tantiem.llm.batches import Columns, add_computed_columns, checkpoint, sanitise_text
from tantiem.llm.sentences import TEXT_BYTES, SentenceBatch
from tantiem.llm.string_kernel import make_window_batch
from tantiem.llm.toxicity_training import KernelSvm, ToxicityModel, fit_model
from tantiem.operators.shape import union_by_name

MAX_TOXIC_TEXTS = 1500
MAX_CLEAN_TEXTS = 6000
MAX_TRAINING_BYTES = 24 * 2**20
NUM_LANDMARKS = 256

# Maps SVM margins of -1 and +1 to scores of about 0.05 and 0.95.
_SIGMOID_SCALE = 3
_MAX_TRAINING_TASKS = 24
_REMEMBERED_WORDS = 250_000
_LONGEST_REMEMBERED = 64


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_TEXTS,
    max_clean: int = MAX_CLEAN_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on the sentences or longer texts whose ``doc_id`` has a ``toxic`` label (0 or 1).

    The training set is sampled by hash. It contains the full texts of at most ``max_toxic`` toxic
    and ``max_clean`` clean ids, and no more texts than their sum even with duplicate ids. Its size
    is capped at ``max_bytes``, and texts larger than an eighth of that are skipped. Labels with
    nulls or no matching document are ignored, and an id with both labels is treated as toxic.
    Without toxic examples, the model classifies everything as clean. ``num_landmarks`` is exceeded
    when that is needed to recognise every insult in the sample.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = union_by_name(
        labels.filter(labels.toxic == is_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
        for is_toxic, max_ids in ((True, max_toxic), (False, max_clean))
    )
    sample_df = documents.select("doc_id", sanitise_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample_df = sample_df.select(
        "text", "toxic", xxhash64("text").alias("turn")
    ).distinct()
    sample_df = checkpoint(
        sample_df.filter(octet_length("text") <= max_bytes // 8), "labelled"
    )
    training_df = _limit_sample(sample_df, max_toxic + max_clean, max_bytes)
    num_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS
    )
    return fit_model(
        checkpoint(training_df.repartition(num_partitions), "training-texts"),
        num_landmarks,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 per ``text``, and the count of ``toxic_sentences`` (score >= 0.5).

    Null texts and texts without words score about 0.05, the same as clean text. Each input row
    yields one output row, an empty input gives an empty result, and existing columns with the output
    names are overwritten.
    """
    margin_cache: dict[bytes, float] = {}

    def score_batch(texts: pa.Array) -> Columns:
        sentences = SentenceBatch(texts)
        margins = _sentence_margins(model, sentences, margin_cache)
        offsets = np.searchsorted(sentences.sentence_bounds, sentences.text_bounds)
        max_margins = reduce_segments(np.maximum, margins, offsets, -1)
        toxic_counts = reduce_segments(np.add, (margins >= 0).astype(int), offsets)
        return (1 + np.tanh(_SIGMOID_SCALE / 2 * max_margins)) / 2, toxic_counts

    schema = "score double, toxic_sentences long"
    return add_computed_columns(
        documents, [sanitise_text()], score_batch, schema, TEXT_BYTES
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving the input columns."""
    scored_df = score_toxicity(
        documents.select(struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(scored_df.score < threshold).select("row.*")


def _limit_sample(sample_df: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Cap the sample's text count and size. Limiting ids is not enough, as one can have many texts."""
    sizes = sample_df.select("turn", octet_length("text").alias("size"))
    sizes = sizes.orderBy("turn").limit(max_texts + 1).toArrow()
    exceeds_limit = (np.cumsum(sizes["size"]) > max_bytes) | (
        np.arange(len(sizes)) == max_texts
    )
    excluded_hashes = np.asarray(sizes["turn"])[exceeds_limit]
    return (
        sample_df.filter(sample_df.turn < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else sample_df
    )


def _sentence_margins(
    model: ToxicityModel, sentences: SentenceBatch, cache: dict[bytes, float]
) -> np.ndarray:
    """Return each sentence's maximum margin over its words, split words and subsequence matches."""
    words = sentences.words()
    split_words = sentences.broken_words
    encoded = pc.dictionary_encode(
        pa.concat_arrays([words, sentences.closed_up(split_words)])
    )
    margins = _compute_margins(model.words, encoded.dictionary, cache)[encoded.indices]
    margins, split_word_margins = np.split(margins, [len(words)])
    np.maximum.at(margins, split_words.firsts, split_word_margins)
    matches, insult_ids = model.finder.find(sentences)
    match_margins = model.spreads.margins(
        make_window_batch(sentences.closed_up(matches), insult_ids)
    )
    np.maximum.at(margins, matches.firsts, match_margins)
    return reduce_segments(np.maximum, margins, sentences.sentence_bounds)


def _compute_margins(
    svm: KernelSvm, vocabulary: pa.Array, cache: dict[bytes, float]
) -> np.ndarray:
    words = vocabulary.to_numpy(zero_copy_only=False)
    margins = np.array([cache.get(word, np.nan) for word in words])
    is_uncached = np.isnan(margins)
    margins[is_uncached] = svm.margins(
        make_window_batch(vocabulary.filter(is_uncached))
    )
    if len(cache) > _REMEMBERED_WORDS:
        cache.clear()
    new_entries = zip(words[is_uncached], margins[is_uncached].tolist())
    cache.update(entry for entry in new_entries if len(entry[0]) <= _LONGEST_REMEMBERED)
    return margins
