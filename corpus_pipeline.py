"""Training data pipeline that filters, deduplicates, masks and tokenizes raw documents.

The corpus directory contains ``documents``, the ``labels`` used to train the toxicity model, and
the ``benchmark`` used for decontamination. All stages but the last keep the ``documents`` columns.

Unless documented otherwise, every stage processes texts of any length without truncation, accepts
nulls in any column, returns empty output for empty input, and passes extra columns through
unchanged regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tantiem.llm.batches import checkpoint
from tantiem.llm.bpe import encode_documents, load_tokenizer
from tantiem.llm.decontamination import drop_contaminated
from tantiem.llm.near_duplicates import drop_near_duplicates
from tantiem.llm.odd_sketches import SimilarityConfig
from tantiem.llm.personal_data import mask_personal_data, train_tagger
from tantiem.llm.personal_examples import generate_example_table
from tantiem.llm.queries import WORD_VOCABULARY
from tantiem.llm.tables import read_table, tokenizer_file
from tantiem.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Rows with null or empty text are kept. Duplicate rows are kept or dropped together, and a score
    of exactly 0.5 counts as toxic.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles.

    The document with the smallest id in each group is kept. Null or empty texts never match and are
    kept, as are all rows with a null id. Of rows that share an id, one is kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    The threshold is inclusive. Rows with null or empty text are kept, and duplicate rows are kept
    or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with its entity type and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    masked = mask_personal_data(docs, train_tagger(generate_example_table(spark)))
    return masked.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding its token ``ids``, their ``decoded`` text and ``n_tokens``.

    Existing columns with these names are overwritten. All rows are kept, and null or empty text
    produces no ids.
    """
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY))
    encoded = encode_documents(docs, tokenizer, round_trip=True, count_chunks=False)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_people),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
