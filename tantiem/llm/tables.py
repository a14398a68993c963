"""Helpers for reading corpus tables and locating tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise FileNotFoundError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return Path(os.environ[TOKENIZER_FOLDER_VARIABLE], name)
