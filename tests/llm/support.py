"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tantiem.definitions import build_sql_definition
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two  Words",
    "two words",
    "ÄÖ äö İstanbul ΟΔΟΣ é     \x1c \x00 �",
    "漢字かな交じり文。🙂👩‍👩‍👧 𝔘𝔫𝔦",
    "it's <|endoftext|> they'll\n\n\n  go<|startoftext|>!!",
    "x" * 30_000,
    "the " * 5000,
]


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random alphabetic words with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [str(word_id).translate(_SYLLABLES) for word_id in word_ids]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in [*names.split(), "odd. name"]})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def read_sample_table(source_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(f"{source_dir}/{name}.parquet")


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


_SYLLABLES = str.maketrans(
    dict(zip("0123456789", "ba ke li mo nu pa re si to vu".split()))
)
