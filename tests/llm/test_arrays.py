"""Test the array helpers and Arrow UDF wrappers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tantiem.llm.arrays import GOLDEN_RATIO_64, mix64, rolling_hashes
from tantiem.llm.batches import add_computed_columns, map_groups, pieces, sanitise_text
from tantiem.llm.tables import read_table
from tantiem.llm.texts import code_points, hash_words
from tantiem.session import temporary_settings
from tests.llm.support import documents
from tests.support import final_plan, sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ\x00 \n\t\x1c🙂", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, bounds = hash_words(pa.array(["skipped", *texts]).slice(1))
    words_per_text = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    words = [word for text_words in words_per_text for word in text_words]
    assert np.diff(bounds).tolist() == list(map(len, words_per_text))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 11, 12, 13])
def test_rolling_hashes_match_polynomial_hash_of_each_window(width):
    symbols = mix64(np.arange(1, 13, dtype=np.uint64))
    windows = (symbols[start : start + width].tolist() for start in range(13 - width))
    assert rolling_hashes(symbols, width).tolist() == [
        sum(
            symbol * int(GOLDEN_RATIO_64) ** power
            for power, symbol in enumerate(reversed(window))
        )
        % 2**64
        for window in windows
    ]


def test_code_points_count_characters_not_bytes():
    points, bounds = code_points(pa.array(["é🙂", "", "a"]))
    assert ("".join(map(chr, points)), bounds.tolist()) == ("é🙂\n\na\n", [0, 3, 4, 6])


def test_batch_splitting_preserves_rows_and_order():
    texts = ["a" * length for length in (5, 0, 90, 3, 3, 3, 40, 1)]
    batches = [
        batch["text"].to_pylist()
        for batch in pieces([pa.record_batch({"text": texts})], 20)
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[1:])) <= 20 for batch in batches)


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    # Deliberately corrupted bytes.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    result = add_computed_columns(
        invalid_df, [sanitise_text()], lambda texts: [texts.to_pylist()], "copy string"
    )
    assert sorted_rows(result, "copy") == [("a�b",)]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    result = add_computed_columns(
        documents(spark, ["a"]), [sanitise_text()], lambda texts: [texts], "copy string"
    )
    plan = result.filter("copy = 'a'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_unused_columns_are_pruned_from_scan(spark, small_sources):
    corpus = read_table(spark, small_sources, "documents")
    result = add_computed_columns(
        corpus, [sanitise_text()], lambda texts: [texts], "copy string"
    )
    assert "ReadSchema: struct<text:string>" in final_plan(result.select("copy"))


def test_map_groups_passes_whole_group_across_arrow_batches(spark):
    def count_rows(group):
        return [group["key"][0].as_py()], [len(group)]

    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        group_sizes = map_groups(
            spark.range(100).selectExpr("id % 3 AS key"),
            "key",
            count_rows,
            "key long, n long",
        )
        assert sorted_rows(group_sizes) == [(0, 34), (1, 33), (2, 33)]
