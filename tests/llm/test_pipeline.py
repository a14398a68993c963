"""Test the pipeline on a synthetic corpus with one case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tantiem.llm.bpe import load_tokenizer
from tantiem.llm.queries import WORD_VOCABULARY
from tantiem.llm.tables import tokenizer_file
from tests.llm.support import collect_sorted, random_words, with_conflicting_columns
from tests.support import make_df, sorted_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score"]


def write_corpus(output_dir, texts, toxic_texts, benchmark_texts):
    def make_array(values, type_):
        return pa.array(list(values), type_)

    ids = make_array(range(len(texts)), pa.int64())
    nulls = pa.nulls(len(texts), pa.string())
    char_counts = make_array((text and len(text) or None for text in texts), pa.int64())
    tables = {
        "documents": dict(
            zip(
                COLUMNS,
                [ids, make_array(texts, pa.string()), nulls, nulls, char_counts, ids],
            )
        ),
        "labels": {
            "doc_id": ids,
            "toxic": make_array(
                (int(text in toxic_texts) for text in texts), pa.int32()
            ),
        },
        "benchmark": {
            "item_id": ids[: len(benchmark_texts)],
            "text": make_array(benchmark_texts, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    benchmark_text, *texts = (" ".join(random_words(rng, 80)) for _ in range(83))
    clean = [*texts[:60], None, ""]
    toxic = [f"{text} blockhead" for text in texts[60:80]]
    pii_text = f"{texts[80]} write to someone@example.org"
    dropped = [*toxic, clean[0], f"{clean[1]} again", f"{texts[81]} {benchmark_text}"]
    source_dir = write_corpus(
        tmp_path, [*clean, pii_text, *dropped], toxic, [benchmark_text]
    )

    rows = collect_sorted(corpus_pipeline.run(spark, source_dir))
    assert [row["text"] for row in rows] == [*clean, f"{texts[80]} write to [EMAIL]"]
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY))
    for doc_id, row in enumerate(rows):
        assert row["doc_id"] == row["score"] == doc_id
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def test_each_stage_handles_edge_case_rows_and_preserves_input_columns(spark, tmp_path):
    rng = random.Random(16)
    source_dir = write_corpus(tmp_path, [""], [], ["never quoted at all"])
    long_text = " ".join(random_words(rng, 100_000))
    short_text = " ".join(random_words(rng, 20))
    rows = [
        (None, short_text),
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
    ]
    extra_columns = (
        "n_chunks n_reused row holder lent leaks spans score kept component_id"
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), extra_columns
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        actual = sorted_rows(
            stage(spark, docs, source_dir), "doc_id", "text", *extra_columns.split()
        )
        expected = rows[:-1] if name == "near_duplicates" else rows
        assert actual == [
            row + ("mine",) * len(extra_columns.split()) for row in expected
        ], name


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert result.isEmpty() and result.columns[: len(COLUMNS)] == COLUMNS
