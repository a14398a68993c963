"""Queries that run each operator on a full corpus table and return compact, comparable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tantiem.llm.alignment import align_tokens
from tantiem.llm.batches import checkpoint
from tantiem.llm.bpe import encode_documents, load_tokenizer
from tantiem.llm.decontamination import find_benchmark_leaks
from tantiem.llm.language_model import fit_interpolation_weights, score_documents
from tantiem.llm.main_text import extract_main_text
from tantiem.llm.near_duplicates import group_near_duplicates
from tantiem.llm.neighbours import build_index, search_index
from tantiem.llm.ngram_counts import count_ngrams
from tantiem.llm.odd_sketches import SimilarityConfig
from tantiem.llm.packing import split_documents, place_pieces
from tantiem.llm.personal_data import find_personal_data, train_tagger
from tantiem.llm.personal_examples import generate_example_table
from tantiem.llm.personal_patterns import PATTERN_KINDS
from tantiem.llm.sharding import document_size, shard_by_bytes
from tantiem.llm.tables import read_table, tokenizer_file
from tantiem.llm.token_counts import count_section_tokens, load_encoding
from tantiem.llm.token_links import count_links, score_links
from tantiem.llm.toxicity import score_toxicity, train_toxicity_model
from tantiem.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

NUM_SHARDS = 16
END_OF_DOCUMENT_ID = 2


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, corpus_dir, "documents")
    return group_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def sentence_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    encoding = load_encoding(tokenizer_file(BYTE_VOCABULARY))
    return count_section_tokens(
        read_table(spark, corpus_dir, "documents"), encoding
    ).select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        size("sections").cast("long").alias("n_sentences"),
        col("sections.n_tokens").cast("array<long>").alias("sentence_tokens"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains at least half of, in any order."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_leaks(documents, benchmark)


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches only."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagger = train_tagger(generate_example_table(spark))
    return find_personal_data(
        read_table(spark, corpus_dir, "documents"), tagger
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY))
    documents = read_table(spark, corpus_dir, "documents")
    return encode_documents(documents, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a fifth of the labels held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth ``vec_id``, excluding the query itself."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size.

    Documents are ordered by text hash, which mixes the sources and co-locates identical texts.
    A group is split, by ``doc_id``, only if it is too large for the balance tolerance.
    """
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    sharded = shard_by_bytes(
        documents, [xxhash64("text"), "doc_id"], document_size(), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the corpus."""
    counts = count_ngrams(
        read_table(spark, corpus_dir, "documents"), learn_from=_assign_fold(7) != 2
    )
    return score_documents(counts, fit_interpolation_weights(counts))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY))
    pieces = split_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_alignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's tokens between two tokenizers and score links by corpus frequency."""
    path_a, path_b = map(tokenizer_file, ALIGNED_VOCABULARIES)
    documents = read_table(spark, corpus_dir, "documents")
    aligned = align_tokens(
        documents, ByteLevelVocabulary(path_a), SentencePieceVocabulary(path_b)
    )
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = when(aligned.n_groups > 0, sha2("groups", 256)).otherwise("")
    aligned = aligned.select(
        *summary_columns, digest.alias("groups_sha256"), "packed_groups"
    )
    aligned = checkpoint(aligned, "aligned")
    scored = score_links(aligned, count_links(aligned))
    return scored.select(*summary_columns, "n_best", "count_sum", "groups_sha256")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
