"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the window are split, into full windows and a remainder. Packing is
global, so the padding does not depend on how the corpus is partitioned: executors count and rank
the pieces of each length, and :mod:`best_fit` assigns each rank a position from the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tantiem.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tantiem.llm.batches import (
    Columns,
    checkpoint,
    map_chunks,
    broadcast_with_code,
    sanitise_text,
)
from tantiem.llm.best_fit import Placement, best_fit_decreasing
from tantiem.llm.piece_encoder import PieceEncoder
from tantiem.operators.joins import join_skewed

WINDOW_TOKENS = 4096
# The ``ids`` column stores token ids contiguously in this dtype, so a data loader can memory-map it.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    pad_id: int,
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Split documents into pieces, bin-pack them, and assemble the training sequences."""
    pieces = split_documents(documents, tokenizer, end_id, window)
    return assemble_sequences(place_pieces(pieces, window), pad_id, window)


def split_documents(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Encode each whole ``text``, append ``end_id``, and split into full windows and a remainder.

    Each piece has a ``doc_id``, its token offset in the document as ``start``, its ``length``, the
    document's ``doc_tokens`` and its own ``ids``. A null or empty text yields only the end id. Rows
    are split independently, even if ``doc_id`` is null or duplicated. Other columns are ignored,
    and empty input yields no pieces.
    """
    encoder = broadcast_with_code(documents.sparkSession, PieceEncoder(tokenizer))
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = encoder.value.many(batch["text"])
            doc_tokens = np.array([len(ids) for ids in encoded]) // ID_TYPE.itemsize + 1
            piece_counts = -(-doc_tokens // window)
            doc_idx = segment_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
            ids = to_binary_array(
                np.frombuffer(end_bytes.join([*encoded, b""]), ID_TYPE),
                lengths_to_offsets(lengths),
            )
            yield batch["doc_id"].take(doc_idx), starts, lengths, doc_tokens[
                doc_idx
            ], ids

    return map_chunks(
        documents.select(sanitise_text(), "doc_id"), encode_and_split, _PIECE_SCHEMA
    )


def place_pieces(
    pieces: DataFrame,
    window: int = WINDOW_TOKENS,
    key_columns: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Pieces of equal ``length`` are ordered by a hash of ``key_columns``, which mixes the corpus
    while keeping the packing deterministic. Duplicate rows are placed separately. A piece whose
    length is null, below 1 or above the window gets nulls in both columns. Existing columns with
    these names are replaced. All others are checkpointed and shuffled, so drop unused ones first.
    """
    length = (
        when(col("length").between(1, window), col("length")).otherwise(0).cast("long")
    )
    df = pieces.select(
        struct("*").alias("piece"),
        length.alias("length"),
        xxhash64(*key_columns).alias("turn"),
    )
    df = checkpoint(df, "pieces")
    counts = dict(df.filter("length > 0").groupBy("length").count().collect())
    plan = _build_broadcast_table(
        df, Placement._fields, list(best_fit_decreasing(counts, window))
    )
    # Salt each length into buckets ("lots") whose size and number both grow as O(sqrt(count)).
    bucket_counts = [
        (length, isqrt(count) // 2 + 1) for length, count in counts.items()
    ]
    ranked = _rank_pieces(
        df.join(_build_broadcast_table(df, ("length", "lots"), bucket_counts), "length")
    )
    placed = (
        ranked.join(plan, "length")
        .withColumn("nth", expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "piece",
            "first_window + nth DIV per_window AS sequence_id",
            "first_offset + nth % per_window * length AS offset",
        )
    )
    all_pieces = placed.unionByName(df.filter("length = 0").select("piece"), True)
    input_fields = col("piece").dropFields("sequence_id", "offset")
    return all_pieces.withColumn("piece", input_fields).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The lengths sum to ``n_tokens`` and can be used to build an attention mask. The ids are padded
    to the window unless ``n_tokens`` is a power of two.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    sequences = placed.dropna(subset="sequence_id").groupBy("sequence_id")
    sequences = sequences.agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, concatenated).otherwise(padded).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _rank_pieces(df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, using salted buckets as lengths may be skewed."""
    bucket_key = ["length", "lot"]
    df = df.withColumn("lot", pmod("turn", "lots"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = (
        df.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - col("count")).alias("before"))
    )
    rank_in_bucket = row_number().over(Window.partitionBy(*bucket_key).orderBy("turn"))
    df = join_skewed(df, checkpoint(bucket_offsets, "lots"), bucket_key)
    return df.select(
        "piece", "length", (col("before") + rank_in_bucket - 1).alias("rank")
    )


def _build_broadcast_table(
    df: DataFrame, names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Build a broadcast table of integers in ``df``'s session. The window bounds its size."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return broadcast(
        df.sparkSession.createDataFrame(pa.table(list(columns), list(names)))
    )
