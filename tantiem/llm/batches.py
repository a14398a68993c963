"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tantiem.llm.arrays import change_mask
from tantiem.session import temporary_settings, filter_unset_settings
from tantiem.storage import materialize

# One NumPy array, Arrow array or list per output column.
Columns = Sequence

# Vectorized code needs dozens of times its input size in memory, and is fastest within CPU cache.
DEFAULT_CHUNK_BYTES = 2**20

# Applied only if not already set on the session. Does not affect results.
_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# A step's shuffle files are no longer needed once its output is written.
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHECKPOINT_OPTIONS = {
    "compression": "zstd",
    # Keep row groups small: a row can be megabytes, and readers may load a whole group at once.
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df, name, **_CHECKPOINT_OPTIONS)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema_ddl: str,
    piece_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to Arrow arrays of the inputs.

    ``func`` must return one row per input row. Existing columns with the same names are replaced.
    All other columns pass through without leaving the JVM.
    """
    schema = _prepare_arrow_output(df, schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(
            map(pa.RecordBatch.from_struct_array, batches), piece_bytes
        ):
            yield to_record_batch(func(*batch.columns), schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a later filter.
    udf = arrow_udf(process_batches, schema_ddl).asNondeterministic()
    temp_col = "_" * max(len(name) + 1 for name in [*df.columns, *schema.names])
    result = df.withColumn(temp_col, udf(struct(*inputs)))
    return result.withColumns({name: result[-1][name] for name in schema.names}).drop(
        temp_col
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
    piece_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, splitting batches by the byte size of the first column."""
    return map_batches(
        df, lambda batches: func(pieces(batches, piece_bytes)), schema_ddl
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition, using the Arrow batches as Spark provides them."""
    schema = _prepare_arrow_output(df, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must keep the group size bounded.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    schema = _prepare_arrow_output(df, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in iter_sorted_groups(batches, key):
            columns = func(pa.Table.from_batches(group))
            if len(columns[0]):
                yield to_record_batch(columns, schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema_ddl)
    )


def pieces(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = DEFAULT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of at most ``piece_bytes``, give or take one row."""
    for batch in filter(len, batches):
        first_col = batch.column(0)
        if pa.types.is_list(first_col.type):
            sizes = pc.multiply(
                pc.list_value_length(first_col), first_col.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(first_col)
        end_offsets = np.cumsum(np.asarray(sizes.fill_null(0)) + 1)
        num_slices = -(-end_offsets[-1] // piece_bytes)
        yield from _split_batch(
            batch, (end_offsets - 1) * num_slices // end_offsets[-1]
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Lazily yield each key value with its batches. The input must be sorted by ``key``."""
    parts = (
        part
        for batch in batches
        for part in _split_batch(batch, np.asarray(batch[key]))
    )
    return groupby(parts, lambda part: part[key][0].as_py())


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in the schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    A plain broadcast would pickle the object's class by reference only.
    """

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def _prepare_arrow_output(df: DataFrame, schema_ddl: str) -> pa.Schema:
    for key, value in filter_unset_settings(df.sparkSession, _ARROW_SETTINGS).items():
        df.sparkSession.conf.set(key, value)
    return ddl_to_arrow_schema(schema_ddl)


def _split_batch(batch: pa.RecordBatch, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(change_mask(labels)), len(batch)]):
        yield batch.slice(start, end - start)
