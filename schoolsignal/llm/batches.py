"""Helpers for running NumPy code over DataFrame rows in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolsignal.llm.arrays import (
    group_offsets,
    lengths_to_offsets,
    iter_bounded_slices,
)
from schoolsignal.session import configure
from schoolsignal.sources.scratch import materialize_and_clean_up

Columns = Mapping[str, Any]

# Bytes of text per chunk: large enough to amortize NumPy call overhead, and small enough for the
# intermediate arrays, which are many times larger, to fit in the CPU cache.
CHUNK_BYTES = 2**18
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Composite key that identifies documents even with duplicate or null IDs. Use null-safe joins.
DOCUMENT_KEY = ("doc_id", "text_hash")


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Configure the session, defaulting to small Arrow batches for Python workers."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return configure(spark)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [col("doc_id"), xxhash64(col("text").cast("string")).alias("text_hash")]


def pack_row(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in results.items()),
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows`` as top-level columns."""
    temp_name = "result".ljust(1 + max(map(len, rows.columns)), "_")
    struct_df = rows.withColumn(temp_name, struct)
    names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns({name: col(temp_name)[name] for name in names}).drop(
        temp_name
    )


def bounded_sample(rows: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes of ``key_columns``, ordered by hash.

    The row count is used to estimate a hash threshold first, so tasks emit few surplus rows.
    """
    sample_hash = shiftrightunsigned(xxhash64(*key_columns), 1)
    fraction = 2 * (size + 50) / max(rows.count(), 1)
    return (
        rows.where(sample_hash <= fraction * 2**63)
        .orderBy(sample_hash, *key_columns)
        .limit(size)
    )


def apply_text_udf(
    batch_fn: Callable[[list[str]], Columns],
    fields_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``batch_fn`` to lists of texts in an Arrow UDF, returning a ``fields_ddl`` struct."""
    return_type = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        outputs = (
            batch_fn(texts[row_slice].to_pylist())
            for row_slice in text_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    return process_texts(sanitized_text())


def flat_map_texts(
    docs: DataFrame,
    passthrough_columns: Sequence[Column | str],
    batch_fn: Callable[[list[str]], tuple[np.ndarray, Columns]],
    fields_ddl: str,
) -> DataFrame:
    """Map each text to zero or more rows, retaining its document's ``passthrough_columns``.

    ``batch_fn`` takes a list of texts. It returns the index of each output row's source text in
    that list, and the values of the columns declared in ``fields_ddl``.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    output_schema = StructType(
        [*docs.select(*passthrough_columns).schema, *added_schema]
    )
    arrow_schema = to_arrow_schema(added_schema)
    names = output_schema.names

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            source_indices, columns = batch_fn(chunk["text"].to_pylist())
            passthrough = [
                column.take(pa.array(source_indices, pa.int64()))
                for column in chunk.columns[:-1]
            ]
            yield pa.record_batch(
                [*passthrough, *pa.record_batch(columns, arrow_schema).columns], names
            )

    return docs.select(*passthrough_columns, sanitized_text()).mapInArrow(
        expand_batches, output_schema
    )


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``chunk_bytes`` each. An oversized text gets its own slice."""
    return iter_bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), chunk_bytes
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks using ``text_slices``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``rows`` rows each, without splitting a group."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        complete_offsets = group_offsets(pending[key].to_numpy())[:-1]
        for group_slice in iter_bounded_slices(complete_offsets, rows):
            yield pending[
                complete_offsets[group_slice.start] : complete_offsets[group_slice.stop]
            ]
        pending = pending[complete_offsets[-1] :]
    if pending is not None:
        yield pending


def run_materialized_steps(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Run a chain of materialized steps, cleaning up eagerly to limit disk usage.

    Shuffle files are deleted as soon as their step is written. Intermediate outputs are deleted
    once the final result is written.
    """
    previous_setting = configure_for_texts(spark).conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_and_clean_up(spark, steps)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
