"""Looking up corpus-wide figures for the words or tokens of documents.

A table with a row for every word of every document would be far larger than
the corpus.  So tasks cut their rows into batches, number the distinct entries
of each batch, and store documents as lists of those numbers.  Only the distinct
entries of a batch are joined to the corpus-wide table, and what is found comes
back to the batch.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 12_000_000


def text_batches(frames: Iterator[pa.RecordBatch], text: str, most_bytes: int = BATCH_BYTES
                 ) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows in batches of about ``most_bytes`` of text, each with a random number of its own; a longer text is a batch by itself.

    The numbers differ between attempts of a task, so store what is made of them before it is read twice.
    """
    for frame in frames:
        start = size = 0
        for row, length in enumerate(pc.fill_null(pc.binary_length(frame.column(text)), 0).to_pylist()):
            if row > start and size + length > most_bytes:
                yield secrets.randbits(63), frame.slice(start, row - start)
                pa.default_memory_pool().release_unused()
                start, size = row, 0
            size += length
        if start < frame.num_rows:
            yield secrets.randbits(63), frame.slice(start)
            pa.default_memory_pool().release_unused()


def rows(schema: pa.Schema, number: int, /, **columns) -> pa.RecordBatch:
    """``number`` rows of ``schema``; a single value is repeated, and columns that are not given are null."""
    def column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        if isinstance(value, pa.Array):
            return value.cast(field.type)
        if value is None or isinstance(value, (str, int)):
            return pa.repeat(pa.scalar(value, field.type), number)
        return pa.array(value, field.type)

    return pa.RecordBatch.from_arrays([column(f) for f in schema], schema=schema)


def per_batch(documents: DataFrame, entries: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """``work`` on the documents of each batch and the figures found for its entries; both have a column ``batch``."""
    entries = entries.withColumnRenamed("batch", "of_batch")  # both may come from one table, whose columns Spark would confuse
    return documents.groupBy("batch").cogroup(entries.groupBy("of_batch")).applyInArrow(work, schema)
