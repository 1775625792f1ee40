"""Packing documents into training sequences of a fixed length by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from stowage.llm.storage import stored
from stowage.llm.tokens import TokenizerSpec, token_ids

PIECES_PER_TASK = 100_000


def token_pieces(docs: DataFrame, tokenizer: TokenizerSpec, capacity: int, key: str = "doc_id", text: str = "text"
                 ) -> DataFrame:
    """``(key, piece, start, length, ids)``: each whole text encoded and cut into pieces of at most ``capacity`` tokens.

    Only texts longer than that are cut, and all pieces but the first are
    full.  ``ids`` are little-endian unsigned 32-bit integers.  A null text counts as empty;
    it still has its end id, if the tokenizer adds one, and no piece otherwise.
    """
    ids = docs.select(F.col(key), token_ids(text, tokenizer).alias("_ids"))
    size = (F.octet_length("_ids") / 4).cast("int")
    first = F.pmod(size - 1, F.lit(capacity)) + 1
    starts = F.when(size > 0, F.concat(F.array(F.lit(0)), F.when(
        size > first, F.sequence(first, size - 1, F.lit(capacity))).otherwise(F.array().cast("array<int>"))))
    cut = ids.select(key, "_ids", first.alias("_first"), F.posexplode(starts).alias("piece", "_start"))
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(capacity))
    return cut.select(key, "piece", F.col("_start").cast("bigint").alias("start"), length.cast("bigint").alias("length"),
                      F.substring("_ids", F.col("_start") * 4 + 1, length * 4).alias("ids"))


class SumOfSquares:
    """Open sequences by the room left in them.

    A piece goes where the sum, over all gaps, of the squared number of open
    sequences with that gap becomes smallest, so no gap size piles up.  A new
    sequence is opened only when the piece fits in no open one.
    """

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.next = capacity, first_sequence
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece."""
        room, count = self.capacity, self.count
        change = count[:room - length + 1] - count[length:] + 1  # half of what each gap would add to the sum
        change = np.where(count[length:] > 0, change, np.iinfo(np.int64).max)
        gap = length + int(change.argmin())
        if count[gap]:
            count[gap] -= 1
        else:
            gap = room
            self.open[room].append(self.next)
            self.next += 1
        sequence = self.open[gap].pop()
        if gap > length:
            self.open[gap - length].append(sequence)
            count[gap - length] += 1
        return sequence, room - gap


def pack(pieces: DataFrame, capacity: int, length: str = "length", pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens, without gaps or overlaps.

    Tasks pack up to ``pieces_per_task`` pieces each, the longest first, and share no
    sequence, so at most the last few sequences of a task stay partly empty.  The
    table is stored first, so that a recomputed task packs the same rows.
    Every row needs a length from 1 to ``capacity``; the result has one row for each,
    repeated rows included.  Columns that are already named so are replaced.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    order = [F.desc(length), *(c for c, kind in pieces.dtypes if c != length and not kind.startswith("map"))]
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = SumOfSquares(capacity, TaskContext.get().partitionId() << 40)
        for rows in batches:
            spots = np.array([bins.place(int(n)) for n in rows[length]], np.int64).reshape(-1, 2)
            yield rows.assign(sequence_id=spots[:, 0], offset=spots[:, 1])

    return pieces.repartition(tasks).sortWithinPartitions(*order).mapInPandas(place, schema)
