"""Packing documents into training sequences by the sum-of-squares rule.

Documents are cut into pieces only where they exceed a sequence. A piece goes to the open
sequence that leaves the squared counts of open sequences per residual gap smallest, which
keeps many different gaps on offer; a new sequence opens only when the piece fits nowhere.
Longest pieces come first, so the short ones fill what is left: on documents of mixed length
the sequences come out within a few tenths of a percent of the least possible number.

The rule places one piece at a time and needs only the counts per gap, so each Spark partition
packs its share as a stream, in memory bounded by its open sequences. Partitions pack on their
own; each adds at most a few part-filled sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.words import WordEncoder, default_tokenizer, slices


def token_pieces(
    docs: DataFrame, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Token ids of each document with ``end_id`` after them, cut every ``capacity`` ids.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). A null or empty text is the
    end id alone.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    names = ["_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in batches:
            for low, high in slices(batch.column(1)):
                ids, ends = encoder.encode_closed(batch.column(1).slice(low, high - low), end_id)
                size = np.diff(ends)
                pieces = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                bounds = np.concatenate([[0], np.cumsum(length)]) * 4
                binary = pa.Array.from_buffers(
                    pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                ids_of = batch.column(0).slice(low, high - low).take(pa.array(doc))
                columns = [ids_of, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), binary]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(cut, f"_id {id_type}, piece int, start long, length long, ids binary").withColumnRenamed("_id", id_col)


class SumOfSquares:
    """Open sequences by gap. ``place`` gives a piece its sequence and its offset there."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = {}
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        fits, after = self.counts[length:], self.counts[: self.capacity - length + 1]
        # What the sum of squares grows by if a sequence moves from gap g to g - length; no gap, no count.
        growth = np.where(fits > 0, 2 * (after - fits) + 2, np.iinfo(np.int64).max)
        if fits[0] > 0:
            growth[0] = 1 - 2 * fits[0]
        left = int(growth.argmin())
        if fits[left] > 0:
            gap = left + length
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, left, sequence = self.capacity, self.capacity - length, self.sequences
            self.sequences += 1
        if left:
            self.open.setdefault(left, []).append(sequence)
            self.counts[left] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a length of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps. Rows are dealt out and ordered by all their
    columns, so a task that runs again packs alike; equal rows may swap places.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(*(F.col(f"`{c}`") for c in kept))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    order = F.xxhash64(*(F.col(f"`{c}`") for c in kept))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        packer = SumOfSquares(capacity)
        for frame in frames:
            placed = np.array([packer.place(n) for n in frame[length_col].tolist()], np.int64).reshape(-1, 2)
            yield frame.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    dealt = rows.withColumn("_order", order).repartition("_order").sortWithinPartitions(F.desc(length_col), "_order").drop("_order")
    return dealt.mapInPandas(fill, f"{fields}, sequence_id long, offset long")
