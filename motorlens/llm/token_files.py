"""Token ids in compact binary files: byte planes in zstandard, with a chunk index.

Layout of a file, all numbers little-endian:

* the magic ``MLPLANE1``;
* chunks of ``CHUNK_IDS`` ids (the last is shorter). The ids are unsigned 32-bit integers; the
  first bytes of all ids of a chunk lie together, then the second bytes and so on. Each of the
  four planes is one zstandard frame: the high bytes of ids, nearly always zero, vanish;
* the index, one zstandard frame: int64 values, three for each document (id, 1 if the id is
  known, number of ids) and then five for each chunk (position, sizes of its planes);
* the footer: position of the index, documents, chunks, ids (int64 each) and the magic again.

Each Spark partition streams its documents into one file. A file gets its name when it is
complete, and a task that runs again writes the same bytes to the same name.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.words import WordEncoder, default_tokenizer, slices
from motorlens.session import fresh_workspace
from motorlens.sources.sinks import materialize

MAGIC = b"MLPLANE1"
FOOTER = struct.Struct("<qqqq8s")
CHUNK_IDS = 1 << 16


def file_system(folder: str):
    """File system and path of a shared folder, given as Spark names it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class PlaneWriter:
    """Writes ids to a stream chunk by chunk; holds one chunk and the index in memory."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.documents, self.chunks = np.empty(0, np.uint32), [], []
        self.at, self.ids = len(MAGIC), 0
        stream.write(MAGIC)

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self.pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]
        self.chunks.append([self.at, *map(len, planes)])
        for plane in planes:
            self.stream.write(plane)
            self.at += len(plane)

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """``documents``: a row (id, known, number of ids) for each; ``ids``: all of theirs."""
        self.documents.append(documents.astype("<i8"))
        self.ids += len(ids)
        ids = np.concatenate([self.waiting, ids])
        whole = len(ids) - len(ids) % CHUNK_IDS
        for start in range(0, whole, CHUNK_IDS):
            self._chunk(ids[start : start + CHUNK_IDS])
        self.waiting = ids[whole:]

    def close(self) -> None:
        if len(self.waiting):
            self._chunk(self.waiting)
        documents = np.concatenate([np.empty((0, 3), "<i8"), *self.documents])
        index = documents.tobytes() + np.array(self.chunks, "<i8").tobytes()
        self.stream.write(self.pack(index))
        self.stream.write(FOOTER.pack(self.at, len(documents), len(self.chunks), self.ids, MAGIC))


def read_file(source) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents (id, known, number of ids) of a file and their ids, in runs of whole documents."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    size = source.size()
    source.seek(size - FOOTER.size)
    index_at, n_documents, n_chunks, _, magic = FOOTER.unpack(source.read(FOOTER.size))
    if magic != MAGIC:
        raise ValueError("not a complete token file")
    source.seek(index_at)
    index = np.frombuffer(unpack(source.read(size - FOOTER.size - index_at)), "<i8")
    documents, chunks = index[: 3 * n_documents].reshape(-1, 3), index[3 * n_documents :].reshape(n_chunks, 5)
    ends = np.cumsum(documents[:, 2])
    done, passed, parts = 0, 0, []
    for at, *sizes in chunks.tolist():
        source.seek(at)
        planes = [np.frombuffer(unpack(source.read(n)), np.uint8) for n in sizes]
        parts.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
        complete = int(np.searchsorted(ends, passed + sum(map(len, parts)), side="right"))
        if complete > done:
            ids = np.concatenate(parts)
            used = int(ends[complete - 1]) - passed
            yield documents[done:complete], ids[:used]
            done, passed, parts = complete, passed + used, [ids[used:]]


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Encodes all texts, ``end_id`` after each, into files below ``folder`` in ascending order of
    the integer id column, and returns the written manifest: ``part``, ``file``, ``documents``, ``ids``.

    Files follow each other in the order of ``part``. Null ids come first, repeated ids in the
    order of their texts' hashes; a null or empty text is the end id alone.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encoder = TaskContext.get(), WordEncoder(path)
        system, root = file_system(folder)
        name = f"{root}/part-{task.partitionId():06d}.planes"
        writing = f"{name}.{task.taskAttemptId()}"
        with system.open_output_stream(writing) as stream:
            writer = PlaneWriter(stream)
            for batch in batches:
                for low, high in slices(batch.column(1)):
                    ids, ends = encoder.encode_closed(batch.column(1).slice(low, high - low), end_id)
                    key = batch.column(0).slice(low, high - low)
                    known = pc.is_valid(key).to_numpy(zero_copy_only=False)
                    writer.add(np.stack([pc.fill_null(key, 0).to_numpy(), known, np.diff(ends)], axis=1), ids)
            writer.close()
        system.move(writing, name)
        counts = [task.partitionId(), name, sum(map(len, writer.documents)), writer.ids]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in counts], ["part", "file", "documents", "ids"])

    file_system(folder)[0].create_dir(file_system(folder)[1], recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", F.xxhash64("_text"))
    return materialize(docs.sparkSession, ordered.mapInArrow(write, "part long, file string, documents long, ids long"), "token_files")


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: the id column, ``start`` (ids of all documents before it)
    and ``ids`` (binary, little-endian unsigned 32-bit, with the end id)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(folder)
        for batch in batches:
            for name, before in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                with system.open_input_file(name) as source:
                    for documents, ids in read_file(source):
                        ends = np.concatenate([[0], np.cumsum(documents[:, 2])])
                        binary = pa.Array.from_buffers(
                            pa.binary(), len(documents), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))]
                        )
                        keys = pa.array(documents[:, 0], mask=documents[:, 1] == 0)
                        yield pa.RecordBatch.from_arrays([keys, pa.array(before + ends[:-1]), binary], [id_col, "start", "ids"])
                        before += int(ends[-1])

    # One row for each file: small enough for a running total in one place. A task reads each file.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.where("documents > 0").select("file", before.alias("before"))
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, f"`{id_col}` long, start long, ids binary")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files below the shared checkpoint folder."""
    return fresh_workspace(spark, "token-files")
