"""Token files give back exactly what the tokenizers library encodes, in document order."""

import io
import zlib

import numpy as np
import pyarrow as pa

from motorlens.llm import token_files as files
from motorlens.llm.words import default_tokenizer, load_tokenizer


def test_chunks_round_trip():
    rng = np.random.default_rng(1)
    sizes = [0, 1, files.CHUNK_IDS, 3 * files.CHUNK_IDS + 5, 1, 0, 77]
    documents = np.array([[i, i != 4, n] for i, n in enumerate(sizes)])
    ids = rng.integers(0, 1 << 32, sum(sizes), dtype=np.uint32)
    stream = io.BytesIO()
    writer = files.PlaneWriter(stream)
    writer.add(documents[:3], ids[: sum(sizes[:3])])
    writer.add(documents[3:], ids[sum(sizes[:3]) :])
    writer.close()
    runs = list(files.read_file(pa.BufferReader(stream.getvalue())))
    assert np.array_equal(np.concatenate([d for d, _ in runs]), documents)
    assert np.array_equal(np.concatenate([i for _, i in runs]), ids)


def written_and_read(spark, rows):
    folder = files.token_folder(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    return files.read_token_files(files.write_token_files(docs, folder, end_id=1), folder).collect()


def test_documents_in_order(spark):
    rows = [(i * 7 % 100, f"text {i} " * (i % 9), "clash") for i in range(100)] + [(None, "no id", "x"), (5, None, "x"), (5, None, "x"), (-3, "", "x")]
    got = written_and_read(spark, rows)
    model, before = load_tokenizer(default_tokenizer()), 0
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {r[0]: r[1] for r in rows[:101]}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == before and ids[-1] == 1
        if r.doc_id not in (5, -3):
            assert ids[:-1] == model.encode(texts[r.doc_id], add_special_tokens=False).ids
        before += len(ids)
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_no_documents(spark):
    assert written_and_read(spark, []) == []
