"""The jobs' digest columns against plain Python on whole tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq

from motorlens.llm import jobs
from motorlens.llm.personal_data import BASE_KINDS, find_spans
from motorlens.llm.words import default_tokenizer, load_tokenizer


def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return dict(zip(table["doc_id"], [t or "" for t in table["text"]], strict=True))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, sf0001):
    want = {}
    for doc, text in texts(sf0001).items():
        spans = find_spans(text)
        base = [s for s in spans if s[0] in BASE_KINDS]
        written = [",".join(f"{k}:{a}:{b}" for k, a, b in x) for x in (base, spans)]
        want[doc] = (*(sum(k == kind for k, _, _ in base) for kind in BASE_KINDS), sha256(written[0]), written[1])
    assert {r[0]: tuple(r[1:]) for r in jobs.personal_data(spark, sf0001).collect()} == want


def test_tokens(spark, sf0001):
    model, docs = load_tokenizer(default_tokenizer()), texts(sf0001)
    ids = {doc: model.encode(text, add_special_tokens=False).ids for doc, text in docs.items()}
    want = {d: (len(x), sha256(" ".join(map(str, x))), sha256(model.decode(x, skip_special_tokens=False))) for d, x in ids.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.token_digests(spark, sf0001).collect()} == want

    before, want = 0, {}
    for doc in sorted(ids):
        want[doc] = (before, len(ids[doc]) + 1, zlib.crc32(np.array([*ids[doc], 1], "<u4").tobytes()))
        before += len(ids[doc]) + 1
    assert {r[0]: tuple(r[1:]) for r in jobs.token_files(spark, sf0001).collect()} == want

    pieces = jobs.packed_sequences(spark, sf0001).collect()
    for r in pieces:
        part = np.array([*ids[r.doc_id], 0], "<u4")[r.start : r.start + r.length]
        assert r.start == 2048 * r.piece and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert sum(r.length for r in pieces) == before
