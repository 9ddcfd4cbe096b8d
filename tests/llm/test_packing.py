"""Packing keeps every id, leaves no gap and comes close to the least number of sequences."""

import random
from collections import defaultdict

import numpy as np

from motorlens.llm.packing import pack, token_pieces
from motorlens.llm.words import default_tokenizer, load_tokenizer


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_whole_documents(spark):
    rows = [(1, "one two three " * 40, "x"), (2, None, "x"), (None, "", "x"), (3, "stupid words", "x"), (3, "stupid words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    pieces = token_pieces(docs, 16, end_id=0).collect()
    model, ids = load_tokenizer(default_tokenizer()), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == 16 * p.piece and p.length == len(p.ids) // 4
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    assert ids[1] == want[1] and ids[2] == want[2] == [0] and ids[None] == [0] and len(ids[3]) == 2 * len(want[3])
    assert pack(token_pieces(docs.limit(0), 16, end_id=0), 16).collect() == []


def test_few_sequences(spark):
    rng = random.Random(1)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(5000)] + [2048] * 50 + [1] * 50
    rows = pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").coalesce(1), 2048).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    assert check(rows, 2048) <= 1.005 * -(-sum(lengths) // 2048) + 1
