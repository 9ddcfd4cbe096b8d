"""Encoding equals the tokenizers library on whole texts, however they are cut."""

import random

import pytest

from motorlens.llm.bpe import decode_ids, encode_piece, encode_texts, join_tree
from motorlens.llm.words import WordEncoder, default_tokenizer, load_tokenizer, text_parts

ODD = ["a", "B", "é", "é", " ", "  ", "\n", "\t", " ", "'s", "'LL", "ß", "İ", "Σ", "ς", "ﬁ", ".", ",", "!?", "1", "中", "😀",
       "<|endoftext|>", "x" * 30, "ÿ", "×", "\x00", "K", "stupid", "the", "́"]


def odd_text(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(ODD) for _ in range(rng.randint(0, most)))


def expected(text):
    return load_tokenizer(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    import pyarrow as pa

    rng = random.Random(1)
    texts = [None, "", *(odd_text(rng, 30) for _ in range(3000))]
    ids, ends = WordEncoder(default_tokenizer(), most_bytes=20_000).encode(pa.array(texts))
    assert all(ids[ends[i] : ends[i + 1]].tolist() == expected(t) for i, t in enumerate(texts))


def test_long_text_is_cut_at_blanks():
    import pyarrow as pa

    rng = random.Random(2)
    text = pa.array([" ".join(odd_text(rng, 6) for _ in range(400))], pa.large_string())
    parts = [p[0].as_py() for p in text_parts(text, 100)]
    assert len(parts) > 5 and "".join(parts) == text[0].as_py()
    assert [i for part in parts for i in expected(part)] == expected(text[0].as_py())


@pytest.mark.parametrize("size", [7, 50, 333])
def test_joined_blocks_equal_whole_encoding(size):
    rng, model = random.Random(size), load_tokenizer(default_tokenizer())
    texts = [odd_text(rng, 400) for _ in range(150)] + ["".join(rng.choice("abehnorst") for _ in range(3000)), "na" * 1500, "!'s" * 300]
    for text in texts:
        pieces = [encode_piece(model, text[i : i + size], i) for i in range(0, max(1, len(text)), size)]
        assert join_tree(model, text, pieces).tolist() == expected(text)


def test_documents_round_trip(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n", "one two", "one two", "".join(rng.choice("aeinrst ") for _ in range(900)), odd_text(rng, 600)]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    coded = encode_texts(docs, block_chars=100, decode=True)
    got = coded.collect()
    assert sorted(map(str, decode_ids(coded.drop("decoded")).collect())) == sorted(map(str, got))
    model = load_tokenizer(default_tokenizer())
    want = sorted((str(i), expected(t), model.decode(expected(t), skip_special_tokens=False)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.token_ids, r.decoded) for r in got) == want


def test_long_documents(spark):
    rng, model = random.Random(6), load_tokenizer(default_tokenizer())
    texts = [" ".join(odd_text(rng, 9) for _ in range(40_000)), "na" * 60_000, "x" * 70_000 + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in encode_texts(docs, decode=True).collect()}
    for i, text in enumerate(texts):
        assert got[i].token_ids == expected(text)
        assert got[i].decoded == model.decode(expected(text), skip_special_tokens=False)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs)).collect() == []
