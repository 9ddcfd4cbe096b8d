"""Components equal those of a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from motorlens.llm import near_duplicates as nd

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, words):
    found = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, words, percent=80):
    sets = [plain_set(t, words) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for (doc, _), x in zip(rows, label, strict=True):
        first[x] = min(first.get(x, doc), doc)
    return {(doc, len(s), first[x], doc == first[x]) for (doc, _), s, x in zip(rows, sets, label, strict=True)}


def made_up(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_shingles_and_guarantee():
    texts = [None, "", " \n ", "One", " one\ttwo ", "a b c d", "A b c d e", "a b c d a b c d", "é É ß x\x1cy z q", "a b c d e"]
    for words in (4, 5):
        assert [len(s) for s in nd.shingle_sets(pa.array(texts), words)] == [len(plain_set(t, words)) for t in texts]
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 1 << 16, nd.SYMBOLS, dtype=np.uint64)
    for _ in range(300):
        other = symbols.copy()
        other[rng.permutation(nd.SYMBOLS)[: nd.GUARANTEED]] += np.uint64(1)
        assert (nd.chunk_keys(symbols) == nd.chunk_keys(other)).any()


def test_equals_all_pairs(spark):
    rng, rows = random.Random(4), []
    for size in (30, 60, 150):
        for _ in range(4):
            base = made_up(rng, size)
            for _ in range(rng.choice([1, 2, 25])):
                copy = list(base)
                for _ in range(rng.randrange(0, max(2, size // 22))):
                    copy[rng.randrange(size)] = f"new{rng.random()}"
                rows.append(" ".join(copy))
    rows += ["Same words here", "same  words here ", "same words", None, "", " ", "one", "one"] + [" ".join(made_up(rng, 40)) for _ in range(40)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_shingles int, class string")
    for words in (4, 5):
        got = nd.near_duplicates(docs, words=words).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, words)


def test_repeated_and_null_ids(spark):
    text = "a text of a few words that two rows have"
    rows = [(7, text), (7, text), (7, "another text under the same id"), (None, text), (None, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("7", "7", True), ("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "None", True)]
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_large_group_of_near_copies(spark):
    """Copies too far apart to be linked don't meet in pairs, and no link is lost."""
    rng, base = random.Random(7), made_up(random.Random(8), 150)
    texts = []
    for _ in range(500):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([1, 3, 4, 5, 6, 7])):
            if rng.random() < 0.7:
                copy[at] = f"new{rng.random()}"
            else:
                copy[at] = f"some{rng.randrange(3)}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, 4)


def test_differing_texts_under_one_id(spark):
    rows = [(None, f"{' '.join(made_up(random.Random(1), 60))} copy {i}") for i in range(400)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 400 and {r.component_id for r in got} == {None}


def test_long_text(spark):
    words = made_up(random.Random(3), 500_000, 10**6)
    rows = [(1, " ".join(words)), (2, " ".join(words[:-9])), (3, " ".join(words[250_000:]))]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 3)}
    assert max(r.n_shingles for r in got) == len(plain_set(rows[0][1], 5))
