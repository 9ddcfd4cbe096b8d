"""Copied blocks go from the later document, one copy of every line stays."""

import random

from motorlens.llm.line_dedup import common_run_lengths, deduplicate_lines, patience_diff


def line(n):
    return f"line {n} has enough words to be a rare one"


def deduplicated(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, removed_lines string")
    return sorted(((r.doc_id, r.text, r.removed_lines) for r in deduplicate_lines(docs).collect()), key=str)


def test_alignment_is_a_common_order():
    rng = random.Random(1)
    for _ in range(500):
        x, y = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        got = patience_diff(x, y)
        assert all(x[i] == y[j] for i, j in got)
        assert all(a < c and b < d for (a, b), (c, d) in zip(got, got[1:]))
        assert patience_diff(x, x) == [(i, i) for i in range(len(x))]
    assert patience_diff([1, 2, 3, 4, 5], [9, 2, 3, 8, 5, 1]) == [(1, 1), (2, 2), (4, 4)]


def test_blocks_go_from_later_documents(spark):
    a, b, c, d, e = map(line, "abcde")
    rows = [
        (1, f"{a}\nshort\n{b}\n{c}"), (2, f"{d}\n{a}\nshort\n{b}\nown line"), (3, f"{a}\nshort\n{b}\n{c}"), (4, "short"), (5, "short\nRead more"),
        (6, None), (7, ""), (8, f"{e}\n{e}"), (8, f"{e}\n{e}"), (None, c), (9, f" {d} \n"),
    ]
    assert deduplicated(spark, rows) == sorted([
        (1, f"{a}\nshort\n{b}", 1), (2, f"{d}\nown line", 3), (3, "", 4), (4, "short", 0), (5, "short\nRead more", 0),
        (6, None, 0), (7, "", 0), (8, f"{e}\n{e}", 0), (8, f"{e}\n{e}", 0), (None, c, 0), (9, "", 1),
    ], key=str)
    assert deduplicated(spark, []) == []


def test_longest_common_runs():
    rng = random.Random(4)
    for _ in range(500):
        x, y = ([rng.randrange(4) for _ in range(rng.randrange(15))] for _ in range(2))
        held = {tuple(y[i:j]) for i in range(len(y) + 1) for j in range(i, len(y) + 1)}
        assert list(common_run_lengths(x, y)) == [max(n for n in range(i + 1) if tuple(x[i - n : i]) in held) for i in range(1, len(x) + 1)]


def test_repeated_and_reordered_passages_go(spark):
    a, b, c, d = map(line, "abcd")
    rows = [(1, f"{a}\n{b}\nmiddle\n{c}\n{d}\n{d}"), (2, f"{c}\n{d}\nown\n{a}\n{b}\nmiddle"), (3, f"own\n{a}\nhere\n{a}\nthere\n{d}\n{d}\n{d}")]
    assert deduplicated(spark, rows) == [(1, rows[0][1], 0), (2, "own", 5), (3, "own\nhere\nthere", 5)]


def test_passages_of_short_lines_go(spark):
    verse, song = "the rain falls\n\non the roof\nand on me", "春眠不觉晓\n处处闻啼鸟"
    rows = [(1, f"first\n{verse}\nend"), (2, f"{verse}\nsecond"), (3, f"a\n{song}"), (4, f"{song}\nb"), (5, "on the roof\nand on me\nc"), (6, "\n" * 20), (7, "\n" * 20 + "d")]
    left = [(1, rows[0][1], 0), (2, "second", 4), (3, rows[2][1], 0), (4, "b", 2), *((i, t, 0) for i, t in rows[4:])]
    assert deduplicated(spark, rows) == left


def test_one_copy_of_every_line_stays(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(line(rng.randrange(60)) for _ in range(rng.randrange(1, 8)))) for i in range(150)]
    before = {x for _, t in rows for x in t.split("\n")}
    after = deduplicated(spark, rows)
    assert {x for _, t, _ in after for x in t.split("\n")} - {""} == before
    assert sum(n for _, _, n in after) > 300


def test_other_line_ends_and_blanks(spark):
    a, b = line("a"), line("b")
    rows = [(1, f"{a}\n{b}\nend"), (2, f"{a}\r\n{b}\r\nown\r"), (3, f"{a}\t\n" + b.replace(" ", "\t")), (4, "4")]
    assert deduplicated(spark, rows) == [(1, rows[0][1], 0), (2, "own\r", 2), (3, "", 2), (4, "4", 0)]


def test_very_long_texts(spark):
    lines = [line(i) for i in range(60_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(x for i, x in enumerate(lines) for x in ([x, "own"] if i % 2 else [x])))]
    assert deduplicated(spark, rows) == [(1, rows[0][1], 0), (2, "\n".join(["own"] * 30_000), 60_000)]
