"""Line deduplication by pairwise alignment.

Documents overlap where they share rare runs. A run of lines is rare by what it says, not by its
count: ``RARE_WORDS`` words or more are hardly written twice by chance, so a passage that a third
of all documents copied still brings them together, while "Read more" never does. A long line is
a run of its own; short lines (verse, lists, code) reach the limit together. In scripts without
blanks between words every character counts as one. Every document is paired with the earliest
holder of each of its rare runs. That is at most one pair for each run, however many documents
hold it.

Each pair is aligned by patience diff: lines that occur once in both documents are put in the
longest common order, and from there equal neighbours join them. An aligned block with a rare
run in it is deleted from the later document. Passages that are repeated or stand in another order
escape such an alignment. If any rare run that both share is left, every block of lines that the
earlier document holds anywhere is deleted too. The earliest holder of a run is never the later
one, so one copy of everything stays.

Later means a greater id; among rows of one id the text's hash decides, and null ids come first.
Rows equal in id and text count as one document. Null texts stay null, a text whose lines all go
becomes empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from motorlens.sources.sinks import materialize

# The last four bits of a line's hash hold its number of words, up to this limit.
RARE_WORDS, WORD_BITS = 8, 4
WORDS = (1 << WORD_BITS) - 1
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def common_order(x: list[int], y: list[int], x_at: int, x_end: int, y_at: int, y_end: int) -> list[tuple[int, int]]:
    """Lines that occur once in both ranges, in the longest order that both have."""
    once_x, once_y = Counter(x[x_at:x_end]), Counter(y[y_at:y_end])
    place = {line: j for j, line in enumerate(y[y_at:y_end], y_at) if once_y[line] == 1}
    pairs = [(i, place[line]) for i, line in enumerate(x[x_at:x_end], x_at) if once_x[line] == 1 and line in place]
    tops, ends, before = [], [], []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        tops[at : at + 1], ends[at : at + 1] = [j], [k]
        before.append(ends[at - 1] if at else -1)
    order, k = [], ends[-1] if ends else -1
    while k >= 0:
        order.append(pairs[k])
        k = before[k]
    return order[::-1]


def patience_diff(x: list[int], y: list[int]) -> list[tuple[int, int]]:
    """Positions of aligned equal lines in both lists, ascending."""
    aligned, ranges = [], [(0, len(x), 0, len(y))]
    while ranges:
        x_at, x_end, y_at, y_end = ranges.pop()
        while x_at < x_end and y_at < y_end and x[x_at] == y[y_at]:
            aligned.append((x_at, y_at))
            x_at, y_at = x_at + 1, y_at + 1
        while x_at < x_end and y_at < y_end and x[x_end - 1] == y[y_end - 1]:
            x_end, y_end = x_end - 1, y_end - 1
            aligned.append((x_end, y_end))
        order = common_order(x, y, x_at, x_end, y_at, y_end)
        for i, j in order:
            aligned.append((i, j))
            ranges.append((x_at, i, y_at, j))
            x_at, y_at = i + 1, j + 1
        if order:
            ranges.append((x_at, x_end, y_at, y_end))
    return sorted(aligned)


def rare_runs(lines: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, end and hash of each rare line, and of the shortest rare run from each other line on
    that has no rare line in it."""
    end = words = 0
    for start, line in enumerate(lines):
        if end <= start:
            end, words = start, 0
        own = line & WORDS
        if own >= RARE_WORDS:
            yield start, start + 1, line
        elif own:
            while words < RARE_WORDS and end < len(lines) and lines[end] & WORDS < RARE_WORDS:
                words += lines[end] & WORDS
                end += 1
            if words >= RARE_WORDS:
                yield start, end, hash(tuple(lines[start:end]))
            words -= own


def common_run_lengths(x: list[int], y: list[int]) -> Iterator[int]:
    """For each line of ``x``, the length of the longest run ending there that ``y`` holds anywhere.

    A suffix automaton of ``y`` finds them in one pass, however often lines are repeated.
    """
    follow, shorter, longest, last = [{}], [-1], [0], 0
    for line in y:
        new, state = len(follow), last
        follow.append({})
        shorter.append(0)
        longest.append(longest[last] + 1)
        while state >= 0 and line not in follow[state]:
            follow[state][line] = new
            state = shorter[state]
        if state >= 0:
            target = follow[state][line]
            if longest[target] > longest[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                shorter.append(shorter[target])
                longest.append(longest[state] + 1)
                shorter[target] = copy
                while state >= 0 and follow[state].get(line) == target:
                    follow[state][line] = copy
                    state = shorter[state]
                target = copy
            shorter[new] = target
        last = new
    state = length = 0
    for line in x:
        while state and line not in follow[state]:
            state = shorter[state]
            length = longest[state]
        if line in follow[state]:
            state, length = follow[state][line], length + 1
        yield length


def copied_lines(later: list[int], earlier: list[int]) -> list[int]:
    """Positions in ``later`` of blocks that hold a rare run and that ``earlier`` has too."""
    before = [0, *accumulate(line & WORDS for line in later)]
    found, start, last = set(), 0, None
    for i, j in [*patience_diff(later, earlier), (-1, -1)]:
        if last != (i - 1, j - 1):
            if last and before[last[0] + 1] - before[start] >= RARE_WORDS:
                found.update(range(start, last[0] + 1))
            start = i
        last = (i, j)
    held = {run for _, _, run in rare_runs(earlier)}
    if any(run in held and not found.issuperset(range(start, end)) for start, end, run in rare_runs(later)):
        done = 0
        for end, length in enumerate(common_run_lengths(later, earlier), 1):
            if before[end] - before[end - length] >= RARE_WORDS:
                found.update(range(max(done, end - length), end))
                done = end
    return sorted(found)


def line_hashes(text: Column) -> Column:
    """A hash for each line without blanks at its ends, with its number of words in the last bits.
    Tabs and carriage returns count as blanks."""

    def of(line: Column) -> Column:
        blanks = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
        # Only short lines with characters of three bytes need the slower count.
        unspaced = F.when(F.octet_length(line) > F.length(line) + 1, F.length(line) - F.length(F.regexp_replace(line, UNSPACED, ""))).otherwise(1)
        short = F.least(blanks + F.greatest(unspaced, F.lit(1)), F.lit(RARE_WORDS))
        words = F.when(line == "", 0).when(blanks + 1 >= RARE_WORDS, RARE_WORDS).otherwise(short)
        return F.shiftleft(F.shiftrightunsigned(F.xxhash64(line), WORD_BITS), WORD_BITS) + words

    blanked = F.translate(text, "\t\r\x0b\x0c", "    ")
    return F.transform(F.transform(F.split(blanked, "\n", -1), lambda line: F.trim(line)), of)


def without_lines(lines: str, positions: str) -> Column:
    """The lines but for those at the given positions (from 0, ascending), as a text: what lies
    between two positions is taken as a whole."""
    before = F.concat(F.array(F.lit(-1)), positions)
    after = F.concat(F.col(positions), F.array(F.size(lines)))
    return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")


@F.pandas_udf(ArrayType(LongType()))
def run_hashes(lines: pd.Series) -> pd.Series:
    return pd.Series([list({run for _, _, run in rare_runs(each.tolist())}) for each in lines], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def aligned_lines(later: pd.Series, earlier: pd.Series) -> pd.Series:
    return pd.Series([copied_lines(a.tolist(), b.tolist()) for a, b in zip(later, earlier, strict=True)], dtype=object)


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with copied blocks cut out of ``text_col``, and ``removed_lines`` (int), how many
    lines went. A column of that name is replaced."""
    kept = [c for c in docs.columns if c.lower() != "removed_lines"]
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    hashed = docs.where(F.col(text_col).isNotNull()).select(key.alias("doc"), line_hashes(F.col(text_col)).alias("lines"))
    hashed = materialize(docs.sparkSession, hashed.withColumn("runs", run_hashes("lines")), "line_hashes")
    rare = hashed.select("doc", F.explode("runs").alias("run"))
    holders = rare.groupBy("run").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest != latest")
    # Written first, so that both sides of the join are plain shuffles: Spark can split a run that very many documents hold.
    holders = materialize(docs.sparkSession, holders.select("run", "earliest"), "rare_runs")
    pairs = rare.join(holders, "run").where("doc != earliest").select("doc", "earliest").distinct()
    # Rows equal in id and text have equal lines.
    sequences = hashed.drop("runs").join(pairs.select("doc").union(pairs.select("earliest")).distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    both = pairs.join(sequences, "doc").join(sequences.select(F.col("doc").alias("earliest"), F.col("lines").alias("earlier")), "earliest")
    copied = both.select("doc", aligned_lines("lines", "earlier").alias("copied")).where(F.size("copied") > 0)
    copied = copied.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("copied")))).alias("_copied"))

    joined = docs.select(*(F.col(f"`{c}`") for c in kept), key.alias("_doc")).join(copied.withColumnRenamed("doc", "_doc"), "_doc", "left")
    joined = joined.withColumn("_lines", F.when(F.col("_copied").isNotNull(), F.split(text_col, "\n", -1)))
    text = F.when(F.col("_copied").isNull(), F.col(text_col)).otherwise(without_lines("_lines", "_copied"))
    return joined.select(
        *(text.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept), F.coalesce(F.size("_copied"), F.lit(0)).alias("removed_lines")
    )
