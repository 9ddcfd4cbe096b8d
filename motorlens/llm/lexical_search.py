"""Exact ranked search for the documents that share the most telling terms with a text.

Every document's score for a term depends on how often it has the term (tf) and on m, a normaliser
that grows with its length. Documents are laid out by m, so that those with equal m lie together
as a stratum. Within a stratum a term's postings go by tf, and the part of the score that tf and m
decide, the impact, is computed once for each tf. The greatest tf of each term bounds what any
document of the stratum can reach for an item; strata are visited from the highest bound down, and
an item skips those that can't reach its ten best so far.

Items are searched in blocks of ``BLOCK_ITEMS``; only terms of a block are indexed, so what a task
holds is bounded however many items there are. Scores are sums of integers below 2**53, which
doubles hold exactly.

Documents without terms are never found. A null document id comes last among equal scores; rows
with equal ids are documents of their own. Items without an id take no part; of several texts under
one id the least counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.words import slices, text_parts
from motorlens.sources.sinks import materialize

BLOCK_ITEMS, BLOCK_DOCUMENTS = 256, 512
NO_ID = np.iinfo(np.int64).max
# Letters and digits of ASCII and all bytes of other characters stay, in lower case; the rest parts terms.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and where each text's terms start and end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    folded = data.slice(at[0], at[-1] - at[0]).to_pybytes().translate(FOLDED) if at[-1] > at[0] else b""
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at - at[0]), pa.py_buffer(folded)])
    split = pc.ascii_split_whitespace(plain)
    flat = split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), before[split.offsets.to_numpy() - split.offsets[0].as_py()]


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``id``, ``n`` (all terms), and the numbers ``terms`` of those in ``vocabulary`` with their
    ``tf``, for ``docs(id, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.large_string())
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                texts = pc.fill_null(batch.column(1).slice(start, stop - start).cast(pa.large_string()), "")
                found = [terms_in(part) for part in (text_parts(texts) if len(texts) == 1 else [texts])]
                known = np.concatenate([pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy() for terms, _ in found]).astype(np.int64)
                ends = found[0][1] if len(texts) > 1 else np.array([0, len(known)])
                document = np.repeat(np.arange(len(texts)), np.diff(ends))
                hit = known >= 0
                both, tf = np.unique(document[hit] * len(vocabulary) + known[hit], return_counts=True)
                held = np.searchsorted(both, np.arange(len(texts) + 1) * len(vocabulary))
                lists = [pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(v.astype(np.int32))) for v in (both % max(1, len(vocabulary)), tf)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(np.diff(ends)), *lists], ["id", "n", "terms", "tf"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, tf array<int>")


class Weights:
    """The weight of each term for the items that hold it, an entry for each, in the order of terms."""

    def __init__(self, item_terms: list[list[int]], weights: list[int]):
        terms = np.array([t for each in item_terms for t in each], np.int64)
        order = np.argsort(terms, kind="stable")
        self.items, self.term = len(item_terms), terms[order]
        self.item = np.repeat(np.arange(len(item_terms)), [len(t) for t in item_terms])[order]
        self.weight = np.array(weights, float)[self.term]
        self.starts = np.searchsorted(self.term, np.arange(len(weights) + 1))

    def bounds(self, highest: np.ndarray) -> np.ndarray:
        """What each item can reach at most if no term's impact exceeds ``highest``."""
        return np.bincount(self.item, self.weight * highest[self.term], self.items)

    def table(self, terms: np.ndarray) -> np.ndarray:
        """Items by the given distinct terms."""
        held = self.starts[terms + 1] - self.starts[terms]
        column = np.repeat(np.arange(len(terms)), held)
        entry = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + np.repeat(self.starts[terms], held)
        table = np.zeros((self.items, len(terms)))
        table[self.item[entry], column] = self.weight[entry]
        return table


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items)
        self.scores, self.ids = [np.empty(0)] * items, [np.empty(0, np.int64)] * items

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least[item]
        scores, ids = np.concatenate([self.scores[item], scores[fit]]), np.concatenate([self.ids[item], ids[fit]])
        first = np.lexsort([ids, -scores])[: self.k]
        self.scores[item], self.ids[item] = scores[first], ids[first]
        if len(first) == self.k:
            self.least[item] = self.scores[item][-1]


class Stratum:
    """Documents with equal normaliser ``m``; their postings in the order of tf."""

    def __init__(self, m: int, ids: np.ndarray, document: np.ndarray, terms: np.ndarray, tf: np.ndarray, weights: Weights):
        order = np.argsort(tf, kind="stable")
        self.ids, self.document, self.terms = ids, document[order], terms[order]
        each, count = np.unique(tf, return_counts=True)
        each = each.astype(np.int64)
        self.impact = np.repeat((1_000_000_000 * each // (1000 * each + 8 * m)).astype(float), count)
        highest = np.zeros(len(weights.starts) - 1)
        highest[self.terms] = self.impact  # the last posting of a term has the greatest tf
        self.bounds = weights.bounds(highest)

    def search(self, weights: Weights, best: Best) -> None:
        """Scores all documents for every item that the bound leaves open."""
        items = np.flatnonzero(self.bounds >= best.least)
        if not len(items):
            return
        distinct, row = np.unique(self.terms, return_inverse=True)
        matrix = np.zeros((len(distinct), len(self.ids)))
        matrix[row, self.document] = self.impact
        scores = weights.table(distinct)[items] @ matrix
        for i in np.flatnonzero(scores.max(axis=1) >= best.least[items]):
            best.offer(int(items[i]), scores[i], self.ids)


def search_strata(laid_out: DataFrame, items: list, item_terms: list[list[int]], weights: list[int], k: int, item_type: str) -> DataFrame:
    """The best documents of each item that every task finds in its part of ``laid_out(id, m, terms, tf)``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, best = Weights(item_terms, weights), Best(len(items), k)
        for batch in batches:
            if not len(batch):
                continue
            ids, m = pc.fill_null(batch.column(0), NO_ID).to_numpy(), batch.column(1).to_numpy()
            at = batch.column(2).offsets.to_numpy() - batch.column(2).offsets[0].as_py()
            terms, tf = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            ends, start, strata = np.append(np.flatnonzero(np.diff(m)) + 1, len(m)), 0, []
            for end in ends:
                for a in range(start, end, BLOCK_DOCUMENTS):
                    b = min(a + BLOCK_DOCUMENTS, end)
                    document = np.repeat(np.arange(b - a), np.diff(at[a : b + 1]))
                    strata.append(Stratum(int(m[a]), ids[a:b], document, terms[at[a] : at[b]], tf[at[a] : at[b]], table))
                start = end
            for stratum in sorted(strata, key=lambda s: -s.bounds.max()):
                stratum.search(table, best)
        found = [(item, *pair) for item, ids, scores in zip(items, best.ids, best.scores, strict=True) for pair in zip(ids.tolist(), scores.tolist(), strict=True)]
        if found:
            item, doc, score = zip(*found, strict=True)
            columns = [pa.array(item), pa.array([None if d == NO_ID else d for d in doc], pa.int64()), pa.array([int(s) for s in score], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return laid_out.mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: ``item_id``, ``rank``,
    ``doc_id`` and ``score``; equal scores go to smaller document ids."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item")).agg(F.min(item_text_col).alias("text"))
    blocks = max(1, -(-asked.count() // BLOCK_ITEMS))
    item_type = asked.schema["item"].dataType.simpleString()
    found = None
    for block in range(blocks):
        some = sorted(asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect())
        terms = [sorted(set(terms_in(pa.array([r.text], pa.string()))[0].to_pylist())) for r in some]
        vocabulary = sorted(set().union(*terms))
        number = {term: i for i, term in enumerate(vocabulary)}
        counted = materialize(spark, count_terms(rows, vocabulary), "term_counts")
        documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]

        normaliser = F.expr(f"10 + cast({90 * documents} as decimal(28, 0)) * n div {max(1, length)}")
        strata = counted.where(F.size("terms") > 0).select("id", normaliser.alias("m"), "terms", "tf")
        laid_out = strata.repartitionByRange("m", F.xxhash64("id")).sortWithinPartitions("m")
        best = search_strata(laid_out, [r.item for r in some], [[number[t] for t in each] for each in terms], weights, k, item_type)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
