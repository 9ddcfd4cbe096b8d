"""Near-duplicate documents through a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has 40 symbols of 16 bits, each a
minimum under its own hash; two documents differ in a symbol about as often as their sets
differ. The signature is split into 8 chunks of 5 symbols, and the allowed error of one symbol
a chunk is enumerated: each chunk gives 5 keys, one with each symbol left out. By the pigeonhole
principle two documents that differ in at most ``GUARANTEED`` = 15 symbols share a key, and
nearly all others with a similarity of 0.8 do too (all but about 2 in 100,000).

Only confirmed pairs link documents: the shingle sets of both are compared in full.

No group of copies is ever expanded into all its pairs:

1. Documents with equal sets become one class, with one representative.
2. Of the classes that share keys, those with more than a fifth of their shingles in no other
   class can't have a link and drop out.
3. In each group that shares a key, every class is compared with one pivot, a different one for
   each chunk. That joins nearly everything which belongs together.
4. What remains are pairs of classes that share a key, and so a pivot, but lie in different
   components. Each class is described by the shingles in which it differs from the pivot. Two
   sets that may be linked must have some of these differences in common, and how many at least
   follows from their sizes. So classes meet only where one of their rarest differences is the
   same, and those whose differences are too much their own drop out before that.

Rows: a text without words has an empty set and links with nothing. Repeated rows and repeated
ids are documents of their own; component ids are the smallest ids, nulls aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.words import slices, text_parts
from motorlens.operators.graph import linked_components
from motorlens.sources.sinks import materialize

CHUNKS, CHUNK_SYMBOLS = 8, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
GUARANTEED = 2 * CHUNKS - 1
SLICE_SHINGLES = 1 << 16
FACTORS = np.random.default_rng(40).integers(0, 1 << 63, (3, SYMBOLS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, in lower-case ASCII letters, and where each text's start and end."""
    split = pc.ascii_split_whitespace(texts)
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    coded = split.flatten().dictionary_encode()
    distinct = pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
    codes = coded.indices.to_numpy()
    hashes, real = hashes[codes], real[codes] if len(codes) else np.empty(0, bool)
    bounds = np.concatenate([[0], np.cumsum(real)])[bounds]  # white space at an end gives empty words
    return hashes[real], bounds


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every run of ``words`` words. Fewer words count as one run."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 1:  # perhaps a very long one
        hashes = np.concatenate([word_hashes(part)[0] for part in text_parts(texts)])
        bounds = np.array([0, len(hashes)])
    else:
        hashes, bounds = word_hashes(texts)
    runs = hashes[: max(0, len(hashes) - words + 1)].copy()
    for i in range(1, words):
        runs = mixed(runs + np.uint64(i)) + hashes[i : i + len(runs)]
    runs, found = mixed(runs), []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            found.append(np.unique(runs[start : end - words + 1]))
        elif end > start:
            short = np.uint64(end - start)
            for h in hashes[start:end, None]:
                short = mixed(h + short)
            found.append(short.astype(np.uint64))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """40 symbols of 16 bits."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), SLICE_SHINGLES):
        some = shingles[at : at + SLICE_SHINGLES]
        for i in range(SYMBOLS):
            lowest[i] = min(lowest[i], ((some ^ FACTORS[0][i]) * FACTORS[1][i]).min())
    return (lowest * FACTORS[2]) >> np.uint64(48)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For each chunk and each symbol left out, the other four packed into 64 bits."""
    chunks = symbols.reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = np.zeros((CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for left_out in range(CHUNK_SYMBOLS):
        for i in range(CHUNK_SYMBOLS):
            if i != left_out:
                keys[:, left_out] = keys[:, left_out] << np.uint64(16) | chunks[:, i]
    return keys.reshape(-1)


def fingerprint(shingles: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def with_signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles``, ``class`` (the same for equal sets) and ``symbols`` of
    ``docs(id, text, text_hash)``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, stop - start), words)
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s).astype(np.int32) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ]
                own = [batch.column(i).slice(start, stop - start) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*own, *columns], ["id", "text_hash", "n_shingles", "class", "symbols"])

    return docs.mapInArrow(sign, f"id {id_type}, text_hash long, n_shingles long, class binary, symbols array<int>")


def class_sets(docs: DataFrame, words: int) -> DataFrame:
    """``class`` and ``shingles`` (array<long>) of ``docs(class, text)``, for rows whose text has the
    set that the class stands for."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, stop - start), words)
                meant = batch.column(0).slice(start, stop - start).to_pylist()
                both = [(c, s.view(np.int64)) for c, s in zip(meant, sets, strict=True) if fingerprint(s) == c]
                columns = [pa.array([c for c, _ in both], pa.binary()), pa.array([s for _, s in both], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["class", "shingles"])

    return docs.mapInArrow(gather, "class binary, shingles array<long>")


def keys_in(symbols: str) -> Column:
    """The 40 keys of a signature."""

    @F.pandas_udf("array<long>")
    def keys(each: pd.Series) -> pd.Series:
        return each.map(lambda s: chunk_keys(np.asarray(s, np.uint64)).view(np.int64))

    return keys(symbols)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have at least ``percent`` % of their union in common."""
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def across_components(keys: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes that share a key, lie in different components and may be linked.

    ``keys`` holds ``slot``, ``key``, ``class`` and the ``pivot`` that all classes of the key were
    compared with. With x and y as the sets, p as the pivot's and d() as the number of shingles in
    which a set differs from p, x and y differ in d(x) + d(y) - 2 * (differences both have)
    shingles, and a link allows (|x| + |y|) * ``allowed``. At least one of the two isn't linked to
    p, or they would lie in one component. The bounds below follow from that.
    """
    allowed = (100 - percent) / (100 + percent)
    slack = 1e-6
    placed = keys.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))
    split = placed.groupBy("slot", "key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    members = placed.join(split, ["slot", "key"], "left_semi").where("class != pivot").select("pivot", "class", "label").distinct()

    x, p = sets.select("class", F.col("shingles").alias("x")), sets.select(F.col("class").alias("pivot"), F.col("shingles").alias("p"))
    differing = members.join(x, "class").join(p, "pivot").select(
        "pivot", "class", "label", F.size("x").alias("size"), F.size("p").alias("pivot_size"),
        F.concat(F.array_except("x", "p"), F.array_except("p", "x")).alias("differences"),
    )
    differing = materialize(keys.sparkSession, differing, "differences")
    each = differing.select("pivot", "class", F.explode("differences").alias("difference"))
    common = each.groupBy("pivot", "difference").agg(F.count("*").alias("n")).where("n > 1")
    rarest = each.join(common, ["pivot", "difference"]).groupBy("pivot", "class").agg(
        F.sort_array(F.collect_list(F.struct("n", "difference"))).alias("common")
    )
    d, d_common, size = F.size("differences"), F.size("common"), F.col("size")
    needed = F.greatest(F.lit(1), F.ceil(d - size * ((100 - percent) / percent) - slack))
    described = (
        differing.join(rarest, ["pivot", "class"])
        .select(
            "pivot", "class", "label", "size", d.alias("d"), d_common.alias("d_common"),
            (d > allowed * (size + F.col("pivot_size")) + slack).alias("apart"),
            # Whether a class that isn't linked to the pivot can be near enough.
            (2 * d_common - d > allowed * (F.col("pivot_size") - size) - slack).alias("reachable"),
            F.slice("common", F.lit(1), F.greatest(F.lit(0), d_common - needed + 1).cast("int")).alias("rarest"),
        )
        .where("apart OR reachable")
    )
    described = materialize(keys.sparkSession, described.withColumn("difference", F.explode("rarest.difference")).drop("rarest"), "rarest_differences")
    o, s = described.where("reachable").alias("o"), described.alias("s")
    least_shared = (F.col("o.d") + F.col("s.d") - allowed * (F.col("o.size") + F.col("s.size"))) / 2 - slack
    pairs = o.join(
        s,
        (F.col("o.pivot") == F.col("s.pivot")) & (F.col("o.difference") == F.col("s.difference")) & (F.col("o.label") != F.col("s.label"))
        & (F.col("o.apart") | F.col("s.apart")) & (~F.col("s.reachable") | (F.col("o.class") < F.col("s.class")))
        & (F.least("o.d_common", "s.d_common") >= least_shared),
    )
    return pairs.select(F.least("o.class", "s.class").alias("a"), F.greatest("o.class", "s.class").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a similarity of at least ``percent`` % of their shingles.

    Returns a row for each row of ``docs``: the id column, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (the id is the component's).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    signed = materialize(spark, with_signatures(rows, words), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("id").alias("first"), F.first("symbols").alias("symbols"), F.min(F.struct("id", "text_hash")).alias("held_by")
    )
    classes = materialize(spark, classes, "signature_classes")

    keys = classes.select("class", F.posexplode(keys_in("symbols")).alias("slot", "key"))
    shared = keys.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1").select("slot", "key")
    keys = materialize(spark, keys.join(shared, ["slot", "key"]), "shared_keys")

    # Texts of one document for each class that shares a key; several texts may bear one id.
    holders = classes.join(keys.select("class").distinct(), "class", "left_semi").select("class", "held_by.*")
    same = rows["id"].eqNullSafe(holders["id"]) & (rows["text_hash"] == holders["text_hash"])
    texts = rows.join(holders, same).select("class", "text")
    sets = materialize(spark, class_sets(texts, words).dropDuplicates(["class"]), "shingle_sets")
    alone = (
        sets.select("class", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("class").alias("class")).where("n = 1").groupBy("class").agg(F.count("*").alias("alone"))
    )
    counted = sets.join(alone, "class", "left").select("class", "shingles", (F.size("shingles") - F.coalesce("alone", F.lit(0))).alias("shared"))
    sets = materialize(spark, counted.where(100 * F.col("shared") >= percent * F.size("shingles")), "linkable_sets")
    own = (1 - F.col("shared") / F.size("shingles")).alias("own")
    keys = materialize(spark, keys.join(sets.select("class", own), "class"), "linkable_keys")

    # The pivot is a class with as few shingles of its own as can be, which lies amid the others.
    chunk = (F.col("slot") / CHUNK_SYMBOLS).cast("int")
    pivots = keys.groupBy("slot", "key").agg(F.min(F.struct("own", F.xxhash64(chunk, "class"), "class"))["class"].alias("pivot"))
    keys = materialize(spark, keys.join(pivots, ["slot", "key"]).drop("own"), "pivot_keys")
    pairs = keys.where("class != pivot").select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b")).distinct()
    links = materialize(spark, confirmed(pairs, sets, percent), "pivot_links")

    pairs = across_components(keys, sets, linked_components(links), percent)
    links = materialize(spark, links.unionByName(confirmed(pairs, sets, percent)), "links")

    components = linked_components(links).withColumnRenamed("node", "class")
    components = components.join(classes.select("class", "first"), "class")
    smallest = components.groupBy("label").agg(F.min("first").alias("component_id"))
    linked = components.join(smallest, "label").select("class", "component_id")
    of_class = classes.select("class", "first").join(linked, "class", "left").select("class", F.coalesce("component_id", "first").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return signed.join(of_class, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )

