"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The lexicon is learned: words, and word beginnings for words with many endings, that labelled
toxic documents use far more often than others. Features are densities of lexicon words, how
many of them stand near a second-person pronoun, capitals, punctuation and words with signs or
digits inside (obfuscation). Trees turn them into a margin, and isotonic regression on rows the
trees never saw turns the margin into a probability.

A labelled document's own label would leak into its features through the lexicon, so for
training its own count is taken out of every word first.

The model is fitted on at most ``sample_docs`` labelled documents; scoring covers every row. A
null or empty text has all features at zero and is scored like any other. Without labels of
both classes every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from motorlens.llm.words import slices
from motorlens.sources.sinks import materialize

FEATURES = ("lexicon_density", "lexicon_hits", "strongest", "second_person", "near_second_person", "capitals", "punctuation", "obfuscation")
SECOND_PERSON = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine sie ihr euch tú ti usted ustedes vosotros tus su sus".split()
)
WORD = re.compile(r"\w+")
SIGNS_INSIDE = re.compile(r"[^\W\d_][\d*@$!#%&_]+[^\W\d_]")
NEAR = 5
STEMS = (4, 5)


def terms(chunk: str) -> list[str]:
    """Lexicon entries that a blank-separated piece of text can match."""
    found = []
    for word in WORD.findall(chunk.lower()):
        found.append(word)
        found += [f"{word[:n]}*" for n in STEMS if len(word) > n]
    return found


def log_odds(toxic, clean, n_toxic: int, n_clean: int):
    """How much likelier a toxic document holds a term, as a logarithm, with half a document added."""
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def learn_lexicon(labelled: DataFrame, n_toxic: int, n_clean: int, most_terms: int, least_documents: int = 3) -> dict[str, tuple[float, float, float]]:
    """Log odds of the strongest terms: as counted, without one toxic and without one clean document."""

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = sorted({t for chunk in set((text or "").split()) for t in terms(chunk)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["term", "toxic"])

    counts = (
        labelled.select("text", "toxic").mapInArrow(distinct_terms, "term string, toxic int")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") >= least_documents)
        .withColumn("odds", F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1)))
        .where("odds > 1").orderBy(F.desc("odds"), "term").limit(most_terms).toPandas()
    )
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    weights = [log_odds(toxic, clean, n_toxic, n_clean), log_odds(toxic - 1, clean, n_toxic - 1, n_clean), log_odds(toxic, np.maximum(clean - 1, 0), n_toxic, n_clean - 1)]
    return dict(zip(counts["term"], zip(*(np.maximum(w, 0).tolist() for w in weights), strict=True), strict=True))


def chunk_values(chunk: str, lexicon: dict[str, tuple[float, float, float]]) -> tuple[float, ...]:
    """Weights in the three lexicon versions, then second person, capitals, punctuation, obfuscation."""
    hits = [lexicon[t] for t in terms(chunk) if t in lexicon]
    weights = map(max, zip(*hits, strict=True)) if hits else (0.0, 0.0, 0.0)
    letters = chunk.strip(".,;:!?\"'()")
    return (*weights, letters.lower() in SECOND_PERSON, len(letters) > 1 and letters.isupper(), sum(c in "!?*#$%&" for c in chunk), bool(SIGNS_INSIDE.search(chunk)))


def text_features(texts: pa.Array, labels: np.ndarray, lexicon: dict) -> np.ndarray:
    """A row of FEATURES for each text. ``labels``: 1 or 0 for training rows, -1 for others."""
    chunks = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
    coded = chunks.flatten().dictionary_encode()
    values = np.array([chunk_values(c, lexicon) for c in coded.dictionary.to_numpy(zero_copy_only=False)], float).reshape(-1, 7)
    values = values[coded.indices.to_numpy()]
    size = np.diff(bounds)
    doc = np.repeat(np.arange(len(size)), size)
    weight = values[np.arange(len(doc)), np.select([labels == 1, labels == 0], [1, 2], 0)[doc]]
    you = np.concatenate([[0], np.cumsum(values[:, 3])])
    at = np.arange(len(doc))
    near = you[np.minimum(at + NEAR + 1, bounds[1:][doc])] - you[np.maximum(at - NEAR, bounds[:-1][doc])] > 0

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, len(size))

    hit = weight > 1
    strongest = np.zeros(len(size))
    np.maximum.at(strongest, doc[hit], weight[hit])
    share = 100 / np.maximum(size, 1)
    return np.stack([
        total(weight * hit) * share, total(hit), strongest, total(values[:, 3]) * share, total(hit & near),
        total(values[:, 4]) * share, total(values[:, 5]) * share, total(values[:, 6]) * share,
    ], axis=1)


def with_features(docs: DataFrame, lexicon, text_col: str, label_col: str | None = None) -> DataFrame:
    """``docs`` with its text column replaced by the FEATURES. ``lexicon`` is a broadcast."""
    kept = [f for f in docs.schema if f.name != text_col]
    names = [*(f.name for f in kept), *FEATURES]
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text_col))
    at = [f.name for f in kept].index(label_col) if label_col else None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(len(kept))):
                part = batch.slice(start, stop - start)
                labels = np.full(len(part), -1) if at is None else part.column(at).to_numpy(zero_copy_only=False)
                found = text_features(part.column(len(kept)), labels, lexicon.value)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(x) for x in found.T)], names)

    return rows.mapInArrow(measure, StructType([*kept, *(StructField(name, DoubleType()) for name in FEATURES)]))


@dataclass
class ToxicityModel:
    lexicon: object
    trees: object
    calibration: object
    prior: float

    def score(self, docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
        """``docs`` with ``score`` from 0 to 1; a column of that name is replaced. The text itself
        stays only on request."""
        kept = [c for c in docs.columns if c.lower() != "score" and (keep_text or c != text_col)]
        rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(text_col).alias("_text"))
        if self.trees is None:
            return rows.select("_row.*", F.lit(self.prior).alias("score"))
        measured = margins(self.trees, with_features(rows, self.lexicon, "_text"))
        # A little of the margin keeps the trees' order within the steps of the calibration.
        ordered = 0.99 * F.col("score") + 0.01 * F.col("margin")
        return self.calibration.transform(measured).select("_row.*", F.least(F.greatest(ordered, F.lit(0.0)), F.lit(1.0)).alias("score"))


def margins(trees, measured: DataFrame) -> DataFrame:
    """Adds ``margin``, the trees' probability before calibration."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured)
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, most_terms: int = 5_000, rounds: int = 20) -> ToxicityModel:
    """Fits on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks with 0 or 1.

    Up to ``sample_docs`` ids are drawn from the labels by their hash, and only their texts are
    fetched. Null ids take no part; of repeated ids the highest label and the least text count.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) AND doc_id IS NOT NULL")
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    drawn = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    drawn = materialize(spark, drawn, "toxicity_sample")
    n, n_toxic = drawn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel(None, None, None, float(n_toxic) / max(n, 1))
    spread = drawn.repartition(F.xxhash64("doc_id"))
    lexicon = spark.sparkContext.broadcast(learn_lexicon(spread, n_toxic, n - n_toxic, most_terms))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    measured = materialize(spark, with_features(spread, lexicon, "text", "toxic").withColumn("calibrates", fold).coalesce(4), "toxicity_features")

    def both(part: DataFrame) -> bool:
        return part.select("toxic").distinct().count() == 2

    if not (both(measured.where("calibrates")) and both(measured.where("not calibrates"))):
        measured = measured.withColumn("calibrates", F.lit(None).cast("boolean"))  # too few rows to set some aside
    learns, calibrates = F.coalesce(~measured["calibrates"], F.lit(True)), F.coalesce(measured["calibrates"], F.lit(True))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured)
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=rounds, stepSize=0.2, seed=7).fit(rows.where(learns))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
        margins(trees, measured.where(calibrates)).withColumn("toxic", F.col("toxic").cast("double"))
    )
    return ToxicityModel(lexicon, trees, calibration, n_toxic / n)


def held_out(doc_id: str | Column) -> Column:
    """Rows whose labels no model may learn: a third of all, by the checksum of the id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
