"""Documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as Parquet to the
shared checkpoint folder and read again as the next one's documents, so a lost executor never
sets the work back by more than one stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import jobs
from motorlens.llm.line_dedup import deduplicate_lines
from motorlens.llm.near_duplicates import near_duplicates
from motorlens.llm.packing import pack, token_pieces
from motorlens.llm.personal_data import redact
from motorlens.sources.sinks import materialize


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity reaches the line."""
    scored = jobs.toxicity_model(docs, spark, data_dir).score(docs, keep_text=True)
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts blocks of lines that an earlier document holds; a document of which nothing is left goes."""
    cut = deduplicate_lines(docs)
    left = (F.col("removed_lines") == 0) | (F.trim("text") != "")
    return with_lengths(cut.where(left).drop("removed_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    Rows equal in id and text share a key, and one of them stays. A text without words copies nothing.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_key", key)
    dropped = near_duplicates(keyed, id_col="_key", words=5, percent=80).where(~F.col("kept")).select("_key").distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    left = keyed.join(dropped, "_key", "left_anti").withColumn("_row", F.when(~has_words, F.monotonically_increasing_id()))
    return left.dropDuplicates(["_key", "_row"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return with_lengths(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in a training sequence."""
    pieces = token_pieces(docs, jobs.SEQUENCE_TOKENS, end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
