"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` over whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import bpe, inner_products, lexical_search, line_dedup, mixing, near_duplicates, neighbours, packing, toxicity, url_filter, whitening
from motorlens.llm import personal_data as pii
from motorlens.llm import token_files as files
from motorlens.sources.sinks import materialize

SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.7
SOURCE_WEIGHTS, MOST_COPIES = (5, 2, 1), 3

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; counts and digests tell whether two runs agree."""
    coded = bpe.encode_texts(read(spark, data_dir, "documents"), decode=True)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.sha256_of_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page by the crawl's allow and block rules."""
    return url_filter.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of each base kind and all spans."""
    found = pii.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def spans_of(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(spans_of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(written(spans_of(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("pii")).alias("spans"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to files of byte planes and describes what they hold."""
    folder = files.token_folder(spark)
    manifest = files.write_token_files(read(spark, data_dir, "documents"), folder, end_id=1)
    return files.read_token_files(manifest, folder).select("doc_id", "start", id_count("ids"), F.crc32("ids").alias("ids_crc32"))


def id_count(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long").alias("n_tokens")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def toxicity_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learns from the labelled documents outside the held-out third."""
    return toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~toxicity.held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it passes the line of 0.7."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(docs, spark, data_dir).score(docs)
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=4, percent=80)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    return line_dedup.deduplicate_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings by cosine for every fiftieth vector."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten greatest integer inner products for every hundredth vector."""
    return inner_products.top_inner_products(read(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of sources weighed 5, 2, 1 and so on."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = materialize(spark, docs, "document_sizes")
    sizes = {r.source: r.size for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.capped_targets(sizes, {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(named)}, MOST_COPIES)
    mixed = mixing.mix(docs.withColumn("sources", F.array("source")), targets, "sources", "size", MOST_COPIES)
    of_source = spark.createDataFrame([(s, sizes[s], targets[s]) for s in named], "named string, source_size long, target double")
    return mixed.join(of_source, F.col("source").eqNullSafe(F.col("named")), "left").select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"), components=4)
