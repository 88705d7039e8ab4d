"""The corpus operators over the stored tables ``documents``, ``pages``,
``embeddings`` and ``labels``.  Each takes the session and the tables' folder."""

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.llm.byte_bpe import Codec
from windowtide.llm.near_duplicates import near_duplicate_groups
from windowtide.llm.packing import pack
from windowtide.llm.pivot_index import nearest_vectors
from windowtide.llm.quality import fit_quality, quality
from windowtide.llm.secret_scan import BASE_RULES, secret_spans
from windowtide.llm.sharding import shard_by_bytes
from windowtide.llm.top_scores import top_scores
from windowtide.llm.toxicity import fit_toxicity, toxicity
from windowtide.llm.url_rules import ALLOW, BLOCK, judge_urls
from windowtide.llm.vector_codes import vector_codes
from windowtide.llm.wrappers import main_text
from windowtide.session import ship_package
from windowtide.sources import tables
from windowtide.sources.sinks import work_dir, write_table

SHARDS = 16
# Bytes of a training sequence, and the separator after each document in it.
SEQUENCE_BYTES = 8192
SEPARATOR_BYTES = 1
# A document is toxic, or good, from these scores on.
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
# Which hosts and paths may be used; a rule is for its host and all subdomains.
URL_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
# Rows of a table that may be copied to every executor.
MOST_BROADCAST = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, for a job whose Python runs on the executors."""
    ship_package(spark)
    return tables.read_table(spark, data_dir, name)


def held_out():
    """Whether a document's label is kept from training, for measuring: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_bytes():
    """What a document takes up in a sequence; a null text is an empty one."""
    return F.octet_length(F.coalesce("text", F.lit(""))) + SEPARATOR_BYTES


def packed(docs: DataFrame) -> DataFrame:
    """Documents in training sequences; exact copies, and documents of one source, never share a sequence."""
    words = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    return pack(docs, packed_bytes(), F.col("source"), words, SEQUENCE_BYTES)


def documents_in_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 8,192 bytes; near-duplicates never share one."""
    docs = read_table(spark, data_dir, "documents")
    # Texts without words are copies of each other, though in no group.
    cluster = F.when(F.col("n_shingles") > 0, F.col("component_id").cast("string")).otherwise("")
    clusters = near_duplicate_groups(docs).groupBy("doc_id").agg(F.min(cluster).alias("cluster"))
    sizes = docs.select("doc_id", "source", packed_bytes().alias("size"))
    return pack(sizes.join(clusters, "doc_id", "left"), F.col("size"), F.col("source"), F.col("cluster"), SEQUENCE_BYTES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, and where all of them are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def of(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return docs.select("doc_id", *(of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    score = toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well written every document is, learned from the labels that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    score = quality(docs, fit_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 5 highest integer scores for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of both.

    ``ranks``: the vocabulary's rank file; by default the multilingual one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    codec = Codec(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = read_table(spark, data_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("of"))
    return tokens.select(
        "doc_id", (F.octet_length("of.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("of.ids", 256).alias("ids_sha256"), F.sha2("of.decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the smallest id of each is kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 8 bytes for every vector, what it loses, and what all vectors of the same label lose."""
    coded, codebooks = vector_codes(read_table(spark, data_dir, "embeddings"), keep=["label"])
    coded = write_table(coded, work_dir(spark, "vector-codes"))
    lost = write_table(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), work_dir(spark, "label-errors"))
    # Few labels go to every task, so that a frequent one doesn't meet in one.
    lost = F.broadcast(lost) if lost.count() <= MOST_BROADCAST else lost
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
