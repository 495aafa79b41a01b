"""The operators of this package applied to whole tables.

Each job takes the session and the folder of tables and returns one row per
document (or piece, or search hit) with its results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.llm.byte_bpe import fingerprint_documents
from sales_mart.llm.decontamination import find_contamination
from sales_mart.llm.jaccard_join import near_duplicates
from sales_mart.llm.language_id import identify_languages, labelled_samples
from sales_mart.llm.ngram_lm import score_corpus
from sales_mart.llm.packing import pack_documents
from sales_mart.llm.personal_data import BASE_KINDS, find_personal_data
from sales_mart.llm.quality_rules import judge_documents
from sales_mart.llm.secret_scan import BASE_RULES, find_secrets
from sales_mart.llm.sharding import assign_shards
from sales_mart.llm.texts import span_text
from sales_mart.llm.vector_search import top_products

SHARDS = 16
# How the vocabulary files of ranked byte sequences split a text before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is of the fold that is never learned from; a null id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def _counts(spans: Column, names: list[str]) -> list[Column]:
    """A column ``n_<name>`` per kind: how many spans are of that kind."""
    return [F.size(F.filter(spans, lambda s: s["kind"] == n)).cast("long").alias(f"n_{n}") for n in names]


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, all spans, and a digest of the basic kinds' spans."""
    kinds = [rule.kind for rule in BASE_RULES]
    found = find_secrets(_documents(spark, tables_dir))
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc.doc_id",
        *_counts(F.col("secrets"), kinds),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of the basic kinds' spans."""
    kinds = [kind.name for kind in BASE_KINDS]
    found = find_personal_data(_documents(spark, tables_dir))
    base = F.filter("findings", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc.doc_id",
        *_counts(F.col("findings"), kinds),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("findings")).alias("spans"),
        F.array_min(F.transform("findings", lambda s: s["score"])).alias("least_score"),
    )


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, decided by its id, and its place there."""
    placed = assign_shards(_documents(spark, tables_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    judged = judge_documents(_documents(spark, tables_dir))
    return judged.select("doc.doc_id", "measures.*", "base_failed", "kept")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text; a fifth of the documents is never learned from."""
    docs = _documents(spark, tables_dir)
    samples = labelled_samples(docs.where(~_held_out("doc_id", 5)))
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc.doc_id",
        _held_out("doc.doc_id", 5).alias("held_out"),
        "lang_pred",
        "score",
    )


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training windows of 2,048 tokens."""
    tokenizer = _tokenizer_file("word_bpe_49k.json").decode()
    return pack_documents(_documents(spark, tables_dir), tokenizer)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return fingerprint_documents(_documents(spark, tables_dir), ranks, PIECES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id",
        F.when(
            finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
        ).alias("weights"),
    )
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates: five-word sequences with a Jaccard similarity of 0.8 or more."""
    return near_duplicates(_documents(spark, tables_dir)).drop("text_key")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of the corpus; a tenth of it is never learned from."""
    docs = _documents(spark, tables_dir)
    scored = score_corpus(docs, ~_held_out("doc_id", 10))
    return scored.withColumn("held_out", _held_out("doc_id", 10))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to a passage of a benchmark item, and a digest of those items."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.reduce("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
