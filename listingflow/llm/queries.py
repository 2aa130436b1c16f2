"""The text operators applied to whole tables: each function takes (spark, tables_dir).

Results carry digests in place of texts and token ids, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import ngram_join as ngrams
from listingflow.llm import (
    byte_bpe, exact_copies, filter_audit, fingerprints, near_copies, packing, quality, repeated_passages, secrets, toxicity,
    vector_codes,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document's fingerprint moves when a third of its text is replaced."""
    return fingerprints.compare_edited(_documents(spark, tables_dir))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by shape, a digest of their places, and all spans."""
    return secrets.secret_report(secrets.find_secrets(_documents(spark, tables_dir)))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.encode_documents(_documents(spark, tables_dir)).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_copies.exact_copies(_documents(spark, tables_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of texts that overlap by 85 % or more of every document, and whether it is the one that stays."""
    return near_copies.near_copies(_documents(spark, tables_dir), percent=85)


HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 5 = 0, true)"


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of four fifths of the documents; the last fifth is held out to measure by."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"NOT {HELD_OUT}")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with insults learned from the training labels."""
    docs = _documents(spark, tables_dir)
    grammar = toxicity.Grammar([*toxicity.INSULTS, *toxicity.learn_insults(docs, training_labels(spark, tables_dir))])
    return toxicity.score_toxicity(docs, grammar).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "cast(score >= 0.5 AS int) AS predicted"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a discriminant fitted on the training labels."""
    docs = _documents(spark, tables_dir)
    model = quality.fit_quality(docs, training_labels(spark, tables_dir))
    return quality.score_quality(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "cast(score >= 0.3 AS int) AS predicted"
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    left = repeated_passages.drop_repeated_passages(_documents(spark, tables_dir))
    removed = "aggregate(removed, 0L, (n, x) -> n + x.end - x.start)"
    return left.selectExpr(
        "doc_id", f"length(kept) + {removed} AS n_bytes", f"{removed} AS n_removed",
        "cast(size(removed) AS bigint) AS n_spans", "sha2(kept, 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could be applied in."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    failures = filter_audit.failed_filters(_documents(spark, tables_dir))
    return filter_audit.audit_filters(filter_audit.count_failures(failures, labels), "ABCDE")


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every vector, and the error that it brings."""
    codes = vector_codes.compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return codes.withColumn("code", F.lower(F.hex("code")))


def ngram_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams overlap by 85 % or more."""
    return ngrams.similar_sets(_documents(spark, tables_dir), size=4, percent=85).drop("text_key", "root")
