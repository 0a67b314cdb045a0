"""The corpus operators applied to whole tables of one data root, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (credentials, decontaminate, filter_audit, fingerprints, mixing, ngram_join, packing, quality,
                           sharding, substring_dedup, toxicity, vector_codes, warc)
from claimlens.llm.storage import documents


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are at least 85 % alike."""
    return ngram_join.similar_documents(documents(spark, root), percent=85, words=4)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with its passages."""
    return toxicity.document_toxicity(documents(spark, root), _table(spark, root, "labels"), threshold=0.7)


def fingerprint_versions(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_versions(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours."""
    return quality.document_quality(documents(spark, root), _table(spark, root, "labels"), threshold=0.5)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archived_pages(_table(spark, root, "pages"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents, with sources mixed to target weights."""
    return mixing.mix_sources(documents(spark, root))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to eight shards, equal texts together."""
    return sharding.shard_documents(documents(spark, root), shards=8)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and linked credentials in every document."""
    return credentials.document_secrets(documents(spark, root))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontaminate.contaminated_documents(documents(spark, root), _table(spark, root, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 35 words that occur elsewhere too."""
    kept = substring_dedup.without_repeated_passages(documents(spark, root), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as 16 code bytes, with its error and that of its label."""
    coded, codebooks = vector_codes.train_codes(_table(spark, root, "embeddings"), places=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens; the tokenizer lies in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents(spark, root), model, size=2048, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return filter_audit.audit_text_filters(documents(spark, root), _table(spark, root, "labels"))
