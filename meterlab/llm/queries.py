"""Jobs over the tables of a corpus folder; each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.byte_bpe import decode_ids, encode_texts, read_vocabulary
from meterlab.llm.decontamination import find_benchmark_passages
from meterlab.llm.licenses import scan_licenses
from meterlab.llm.merkle_manifest import build_manifest
from meterlab.llm.minhash_duplicates import find_near_duplicates
from meterlab.llm.near_duplicates import link_near_duplicates
from meterlab.llm.page_text import extract_main_text
from meterlab.llm.perplexity import judge_quality
from meterlab.llm.personal_data import KINDS, find_personal_data
from meterlab.llm.repeated_passages import remove_repeated_passages
from meterlab.llm.secrets import listed, scan_secrets
from meterlab.llm.toxicity import score_toxicity
from meterlab.llm.vector_clusters import cluster_vectors

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary(spark: SparkSession) -> bytes:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    return judge_quality(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, judged by how many sources carry them."""
    return scan_secrets(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, spans, and a digest of the pattern matches."""
    found = find_personal_data(_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", F.array_sort("terms"))).alias("spans"),
    )


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    kept = remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return link_near_duplicates(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Test items that documents contain."""
    return find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    known = vocabulary(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, known).drop("text"), known)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document in the corpus's Merkle manifest."""
    return build_manifest(_table(spark, root, "documents"))


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to, found by MinHash signatures."""
    return find_near_duplicates(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of eight centroids for every embedding."""
    return cluster_vectors(_table(spark, root, "embeddings"))
