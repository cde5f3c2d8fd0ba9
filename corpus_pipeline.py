"""From raw documents to token ids, in stages that each work on what the stage before has kept.

A document without an id cannot be named in a decision, so filtering stages keep it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.byte_bpe import encode_texts
from meterlab.llm.decontamination import find_benchmark_passages
from meterlab.llm.near_duplicates import link_near_duplicates
from meterlab.llm.perplexity import judge_quality
from meterlab.llm.personal_data import remove_personal_data
from meterlab.llm.queries import vocabulary


#: Up to so many ids of 8 bytes each are sent to all executors, and then no text is shuffled.
SENT_IDS = 4_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``dropped``."""
    ids = dropped.select("doc_id").distinct().checkpoint()
    few = ids.count() <= SENT_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity band."""
    return _without(docs, judge_quality(docs).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, link_near_duplicates(docs).where("component_id < doc_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return _without(docs, find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and the terms that disclose it."""
    return remove_personal_data(docs)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    coded = encode_texts(docs, vocabulary(spark))
    return coded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents of a folder through all stages; each result is stored and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
