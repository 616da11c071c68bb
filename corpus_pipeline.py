"""From raw documents to training shards.

Each stage takes (spark, docs, root) and returns the documents it keeps, where root
is the folder of the tables. All but the last return the columns of documents; the
last adds the shard and the slot in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriscope.llm import decontaminate, jaccard, jobs, mixing, quality, sharding
from attriscope.sources.folders import keep

SHARDS = 40


def _wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of documents, and all of them as one, so that no name clashes with what a stage adds."""
    return docs.select(*columns, F.struct(*docs.columns).alias("row"))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules, learned from the labels, accept."""
    model = quality.fit_rules(jobs.training_labels(spark, root, docs))
    return quality.with_quality(_wrapped(docs, "text"), model).where("predicted = 1").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def target_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics reach their target shares of tokens."""
    return mixing.sample_to_targets(_wrapped(docs, "doc_id", "text", "source", "lang")).select("row.*")


def in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and slot; all shards hold the same mixture of sources."""
    return sharding.interleaved_shards(docs, SHARDS)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("mixture", target_mixture),
    ("shards", in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
