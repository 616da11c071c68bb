"""The operators applied to the tables of a folder: each job takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.folders import keep
from . import (chat, collocations, decontaminate, jaccard, lattice, mixing, passages, quality, repeats, sharding,
               url_rules, warc, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be crawled: page_id, host, path, curated rule and verdict."""
    judged = url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back: payload size and digest, and which page a copy refers to."""
    records = warc.read_archives(warc.write_archives(_table(spark, root, "pages")), payloads=False)
    page = lambda uri: F.regexp_extract(uri, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors: links of each, its component, and whether it is the one to keep."""
    linked = lattice.link_vectors(_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def training_labels(spark: SparkSession, root: str, docs: DataFrame, sample_rows: int = quality.SAMPLE_ROWS) -> DataFrame:
    """The texts of about `sample_rows` labelled documents, without the quarter that is held out to test models.

    Labels are drawn before they meet the texts, so only a bounded table is sent to the tasks
    that read these, and no other text leaves them.
    """
    labels = _table(spark, root, "labels").where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    total = labels.count()
    drawn = labels if total <= sample_rows else labels.sample(sample_rows / total, seed=42)
    return keep(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality"), "labelled")


def held_out() -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality.fit_rules(training_labels(spark, root, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.link_documents(_table(spark, root, "documents"), n=3, percent=90)


def formatted_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text, the tokens and the mask."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat.read_back(chat.format_conversations(turns, file), file)


def sampled_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics reach their target shares of tokens."""
    drawn = mixing.sample_to_targets(_table(spark, root, "documents"))
    return drawn.select("doc_id", "source", "lang", "topic", "tokens", "probability")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards of equal row counts with the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.interleaved_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the extent of the overlap."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def cut_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur anywhere else."""
    return repeats.cut_repeats(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the eight leading principal components, each scaled to unit variance."""
    return whitening.whiten_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def cut_known_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the sequences of 13 words or more that a document with a smaller id holds."""
    return passages.cut_known_words(_table(spark, root, "documents"))


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, root, "documents"))
