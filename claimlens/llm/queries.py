"""Queries that apply each operator to the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.decontamination import find_items
from claimlens.llm.mixing import with_copies, word_count
from claimlens.llm.passages import remove_repeated_passages
from claimlens.llm.quality_forest import filter_by_statistics
from claimlens.llm.secret_scan import find_secrets, findings_by_patterns
from claimlens.llm.secret_scan import train as train_scanner
from claimlens.llm.sharding import ShardTree, number_in_shards, shard_of
from claimlens.llm.similar_texts import link_similar
from claimlens.llm.suffix_merge import remove_repeated_bytes
from claimlens.llm.surrogates import replace_personal_data
from claimlens.llm.toxicity import score_toxicity, train
from claimlens.llm.web_archive import read_archive, write_archive
from claimlens.llm.whitening import whiten
from claimlens.session import scratch_path

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_by_isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have ordinary rule statistics, judged against labelled ones?"""
    judged = filter_by_statistics(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "anomaly")


def toxicity_by_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic? One fifth of the labels is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents?"""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """In which of 16 shards does each document go, and where once there are 17?"""
    text = F.coalesce("text", F.lit(""))
    tree = ShardTree.even(SHARDS)
    placed = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), tree.grown("region-new", SHARDS)).alias("grown_shard"),
    )
    numbered = number_in_shards(placed, ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus, weighted by source?"""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = with_copies(docs, F.col("size"))
    return copies.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and list what it holds."""
    path = scratch_path(spark, "archive")
    write_archive(_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others?"""
    return link_similar(_table(spark, folder, "documents"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a benchmark item, exactly or with a few words changed?"""
    return find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def replace_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """What do the documents read like with made-up personal data in place of the real?"""
    return replace_personal_data(_table(spark, folder, "documents"), key="documents")


def remove_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents?"""
    kept = remove_repeated_bytes(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie along the 16 directions of most variance, each scaled to variance 1?"""
    return whiten(_table(spark, folder, "embeddings"))


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    docs = _table(spark, folder, "documents")
    found = find_secrets(docs, train_scanner(findings_by_patterns(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_patterns = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(by_patterns), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
