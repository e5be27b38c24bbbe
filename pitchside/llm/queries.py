"""The training-data jobs over stored tables, each a function of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (decontamination, line_dedup, main_text, mixing, packing, sharding, similarity_join, tokens,
                           toxicity, vector_search, warc)
from pitchside.llm.tables import table, text_key, written


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    return sharding.byte_shards(table(spark, base_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix: one row per reading of a document, small sources up to twice."""
    mixed = mixing.mix_sources(table(spark, base_dir, "documents"), max_passes=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_order")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold at least three quarters of a benchmark item's shingles."""
    docs = table(spark, base_dir, "documents")
    found = written(decontamination.find_items(docs, table(spark, base_dir, "benchmark")), "found_items")
    return (docs.select("doc_id", text_key(F.col("text")).alias("doc_key")).join(found, "doc_key")
            .select("doc_id", "item_id", "item_shingles", "containment"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts of every document and the digest of what is left of its text."""
    docs = table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = line_dedup.dedup_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return similarity_join.similar_groups(table(spark, base_dir, "documents")).select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    found = vector_search.top_products(table(spark, base_dir, "embeddings"), "vec_id % 100 = 0", k=10)
    return found.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives, looked up by its URL in the capture index and read back."""
    pages = table(spark, base_dir, "pages")
    folder, directory = warc.write_archives(pages)
    return warc.resolve_revisits(warc.read_captures(folder, directory, pages.select("url"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic, from a model that saw four fifths of the labels."""
    docs, fold = table(spark, base_dir, "documents"), toxicity.split_of("doc_id")
    model = toxicity.fit_toxicity(docs, table(spark, base_dir, "labels").where(fold != 0))
    return model.score(docs.select("doc_id", "text"), name="score").select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, base_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(table(spark, base_dir, "documents"), tokenizer, end_id=1, most=4096, keep_ids=False)
    return packing.pack_pieces(pieces, room=4096)
