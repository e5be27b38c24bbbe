"""From raw documents to training shards.

Each stage gets the documents that its predecessor kept, read from Parquet, and
returns the documents it keeps, in the same columns; the last one adds the shard.
Null and empty texts are kept, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import decontamination, mixing, sharding, similarity_join, toxicity
from pitchside.llm.tables import free_name, table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic.

    A fifth of the labels stays unseen, so the rejections can be measured.
    """
    labels = table(spark, base_dir, "labels").where(toxicity.split_of("doc_id") != 0)
    score = free_name(docs, "toxicity")
    model = toxicity.fit_toxicity(docs, labels)
    return model.score(docs, name=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document at least once; documents of small sources up to twice.

    The rows come in the order of the mix, which the stored files keep.
    """
    mixed = mixing.mix_sources(docs, max_passes=2.0)
    return mixed.orderBy(mixed.columns[-1]).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, each a stretch of the stored order, so each has the whole mix."""
    place = free_name(docs, "place")
    stored = docs.withColumn(place, F.concat("_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0")))
    return sharding.with_byte_shard(stored, 8, id_col=place).drop(place)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shards of the corpus in ``base_dir``; every stage's result is a written table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
