"""Loading of raw review shards: damaged lines are set aside, and every line is accounted for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.operators.curation import state_from_path

SHARD_LINE = T.StructType([
    *schemas.REVIEW_SHARD.fields, *[T.StructField(c, T.StringType()) for c in ("shard", "line")],
    T.StructField("damaged", T.BooleanType())])


def is_whole_object(line: Column) -> Column:
    """Whether a line is one JSON object that wasn't cut off; blank lines and other JSON values aren't."""
    kind = F.schema_of_variant(F.try_parse_json(line))
    return F.coalesce(kind.startswith("OBJECT") & line.rlike(r"\}\s*$"), F.lit(False))


def load_shards(spark: SparkSession, paths: list[str], target: str, shard: Column | None = None) -> None:
    """Load newline-delimited JSON shards into the table ``target``, each file once, however often it is listed.

    A damaged line doesn't stop the load: it is kept unchanged in ``line`` with its ``shard``, in a partition
    of its own. ``shard`` tells a row's shard; by default it is the path of its file.
    """
    lines = spark.read.text(sorted(set(paths))).withColumn("shard", F.col("_metadata.file_path") if shard is None else shard)
    whole = is_whole_object(F.col("value"))
    review = F.from_json(F.when(whole, F.col("value")), schemas.REVIEW_SHARD)
    (lines.select("shard", review.alias("review"), F.when(~whole, F.col("value")).alias("line"), (~whole).alias("damaged"))
     .select("review.*", "shard", "line", "damaged").write.partitionBy("damaged").parquet(target))


def loaded_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The reviews that ``load_shards`` loaded, repeats included."""
    return spark.read.schema(SHARD_LINE).parquet(target).where("NOT damaged").drop("line", "damaged")


def damaged_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines that ``load_shards`` set aside, with their shard."""
    return spark.read.schema(SHARD_LINE).parquet(target).where("damaged").select("shard", "line")


def shard_report(spark: SparkSession, target: str) -> DataFrame:
    """For each shard: its lines, those loaded and damaged, the loaded ones with text, and the time they span."""
    loaded = ~F.col("damaged")
    return (spark.read.schema(SHARD_LINE).parquet(target).groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(loaded).alias("loaded"), F.count_if("damaged").alias("damaged"),
        F.count_if(loaded & F.col("text").isNotNull()).alias("with_text"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .select("shard", state_from_path(F.col("shard")).alias("state"), "lines", "loaded", "damaged", "with_text", "first_time", "last_time"))
