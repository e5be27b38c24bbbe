"""Small helpers that the training-data jobs share: free column names and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import run_folder

# The six ASCII white-space characters that separate words and pad lines.
SPACE = " \t\n\x0b\f\r"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage at a table that survives lost executors, and it gives
    the optimizer the true size, so a join is only broadcast when the side is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_key(text: Column) -> Column:
    """128 bits that stand for one text; equal texts get equal keys, null the key of nothing."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b"))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
