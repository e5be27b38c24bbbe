"""Readers and writers for the file formats the pipelines exchange.

Tables are folders of Parquet (or JSON lines) files. Appending adds files,
replacing overwrites the folder; both go through Spark's commit protocol, so
a lost executor never leaves half a batch behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir`` with its declared schema."""
    schema = schema or schemas.RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_jsonl(spark: SparkSession, paths, schema: T.StructType,
               with_path: str | None = None) -> DataFrame:
    """Read newline-delimited JSON shards as one table.

    ``with_path`` names a column that receives each row's source file path,
    which is where sharded dumps keep facts such as the state.
    """
    df = spark.read.schema(schema).json(paths)
    if with_path:
        df = df.withColumn(with_path, F.col("_metadata.file_path"))
    return df


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write one JSON record per line, keeping null fields as JSON null.

    With ``partition_by``, rows are first rebalanced by those columns: adaptive
    execution gives a small value one writer and a large one as many as its size asks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_csv(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read headered CSV whose fields may hold quotes, commas and new lines."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(paths))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV that :func:`read_csv` returns unchanged.

    Nulls are written as unquoted empty fields and empty strings as ``""``,
    so the two stay apart on the way back.
    """
    (df.write.mode(mode)
       .option("header", "true")
       .option("escape", '"')
       .option("quoteAll", "false")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def append_table(df: DataFrame, path: str) -> None:
    """Append a batch to the Parquet table at ``path``; the schema comes from the batch."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole Parquet table at ``path`` with ``df``, creating it if needed."""
    df.write.mode("overwrite").parquet(path)


def read_parquet_table(spark: SparkSession, path: str,
                       schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json_arrays(df: DataFrame, path: str, buckets: int) -> None:
    """Write rows as JSON array documents, at most ``buckets`` documents.

    Each row goes to bucket ``pmod(xxhash64(row), buckets)``. A bucket's
    records are streamed, one per line, by the single task that holds it,
    between ``[`` and ``]`` lines; no bucket is ever built as one value.
    """
    cols = [F.col(c) for c in df.columns]
    lines = (df.select(F.pmod(F.xxhash64(*cols), F.lit(buckets)).alias("_bucket"),
                       F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
                       .alias("_record"))
             .repartition(buckets, "_bucket"))

    def frame(batches):
        import pyarrow as pa
        seen: dict[int, int] = {}
        for batch in batches:
            out_b, out_s, out_v = [], [], []
            for b, rec in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = seen.get(b)
                if n is None:
                    n = 0
                    out_b.append(b)
                    out_s.append(-1)
                    out_v.append("[")
                out_b.append(b)
                out_s.append(n)
                out_v.append(rec if n == 0 else "," + rec)
                seen[b] = n + 1
            if out_b:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out_b, pa.int64()), pa.array(out_s, pa.int64()),
                     pa.array(out_v, pa.string())], names=["_bucket", "_seq", "value"])
        if seen:
            keys = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([seen[k] for k in keys], pa.int64()),
                 pa.array(["]"] * len(keys), pa.string())],
                names=["_bucket", "_seq", "value"])

    framed = (lines.mapInArrow(frame, "_bucket bigint, _seq bigint, value string")
              .sortWithinPartitions("_bucket", "_seq")
              .select("_bucket", "value"))
    framed.write.mode("overwrite").partitionBy("_bucket").text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON array documents written by :func:`write_json_arrays`."""
    return (spark.read.schema(schema).option("multiLine", "true")
            .json(path).select(*[f.name for f in schema.fields]))


def anchor_table(spark: SparkSession, records) -> DataFrame:
    """A stadium dimension from an ordered list of (name, lat, lng); the list
    position becomes ``anchor_id``."""
    rows = [(i, name, float(lat), float(lng)) for i, (name, lat, lng) in enumerate(records)]
    return spark.createDataFrame(rows, schemas.ANCHOR_LIST)


def scan_table(spark: SparkSession, name: str, columns) -> DataFrame:
    """The listed columns of a catalog table; the scan reads only those."""
    return spark.table(name).select(*columns)
