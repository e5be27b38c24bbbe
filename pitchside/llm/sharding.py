"""Contiguous shards of near-equal byte size.

Documents are put in the order of their ids and cut where the running byte total
passes an equal share. The running total comes from two levels: totals of the
range partitions, which are few, and running sums inside each partition. No task
sees more than its own range, however large the table is.

Null texts count one byte, null ids come first, and repeated rows are neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import free_name, written


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus one. A document belongs to the
    equal share that holds the middle of its bytes, so each cut is off its target
    by half a document at most. ``slot`` numbers the rows of a shard from 0.
    An empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    order = ["doc_id", "text_crc32", "size"]
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_col).alias("text_crc32"))
    # The partition number is data from here on, so it has to be written, not recomputed.
    ranges = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()),
                     "byte_shards")
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range partition: the broadcast holds as many rows as there are partitions.
    placed = ranges.join(F.broadcast(offsets), "range").select(
        *order,
        (F.col("bytes_before") + F.sum("size").over(inside)).alias("end"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("row"), "total")
    middle = F.expr(f"((2 * end - size) * {shards}) div (2 * total)")
    placed = written(placed.select(*order, "row", middle.cast("int").alias("shard")), "byte_shards")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        *order, "shard", (F.col("row") - F.col("first")).alias("slot"))


def with_byte_shard(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` column, cut by ``byte_shards`` without moving a text.

    Only the first row of each shard is fetched; a document's shard is the number
    of those that it doesn't precede. If ``docs`` has a ``shard`` column already,
    the new one is called ``shard_``.
    """
    key = F.struct("doc_id", "text_crc32", "size")
    firsts = (byte_shards(docs, shards, id_col, text_col)
              .groupBy("shard").agg(F.min(key).alias("key")).orderBy("shard").collect())
    id_type = docs.schema[id_col].dataType
    own = F.struct(F.col(id_col), F.crc32(text_col),
                   (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long"))
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        k = row["key"]
        first = F.struct(F.lit(k["doc_id"]).cast(id_type), F.lit(k["text_crc32"]).cast("long"),
                         F.lit(k["size"]).cast("long"))
        shard = F.when(own >= first, F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn(free_name(docs, "shard"), shard.cast("int"))
