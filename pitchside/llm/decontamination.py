"""Benchmark decontamination: short test items found inside documents of any length.

An item is in a document when the document holds at least ``threshold`` of the
item's distinct five-word shingles. An item's MinHash sketch is its smallest
shingle hashes, as many as make a miss impossible: if n shingles need m hits,
any n - m + 1 of them include a hit. Items are partitioned by size, and each
partition has an upper bound for its sketch hashes, so a document only looks up
the shingles below the bound of the partitions it is large enough for.
Candidates are then verified on the shingles' words.

Words are lower-cased and split at white space. A text of fewer than five words
is one shingle; a text without words has none and matches nothing. Repeated rows
each get their own result, and rows without an id are searched like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tables import SPACE, free_name, text_key, written

WORDS = 5


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(SPACE)), r"[\x20\x09-\x0D]+")


def _shingles(text: Column, join) -> Column:
    """The distinct shingles of ``text``; ``join`` makes one value of a shingle's words."""
    def of(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))),
                           lambda i: join(*[F.get(words, i + k) for k in range(WORDS)]))

    # The array of one element binds the words once, so they aren't split again for each shingle.
    found = F.flatten(F.transform(F.array(_words(text)), of))
    return F.when(F.length(F.btrim(text, F.lit(SPACE))) > 0, F.array_distinct(found)).otherwise(
        F.array_distinct(F.slice(found, 1, 0)))


def _hashes(text: Column) -> Column:
    return _shingles(text, F.xxhash64)


def _spelled(text: Column) -> Column:
    return _shingles(text, lambda *words: F.concat_ws(" ", *words))


def _needed(size: Column, threshold: float) -> Column:
    return F.ceil(size * threshold - 1e-9).cast("int")


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75,
               doc_text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document's text and an item in it.

    Returns ``doc_key`` (see ``text_key``), ``item_id``, ``item_shingles`` and
    ``containment``; each pair appears once, also where rows repeat.
    """
    sketched = (items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"),
                             F.array_sort(_hashes(F.col(item_text))).alias("hashes"))
                .where(F.size("hashes") > 0)
                .withColumn("needed", _needed(F.size("hashes"), threshold))
                .withColumn("sketch", F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 1))
                .withColumn("partition", F.floor(F.log2("needed")).cast("int")))
    sketches = written(sketched.select("item_id", "partition", F.explode("sketch").alias("hash")), "item_sketches")
    # One row per power of two: at most 31.
    bounds = sketches.groupBy("partition").agg(F.max("hash").alias("bound")).orderBy("partition").collect()
    found = docs.select(text_key(F.col(doc_text)).alias("doc_key"), _hashes(F.col(doc_text)).alias("hashes"))
    bound, highest = F.lit(None).cast("long"), None
    for row in bounds:
        highest = row["bound"] if highest is None else max(highest, row["bound"])
        bound = F.when(F.size("hashes") >= 2 ** row["partition"], F.lit(highest)).otherwise(bound)
    candidates = written(
        found.select("doc_key", bound.alias("bound"), "hashes")
        .select("doc_key", F.explode(F.filter("hashes", lambda h: h <= F.col("bound"))).alias("hash"))
        .join(sketches.select("hash", "item_id"), "hash")
        .select("doc_key", "item_id").distinct(), "item_candidates")

    texts = (docs.select(text_key(F.col(doc_text)).alias("doc_key"), F.col(doc_text).alias("doc_text"))
             .join(candidates, "doc_key"))
    spelled = items.select(F.col(item_id).alias("item_id"), _spelled(F.col(item_text)).alias("item"))
    held = F.size(F.array_intersect("item", _spelled(F.col("doc_text"))))
    return (texts.join(spelled, "item_id")
            .select("doc_key", "item_id", F.size("item").alias("item_shingles"),
                    (held / F.size("item")).alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9)
            .groupBy("doc_key", "item_id").agg(F.max("item_shingles").alias("item_shingles"),
                                               F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.75,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no item."""
    found = written(find_items(docs, items, threshold, text_col).select("doc_key").distinct(), "contaminated")
    key = free_name(docs, "doc_key")
    return (docs.withColumn(key, text_key(F.col(text_col)))
            .join(found.withColumnRenamed("doc_key", key), key, "left_anti").drop(key))
