"""Sharding, mixing and decontamination: the decisions on which documents go where."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pitchside.llm import decontamination, mixing, sharding

DOCS = "doc_id long, text string, source string, range int"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def test_shards_are_contiguous_and_near_equal(spark):
    rows = [(i, words(i, i % 40), "s", i) for i in range(400)] + [(7, words(7, 7), "s", 0), (None, None, None, None), (400, "é" * 50, "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.byte_shards(docs, 8).collect()
    assert len(found) == len(rows)
    assert all(r["size"] >= 1 for r in found) and next(r for r in found if r["doc_id"] == 400)["size"] == 101
    ordered = sorted(found, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["shard"] for r in ordered] == sorted(r["shard"] for r in found)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for s in range(8):
        assert sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found)))
    direct = {(r["doc_id"], r["shard"]) for r in sharding.with_byte_shard(docs, 8).collect()}
    assert direct == {(r["doc_id"], r["shard"]) for r in found}


def test_shards_of_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS + ", shard string")
    assert sharding.byte_shards(empty, 8).count() == 0
    assert "shard_" in sharding.with_byte_shard(empty, 8).columns


def test_mix_reads_every_document_and_meets_the_limit(spark):
    rows = ([(i, words(i, 20), "large", 0) for i in range(800)] + [(1000 + i, words(i, 20), "small", 0) for i in range(100)]
            + [(5000 + i, words(i, 20), None, 0) for i in range(300)] + [(9000, "", "silent", 0), (9001, None, "silent", 0)])
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, max_passes=2.0)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_order"]
    reads = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert mixed.where("mix_pass = 0").count() == len(rows)
    assert reads["large"] == 800 and reads["silent"] == 2 and reads["small"] == 200
    exponent = 1 - math.log(2) / math.log(8)
    assert reads[None] == pytest.approx(300 * (800 / 300) ** (1 - exponent), rel=0.02)
    assert mixed.where("mix_order < 0 or mix_order >= 1").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_a_target_entropy(spark):
    tokens = [1000, 200, 50]
    sources = spark.createDataFrame([(str(t), t) for t in tokens], "source string, tokens long")
    a = mixing.mixing_exponent(sources, max_passes=1e9, target_entropy=0.9)
    weights = [t ** a / sum(u ** a for u in tokens) for t in tokens]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-4)
    assert mixing.mixing_exponent(sources, max_passes=1.0) == 1.0


def test_items_are_found_inside_long_documents(spark):
    item, other = words("item", 24), words("other", 24)
    changed = item.split()
    changed[2] = "changed"
    rows = [
        (1, words(1, 5000) + "\n" + item.upper() + "  " + words(2, 5000), "s", 0),
        (2, words(3, 50) + " " + " ".join(changed) + " " + words(4, 50), "s", 0),
        (3, words(5, 50) + " " + " ".join(item.split()[:12]) + " " + words(6, 50), "s", 0),
        (4, None, "s", 0), (5, "", "s", 0), (6, "two words", "s", 0), (1, words(1, 9), "s", 0), (None, item, "s", 0), (7, item, "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(10, item), (11, other), (12, None), (13, " "), (14, "Two\twords")], "item_id long, text string")
    found = {(r["item_id"], round(r["containment"], 2)) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(10, 1.0), (10, 0.85), (14, 1.0)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], len(r["text"] or "")) for r in kept.collect()) == sorted(
        (d, len(t or "")) for d, t, *_ in [rows[2], rows[3], rows[4], rows[6]])
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert decontamination.find_items(docs.limit(0), items).count() == 0
