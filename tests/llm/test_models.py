"""Vector search against brute force, toxicity on held-out rows, and the whole pipeline."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchside.llm import toxicity, vector_search

VECTORS = "vec_id long, embedding array<float>, score string"


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    body = np.round(draw.normal(size=(700, 20)), 1).astype(np.float32)
    body[50:80] = body[100]
    rows = [(i, v.tolist(), "s") for i, v in enumerate(body)]
    odd = [(1000, None, "s"), (1100, [1.0, None] * 10, "s"), (1200, [float("nan")] * 20, "s"), (1300, [float("inf")] * 20, "s"),
           (None, body[0].tolist(), "s"), (1400, [1.0, 2.0], "s")]
    found = vector_search.top_products(spark.createDataFrame(rows + odd, VECTORS).repartition(3), "vec_id % 100 = 0", k=10)
    whole = np.floor(1024 * body.astype(np.float64)).astype(int)
    expected = set()
    for q in range(0, 700, 100):
        products = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(700), -products)) if j != q][:10]
        expected |= {(q, rank, int(j), int(products[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    parts = vector_search.top_products(spark.createDataFrame(rows + odd, VECTORS).repartition(3), "vec_id % 100 = 0", k=10, query_bytes=400)
    assert parts.count() == len(expected) and {tuple(r) for r in parts.collect()} == expected
    assert vector_search.top_products(spark.createDataFrame([], VECTORS), "true").count() == 0
    few = vector_search.top_products(spark.createDataFrame(rows[:3], VECTORS), "vec_id = 0").collect()
    assert sorted(r["rank"] for r in few) == [1, 2]


# The insults and texts below are made up for the test.
INSULTS = ["grubbard", "flonkish", "snorvel", "drabbit"]


def comments(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        words = ["".join(draw.choices("aeiourstlnm", k=draw.randint(2, 8))) for _ in range(draw.randint(10, 60))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), "you " + draw.choice(INSULTS))
        yield i, " ".join(words), toxic


def test_scores_of_unseen_rows(spark):
    rows = [*comments(600, 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (5, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 4 != 1"))
    assert {s[:6] for s in model.lexicon if len(s) >= 6} >= {w[:6] for w in INSULTS}
    found = {r["doc_id"]: r["toxicity"] for r in model.score(docs).collect()}
    held = [(found[i], y) for i, _, y in rows if i % 4 == 1]
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(s >= 0.5) == y for s, y in held]) > 0.97


def test_texts_with_one_banner_all_count(spark):
    # Made-up texts of one source, whose documents all open with the same banner.
    banner = "Welcome to the message board of the supporters' club, please be kind. "
    rows = [(i, banner + t, y) for i, t, y in comments(300, 2)]
    copies = [(1000 + i, banner + "copied " * 3 + rows[1][1], 1) for i in range(30)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows + copies, "id long, text string, toxic int"))
    assert {s[:6] for s in lexicon if len(s) >= 6} >= {w[:6] for w in INSULTS}
    assert not {"copi", "copie", "copied"} & set(lexicon)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1), (3, 1)]])
def test_one_class_rejects_nothing(spark, labels):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(1, 5)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r["toxicity"] for r in model.score(docs).collect()} == {0.0}


def test_a_million_words_score_in_seconds():
    start = time.process_time()
    features = toxicity.text_features("you grub " * 500_000, {"grub": 2.0})
    assert features[1] == features[6] == 0.5 and time.process_time() - start < 20


def test_disguised_words_count():
    assert toxicity.text_features("you 1d!ot", {"idio": 2.0})[1] == 0.5
    assert toxicity.text_features(None, {}) == toxicity.text_features("", {})


@pytest.fixture(scope="module")
def shards(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return spark.read.parquet(f"{base}/documents.parquet"), corpus_pipeline.run(spark, base)


def test_pipeline_keeps_the_columns_and_only_input_rows(shards):
    docs, found = shards
    assert found.columns == [*docs.columns, "shard"]
    assert found.select(docs.columns).join(docs, [c for c in docs.columns], "left_anti").count() == 0
    assert docs.count() * 0.5 < found.select("doc_id").distinct().count() < docs.count()
    assert found.agg(F.count_distinct("shard")).first()[0] == 8


def test_shards_follow_the_mix(shards):
    """Two readings of a document lie apart, and a source has its share in every shard."""
    _, found = shards
    twice = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards")).where("n = 2")
    assert twice.count() > 20 and twice.where("shards = 2").count() > 0.6 * twice.count()
    sizes = [r["bytes"] for r in found.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()]
    assert max(sizes) - min(sizes) <= 2 * found.agg(F.max(F.octet_length("text"))).first()[0]


@pytest.mark.parametrize("rows", [[], [(1, None, "en", None, None), (2, "", None, "web", 0), (3, "a b", "en", "web", 3)]])
def test_stages_keep_empty_texts_and_tables(spark, tmp_path, rows):
    kinds = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
             "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in kinds.items():
        spark.createDataFrame(rows if name == "documents" else [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r["doc_id"] for r in found.collect()}) == [r[0] for r in rows]
