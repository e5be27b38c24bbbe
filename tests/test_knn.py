"""The neighbour model's pieces against brute force on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pitchside.plans.stadiums import mean_attendance_by_season


def _vectors(spark, n, width, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        idx = sorted(rng.choice(width, size=int(rng.integers(0, 5)), replace=False).tolist())
        pairs = [(int(j), float(round(rng.normal(), 2))) for j in idx]
        # Some rows repeat an earlier row's vector exactly, so distance ties occur.
        if i % 4 == 3:
            pairs, idx = rows[i - 1 - i % 3][1], rows[i - 1 - i % 3][2]
        rows.append((i, pairs, idx))
    df = spark.createDataFrame([(i, [{"i": j, "v": v} for j, v in p]) for i, p, _ in rows],
                               "row_id long, features array<struct<i:int,v:double>>")
    dense = np.zeros((n, width))
    for i, p, _ in rows:
        for j, v in p:
            dense[i, j] = v
    return df, dense


def test_bootstrap_interval_within_tolerance(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {r["season"]: r for r in mean_attendance_by_season(spark, base).collect()}
    from pitchside.plans.stadiums import attendance_of

    values = {}
    for r in attendance_of(spark, base).where("avg_spectators IS NOT NULL").collect():
        values.setdefault(r["season"], []).append(float(r["avg_spectators"]))
    rng = np.random.default_rng(0)
    for season, v in values.items():
        v = np.array(v)
        means = rng.choice(v, size=(20000, len(v)), replace=True).mean(1)
        lo, hi = np.quantile(means, [0.025, 0.975])
        tol = 0.5 * v.std() / math.sqrt(len(v)) + 1e-9
        r = got[season]
        assert r["teams"] == len(v) and r["mean"] == pytest.approx(v.mean())
        assert abs(r["ci_low"] - lo) <= tol and abs(r["ci_high"] - hi) <= tol
        assert r["ci_low"] <= r["mean"] <= r["ci_high"]
    assert Counter(len(v) for v in values.values())


def brute_force_neighbours(facts, forms, k=5):
    """The held-out search in plain Python: dictionary terms, TF-IDF of the training reviews, all distances."""
    listed = {r["word"]: r for r in forms}

    def terms(words):
        runs = re.findall(r"(?:[^\W_]|-)+", (words or "").lower())
        found = [r for r in runs if "-" not in r and not (r in listed and listed[r]["stop"])]
        return [t for t in (listed[r]["lemma"] or r if r in listed else r for r in found) if len(t) > 1]

    rows = [r for r in facts if r["gmap_id"] is not None]
    held = [int(hashlib.md5(r["gmap_id"].encode()).hexdigest()[:8], 16) % 5 == 0 for r in rows]
    index = [r for r, h in zip(rows, held) if not h]
    queries = sorted({(r["gmap_id"], r["num_of_reviews"], r["avg_rating"], r["review_text"]) for r, h in zip(rows, held) if h}, key=repr)
    counted = [Counter(terms(r["review_text"])) for r in index]
    total, docs = sum(counted, Counter()), Counter(t for c in counted for t in c)
    vocabulary = {t: i for i, t in enumerate(sorted(total, key=lambda t: (-total[t], t))[:1000])}
    idf = np.array([math.log((1 + len(index)) / (1 + docs[t])) + 1 for t in vocabulary])
    numbers = np.array([[r["num_of_reviews"], r["avg_rating"]] for r in index], dtype=float)
    mean, scale = numbers.mean(axis=0), numbers.std(axis=0)
    scale[scale == 0] = 1

    def vector(text, *numbers):
        v = np.zeros(len(vocabulary))
        for t, n in Counter(terms(text)).items():
            if t in vocabulary:
                v[vocabulary[t]] = n
        v *= idf
        return np.append(v / (np.linalg.norm(v) or 1), (np.array(numbers) - mean) / scale)

    vectors = np.array([vector(r["review_text"], r["num_of_reviews"], r["avg_rating"]) for r in index])
    expected = {}
    for q in queries:
        away = np.round(np.sqrt(((vectors - vector(q[3], q[1], q[2])) ** 2).sum(axis=1)), 5)
        expected[q] = sorted(zip(away.tolist(), (r["gmap_id"] for r in index)))[:k]
    return expected
