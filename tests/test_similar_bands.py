"""The banded cosine search and the one-pass bootstrap against plain-Python answers."""

import numpy as np
import pytest

from pitchside.operators import similarity
from pitchside.operators.resampling import bootstrap_means

PLACES = "stadium string, name string, _r double, _n double, _labels array<string>"


def best_five(rows):
    found = []
    for stadium, name, r, n, labels in rows:
        scored = []
        for other_stadium, other, r2, n2, labels2 in rows:
            if other_stadium == stadium and other != name:
                sizes = (r * r + n * n + len(labels)) ** 0.5, (r2 * r2 + n2 * n2 + len(labels2)) ** 0.5
                dot = r * r2 + n * n2 + len(set(labels) & set(labels2))
                scored.append((-round(dot / (sizes[0] * sizes[1]), 12) if all(sizes) else 0.0, other))
        found += [(stadium, name, rank, -score) for rank, (score, _) in enumerate(sorted(scored)[:5], 1)]
    return found


@pytest.mark.parametrize("band_rows", [7, 1000])
def test_bands_lose_no_similar_place(spark, band_rows):
    rng = np.random.default_rng(3)
    labels = list("abcdef")
    rows = [("hot" if i % 5 else "cold", f"p{i:03d}", float(rng.integers(1, 6)), float(int(rng.lognormal(3, 2))),
             [x for x in labels if rng.random() < 0.4]) for i in range(300)]
    rows += [("hot", f"{c}{i}", 0.0, 0.0, []) for c in "az" for i in range(9)]
    rows += [("lone", "only", 4.0, 2.0, ["a"]), ("pair", "one", 4.0, 2.0, ["a"]), ("pair", "two", 0.0, 0.0, [])]
    got = similarity.similar_all(spark.createDataFrame(rows, PLACES), 5, block_size=16, band_rows=band_rows).collect()
    scores = {(r["stadium"], r["name"], r["rank"]): r["score"] for r in got}
    assert len(scores) == len(got) and scores == pytest.approx({(s, n, rank): score for s, n, rank, score in best_five(rows)})
    zero = [r["similar_name"] for r in sorted(got, key=lambda r: r["rank"]) if r["name"] == "a0"]
    assert zero == ["a1", "a2", "a3", "a4", "a5"]


def test_no_places_no_pairs(spark):
    assert similarity.similar_all(spark.createDataFrame([], PLACES)).count() == 0


def test_bootstrap_of_small_and_repeated_values(spark):
    groups = {"one": [5.0], "same": [3.0] * 40, "two": [1.0, 9.0], "mixed": [1.0] * 30 + [2.0] * 20 + [11.0] * 10}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("one", None)]
    got = {r["g"]: r for r in bootstrap_means(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert set(got) == set(groups)
    rng = np.random.default_rng(0)
    for group, values in groups.items():
        low, high = np.quantile(rng.choice(values, (20000, len(values))).mean(1), [0.025, 0.975])
        allowed = 0.25 * np.std(values) / len(values) ** 0.5 + 1e-9
        row = got[group]
        assert row["n"] == len(values) and row["mean"] == pytest.approx(np.mean(values))
        assert abs(row["ci_low"] - low) <= allowed and abs(row["ci_high"] - high) <= allowed
