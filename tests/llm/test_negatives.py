"""Hard negatives against brute force."""

import numpy as np
import pytest

from pitchside.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors, scale=256):
    """The rule in plain words: all products, sorted, and the window of each positive."""
    known = [(i, np.floor(scale * np.array(v, dtype=np.float64)), y) for i, v, y, _ in rows]
    found = set()
    for anchor, vector, label in known:
        if anchor not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, y) for i, v, y in known if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -s) for s, i, y in scored if y != label and 80 * -p <= 100 * -s <= 100 * -p]
            found |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(inside[:5], 1)}
    return found


@pytest.mark.parametrize("decimals, dimensions", [(1, 6), (6, 16)])
def test_negatives_equal_brute_force(spark, decimals, dimensions):
    draw = np.random.default_rng(dimensions)
    centres = draw.normal(size=(4, dimensions))
    labels = np.minimum(draw.integers(0, 8, 900), 3)  # one label has most rows
    body = np.round(centres[labels] * 0.5 + draw.normal(size=(900, dimensions)), decimals).astype(np.float32)
    body[200:260] = body[100]  # a group of equal vectors with different labels
    rows = [(i, v.tolist(), int(y), "s") for i, (v, y) in enumerate(zip(body, labels))]
    odd = [(1000, None, 1, "s"), (1100, [None] * dimensions, 1, "s"), (1200, [float("nan")] * dimensions, 1, "s"),
           (1300, [float("-inf")] * dimensions, 1, "s"), (1400, body[0].tolist(), None, "s"), (None, body[0].tolist(), 1, "s"),
           (1500, [], 1, "s"), (1600, [1.0], 2, "s")]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows + odd, VECTORS).repartition(3), "vec_id % 100 = 0")
    assert found.dtypes == [("anchor_id", "bigint"), ("positive_id", "bigint"), ("rank", "int"), ("negative_id", "bigint"),
                            ("positive_score", "bigint"), ("negative_score", "bigint")]
    found = [tuple(r) for r in found.collect()]
    expected = brute_force(rows, set(range(0, 900, 100)))
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_few_rows_and_repeated_ones(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], VECTORS), "true").count() == 0
    rows = [(1, [1.0, 0.0], 0, "s"), (1, [1.0, 0.0], 0, "s"), (2, [0.875, 0.0], 0, "s"), (3, [0.75, 0.0], 1, "s"),
            (3, [0.75, 0.0], 1, "s"), (4, [0.9375, 0.0], 1, "s"), (5, [0.125, 0.0], 1, "s")]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, VECTORS), "vec_id = 1", scale=16).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, 3, 224, 192), (1, 2, 2, 3, 224, 192)]


@pytest.mark.parametrize("same", [True, False])
def test_a_tree_of_many_leaves_loses_nothing(monkeypatch, same):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    draw = np.random.default_rng(3)
    body = draw.integers(-9, 10, (700, 5)).astype(float)
    ids, labels = np.arange(700), np.sort(draw.integers(0, 3, 700))
    order = hard_negatives.tiled(body, ids, np.arange(5))
    assert sorted(order) == list(ids)
    tree = hard_negatives.BoxTree(ids[order], labels[order], body[order])
    assert len(tree.levels) == 4
    ranges = [(-np.inf, np.inf), (20, 50), (-5, -5), (1e6, 2e6), (50, 20)]
    for anchor in range(0, 700, 50):
        products = body @ body[anchor]
        for (low, high), (found, scores) in zip(ranges, tree.search(anchor, body[anchor], labels[anchor], same, ranges, 4)):
            fits = ((labels == labels[anchor]) == same) & (ids != anchor) & (low <= products) & (products <= high)
            assert found.tolist() == [i for i in np.lexsort((ids, -products)) if fits[i]][:4]
            assert scores.tolist() == products[found].tolist()
