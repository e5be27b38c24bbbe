"""Hard negatives for contrastive training, found exactly with packed R-trees.

Vectors are dealt into blocks of near ones, and each block is a tree packed by
sorting and tiling: slabs along one coordinate are cut along the next, down to
leaves of a few hundred rows. A node keeps the smallest box around its vectors and
the range of their labels. An anchor and a box give an interval for the inner product,
coordinate by coordinate. A queue opens the most promising node first and drops those
of no use: boxes outside the wanted range of scores, of the wrong label, or strictly
below the k-th score found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import written

BLOCK_ROWS = 8192
LEAF_ROWS = 256
FAN = 8
# Blocks and anchors that meet in one task at most.
TASK_BLOCKS = 8
TASK_ANCHORS = 2048


def tiled(body: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``rows`` in an order in which every ``LEAF_ROWS`` in a row lie close together."""
    pages = math.ceil(len(rows) / LEAF_ROWS)
    if pages <= 1 or not len(axes):
        return rows
    size = math.ceil(pages / math.ceil(pages ** (1 / len(axes)))) * LEAF_ROWS
    rows = rows[np.argsort(body[rows, axes[0]], kind="stable")]
    return np.concatenate([tiled(body, rows[at:at + size], axes[1:]) for at in range(0, len(rows), size)])


class BoxTree:
    """One block of vectors; level 0 has the leaves, each higher one the boxes around ``FAN`` of the last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, body: np.ndarray) -> None:
        self.ids, self.labels, self.body = ids, labels, body
        self.levels = []
        low = high = body
        first = last = labels
        step = LEAF_ROWS
        while not self.levels or len(low) > 1:
            cuts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            first, last = np.minimum.reduceat(first, cuts), np.maximum.reduceat(last, cuts)
            self.levels.append((low, high, first, last))
            step = FAN

    def nodes(self, anchor: np.ndarray, label: int, same: bool) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level: the lowest and highest product in each box, and whether it can hold a wanted label."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return [(low @ up + high @ down, high @ up + low @ down,
                 (first <= label) & (label <= last) if same else (first != label) | (last != label))
                for low, high, first, last in self.levels]

    def search(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool,
               ranges: list[tuple[float, float]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ids and scores of its ``k`` best rows of the same label, or of another."""
        nodes = self.nodes(anchor, label, same)
        opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def leaf(at: int) -> tuple[np.ndarray, np.ndarray]:
            if at not in opened:
                rows = slice(at * LEAF_ROWS, (at + 1) * LEAF_ROWS)
                fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)
                opened[at] = self.ids[rows][fits], self.body[rows][fits] @ anchor
            return opened[at]

        for least, most in ranges:
            ids, scores, kth = np.empty(0, np.int64), np.empty(0), least
            queue = [(-math.inf, len(nodes), 0)]
            while queue:
                best, level, at = heappop(queue)
                if -best < kth:
                    break
                if level:
                    low, high, fits = nodes[level - 1]
                    children = slice(at * FAN, (at + 1) * FAN) if level < len(nodes) else slice(None)
                    wanted = np.flatnonzero(fits[children] & (high[children] >= kth) & (low[children] <= most))
                    for child in (wanted + (children.start or 0)).tolist():
                        heappush(queue, (-min(high[child], most), level - 1, child))
                    continue
                found, products = leaf(at)
                inside = (products >= kth) & (products <= most)
                if inside.any():
                    ids, scores = np.append(ids, found[inside]), np.append(scores, products[inside])
                    order = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[order], scores[order]
                    kth = scores[-1] if len(scores) == k else least
            yield ids, scores


def _blocks(batches: Iterable[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Packed trees of up to ``BLOCK_ROWS`` vectors of one length: ids, labels and vectors in tiled order."""
    waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}

    def pack(size: int) -> pa.RecordBatch:
        ids, labels, body = (np.concatenate(x) for x in zip(*waiting.pop(size)))
        order = tiled(body, np.argsort(labels, kind="stable"), np.argsort(-np.ptp(body, axis=0), kind="stable"))
        return pa.RecordBatch.from_arrays(
            [pa.array([size], pa.int32()), *(pa.array([np.ascontiguousarray(x[order]).tobytes()]) for x in (ids, labels, body))],
            names=["dimensions", "ids", "labels", "body"])

    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.asarray(vectors.value_lengths())
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            body = np.floor(vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), size) * scale)
            for at in range(0, len(own), BLOCK_ROWS):
                part = slice(at, at + BLOCK_ROWS)
                waiting.setdefault(size, []).append((ids[own][part], labels[own][part], body[part]))
                if sum(len(x[0]) for x in waiting[size]) >= BLOCK_ROWS:
                    yield pack(size)
    for size in list(waiting):
        yield pack(size)


def _best(blocks: DataFrame, anchors: DataFrame, same: bool, k: int, scale: float) -> DataFrame:
    """For each anchor and each of its ``ranges`` the ``k`` best rows of all blocks, ranked.

    Blocks and anchors meet in groups of bounded size, so no task has all of either.
    """
    def search(block_rows: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        columns: dict[str, list[np.ndarray]] = {c: [np.empty(0, np.int64)] for c in ("anchor_id", "range", "id", "score")}
        asked = anchor_rows.to_pylist()
        for block in block_rows.to_pylist():
            ids, labels = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels"))
            tree = BoxTree(ids, labels, np.frombuffer(block["body"]).reshape(len(ids), -1))
            for a in asked:
                if len(a["vector"]) != block["dimensions"]:
                    continue
                ranges = [(-math.inf if r["least"] is None else r["least"], math.inf if r["most"] is None else r["most"])
                          for r in a["ranges"]]
                vector = np.floor(np.array(a["vector"]) * scale)
                for n, (found, scores) in enumerate(tree.search(a["anchor_id"], vector, a["label"], same, ranges, k)):
                    for name, values in (("anchor_id", np.full(len(found), a["anchor_id"])), ("range", np.full(len(found), n)),
                                         ("id", found), ("score", scores.astype(np.int64))):
                        columns[name].append(values)
        return pa.table({c: np.concatenate(v) for c, v in columns.items()})

    count = blocks.count()
    block_groups = max(math.ceil(count / TASK_BLOCKS), min(count, blocks.sparkSession.sparkContext.defaultParallelism), 1)
    anchor_groups = math.ceil(anchors.count() / TASK_ANCHORS) or 1
    left = (blocks.withColumn("part", F.pmod("block", F.lit(block_groups)))
            .withColumn("anchors", F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1)))))
    right = (anchors.withColumn("anchors", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_groups)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(block_groups - 1).cast("long")))))
    found = left.groupBy("part", "anchors").cogroup(right.groupBy("part", "anchors")).applyInArrow(
        search, "anchor_id long, range long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best rows of another label whose score is close to a positive's, for each anchor and positive.

    ``is_anchor`` is an SQL condition. Components are first turned into ``floor(scale * x)``; a row's
    score is its inner product with the anchor, exact up to 2**53, and ties go to the smaller id. An
    anchor's positives are its ``positives`` best other rows of its label. A negative's score lies
    between the two ``percent`` of the positive's score, both included, so positives below zero have none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or a label, and vectors that are null or hold null or
    non-finite components, take no part. Vectors are compared with those of their own length. Rows with
    the anchor's id are never its positives or negatives. A repeated anchor is searched once, with its
    smallest label and vector; other repeated rows each count.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"))
    # The first cut of the tiling: rows of one label, and in it along the first coordinate, lie together.
    near = rows.drop("is_anchor").repartitionByRange("label", F.get("vector", F.lit(0)), "id")
    blocks = written(near.mapInArrow(lambda batches: _blocks(batches, scale),
                                     "dimensions int, ids binary, labels binary, body binary")
                     .withColumn("block", F.monotonically_increasing_id()), "vector_trees")
    anchors = written(rows.where("is_anchor").groupBy(F.col("id").alias("anchor_id"))
                      .agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*"), "anchors")
    whole = F.array(F.struct(F.lit(None).cast("double").alias("least"), F.lit(None).cast("double").alias("most")))
    found = written(_best(blocks, anchors.withColumn("ranges", whole), True, positives, scale)
                    .select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    low, high = percent
    ranges = found.groupBy("anchor_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("range", "positive_score"))),
        lambda p: F.struct(F.ceil(p["positive_score"] * low / 100).cast("double").alias("least"),
                           F.floor(p["positive_score"] * high / 100).cast("double").alias("most"))).alias("ranges"))
    best = _best(blocks, anchors.join(ranges, "anchor_id"), False, negatives, scale)
    return best.join(found, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
