"""Exact inner-product top-k by columnar branch and bound.

Vectors are stored in blocks, each cut into groups of dimensions that lie column by
column. A query adds up one group of dimensions at a time for a whole block.
What the missing dimensions can still add is at most the product of the remaining
norms; candidates whose best case stays under the k-th best worst case are dropped,
and the next group is read for the survivors only. Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import written

BLOCK_ROWS = 8192
QUERY_ROWS = 256
# Queries whose best rows a task holds before it passes them on.
HELD_QUERIES = 100_000
GROUP = 8


def _blocks(batches: Iterable[pa.RecordBatch], scale: float, rows: int) -> Iterator[pa.RecordBatch]:
    """Vectors of one length at a time, packed: ids, and a matrix of dimensions by rows."""
    names = ["ids", "is_query", "dimensions", "body"]
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

    def pack(size: int) -> pa.RecordBatch:
        ids, asked, body = (np.concatenate(x) for x in zip(*waiting.pop(size)))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.tobytes()]), pa.array([asked.tobytes()]), pa.array([size], pa.int32()),
             pa.array([np.ascontiguousarray(body.T).tobytes()])], names=names)

    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.asarray(vectors.value_lengths())
        ids, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "is_query"))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            flat = vectors.take(pa.array(at)).flatten().to_numpy().astype(np.float64)
            body = np.floor(flat.reshape(len(at), size) * scale)
            for start in range(0, len(at), rows):
                part = slice(start, start + rows)
                waiting.setdefault(int(size), []).append((ids[at][part], asked[at][part], body[part]))
                if sum(len(x[0]) for x in waiting[int(size)]) >= rows:
                    yield pack(int(size))
    for size in list(waiting):
        yield pack(size)


def best_products(query: np.ndarray, body: np.ndarray, rest: np.ndarray, k: int,
                  floor: float = -np.inf, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``body`` that may be among the ``k`` with the largest product, and all their products.

    ``rest[g]`` holds each column's norm from dimension group ``g`` on. ``floor`` is a
    score that is beaten or tied k times already, ``skip`` a column to leave out.
    """
    alive = np.arange(body.shape[1])
    alive = alive[alive != skip]
    total = np.zeros(len(alive))
    for g, start in enumerate(range(0, len(query), GROUP)):
        part = slice(start, start + GROUP)
        columns = body[part] if len(alive) == body.shape[1] else body[part][:, alive]
        total += query[part] @ columns
        open_ = np.linalg.norm(query[start + GROUP:]) * rest[g + 1][alive]
        open_ = open_ * (1 + 1e-9)  # rounding of the norms must not cut a tie
        if len(alive) > k:
            worst = total - open_
            floor = max(floor, np.partition(worst, len(worst) - k)[len(worst) - k])
        stays = total + open_ >= floor
        alive, total = alive[stays], total[stays]
    return alive, total


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    best: dict[tuple[int, int], tuple[int, np.ndarray, np.ndarray]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (block, place), (query_id, found, scores) in best.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(np.full(n, place)), pa.array(np.full(n, query_id)),
                 pa.array(found), pa.array(scores.astype(np.int64))], names=["block", "place", "query_id", "id", "score"])
        best.clear()

    for batch in batches:
        for row in batch.to_pylist():
            size = row["dimensions"]
            ids = np.frombuffer(row["ids"], dtype=np.int64)
            body = np.frombuffer(row["body"]).reshape(size, len(ids))
            squares = np.add.reduceat(body ** 2, np.arange(0, size, GROUP), axis=0) if size else np.zeros((0, len(ids)))
            rest = np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(len(ids))]))
            queries = np.frombuffer(row["q_body"]).reshape(size, -1).T
            query_ids = np.frombuffer(row["q_ids"], dtype=np.int64)
            places = np.frombuffer(row["q_places"], dtype=np.int64)
            for query, query_id, place in zip(queries, query_ids, places):
                key = (row["q_block"], int(place))
                _, old_ids, old = best.get(key, (0, ids[:0], np.zeros(0)))
                own = int(place) if row["block"] == row["q_block"] else -1
                found, scores = best_products(query, body, rest, k, old[-1] if len(old) == k else -np.inf, own)
                found, scores = np.append(old_ids, ids[found]), np.append(old, scores)
                order = np.lexsort((found, -scores))[:k]
                best[key] = (int(query_id), found[order], scores[order])
            if len(best) > HELD_QUERIES:
                yield from passed_on()
    yield from passed_on()


def _queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The query columns of each block, in packs of ``QUERY_ROWS``."""
    for batch in batches:
        for row in batch.to_pylist():
            places = np.flatnonzero(np.frombuffer(row["is_query"], dtype=bool))
            ids = np.frombuffer(row["ids"], dtype=np.int64)
            body = np.frombuffer(row["body"]).reshape(row["dimensions"], len(ids))
            for start in range(0, len(places), QUERY_ROWS):
                part = places[start:start + QUERY_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int64()), pa.array([row["dimensions"]], pa.int32()),
                     pa.array([part.tobytes()]), pa.array([ids[part].tobytes()]),
                     pa.array([np.ascontiguousarray(body[:, part]).tobytes()])],
                    names=["q_block", "dimensions", "q_places", "q_ids", "q_body"])


def _meetings(blocks: DataFrame, queries: DataFrame, query_bytes: int) -> DataFrame:
    """Every block beside every pack of queries of its dimensions; whole blocks meet here, not rows.

    Queries of up to ``query_bytes`` are sent to all tasks. More are cut into parts of that
    size and the blocks into parts eight times as large; each two parts meet under a key of their own.
    """
    def parts(packs: DataFrame, body: str, size: int) -> int:
        return -(-(packs.agg(F.sum(F.length(body))).first()[0] or 1) // size)

    query_parts = parts(queries, "q_body", query_bytes)
    if query_parts == 1:
        return blocks.join(F.broadcast(queries), "dimensions")
    block_parts = parts(blocks, "body", 8 * query_bytes)
    part = F.pmod(F.xxhash64("block"), F.lit(block_parts)).cast("int")
    query_part = F.pmod(F.xxhash64("q_block", "q_places"), F.lit(query_parts)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (blocks.withColumn("part", part).withColumn("query_part", every(query_parts))
            .join(queries.withColumn("query_part", query_part).withColumn("part", every(block_parts)),
                  ["dimensions", "part", "query_part"]))


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: float = 1024.0,
                 id_col: str = "vec_id", vector_col: str = "embedding", query_bytes: int = 8 << 20) -> DataFrame:
    """Each query row's ``k`` rows with the largest inner product, of all rows but itself.

    ``is_query`` is an SQL condition that picks the queries. Components are first
    turned into ``floor(scale * x)``; scores are exact up to 2**53. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.
    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part. Vectors are compared with those of their own length.
    A repeated query row gets its own result, in which its copies count as other rows.
    A task holds about ``query_bytes`` of queries at a time, however many there are.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, scale, BLOCK_ROWS),
                             "ids binary, is_query binary, dimensions int, body binary")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "vector_blocks")
    queries = written(blocks.mapInArrow(
        _queries, "q_block long, dimensions int, q_places binary, q_ids binary, q_body binary"), "query_blocks")
    pairs = _meetings(blocks.drop("is_query"), queries, query_bytes)
    found = pairs.mapInArrow(lambda batches: _search(batches, k),
                             "block long, place long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
