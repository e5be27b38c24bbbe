"""Line dedup: lines that many documents share stay in one of them.

Line hashes are range-partitioned with their document, sorted by hash, newest
document and position, and streamed: the first document of a hash's run keeps the
line, the rest lose it. A very common line spans several partitions; the run that
a partition opens with is left open there and settled from one count per run.
What comes back is a compressed keep bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchside.llm.tables import SPACE, free_name, written

DROP, OPEN, RUN = 0, 1, 2
_PAD = SPACE.encode()


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The stripped line with A-Z lower-cased; None if it has under ``min_chars`` code points."""
    key = line.strip(_PAD).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return key


def _hashed_lines(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, positions, totals = [], [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            lines = text.split(b"\n")
            for position, line in enumerate(lines):
                key = line_key(line, min_chars)
                if key is not None:
                    digests.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    positions.append(position)
                    totals.append(len(lines))
        halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
        documents = batch.select(["doc", "text_hash"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *documents.columns,
             pa.array(positions, pa.int32()), pa.array(totals, pa.int32())],
            names=["a", "b", "doc", "text_hash", "position", "n_lines"])


def settle_runs(rows: Iterable[tuple], min_docs: int) -> Iterator[tuple]:
    """Decide the lines of one sorted partition.

    ``rows`` are (a, b, doc, text_hash, position, n_lines) in the order of hash
    and descending document. Yields the same with a kind before and a number
    behind: lines to ``DROP``, lines left ``OPEN`` because their run may go on in
    another partition, and one ``RUN`` row for each such run with its documents here.
    Lines of ``min_docs`` - 1 documents are held back at most.
    """
    min_docs, end = max(min_docs, 2), None
    for number, (key, run) in enumerate(groupby(rows, key=lambda r: r[:2])):
        held, first, docs = [], None, 0
        for doc, lines in groupby(run, key=lambda r: r[2]):
            docs += 1
            first = doc if docs == 1 else first
            if number == 0:
                yield from ((OPEN, *r, 0) for r in lines)
            elif docs < min_docs:
                held.append(list(lines))
            else:
                yield from ((DROP, *r, 0) for waiting in held[1:] for r in waiting)
                yield from ((DROP, *r, 0) for r in lines)
                held = []
        end = (RUN, *key, first, None, None, None, docs)
        if number == 0:
            yield end
            end = None
    if end:
        yield from ((OPEN, *r, 0) for waiting in held for r in waiting)
        yield end


def keep_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``text_hash`` and ``keep`` for each document that loses lines.

    A line whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stays only in the document with the largest id. ``keep``
    is a zlib-compressed bitmap with one bit per line. Documents without an id are
    neither counted nor cut; rows that share an id count as one document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
             .where("doc IS NOT NULL AND text IS NOT NULL").withColumn("text_hash", F.xxhash64("text")))
    line = f"a long, b long, doc {id_type}, text_hash long, position int, n_lines int"
    lines = (texts.mapInArrow(lambda batches: _hashed_lines(batches, min_chars), line)
             .repartitionByRange("a", "b", F.desc("doc"))
             .sortWithinPartitions("a", "b", F.desc("doc"), "position"))
    names = ["kind", "a", "b", "doc", "text_hash", "position", "n_lines", "docs"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_type: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kept_type[:] = [batch.schema.field("doc").type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        settled = settle_runs(rows(), min_docs)
        while chunk := [row for _, row in zip(range(20_000), settled)]:
            types = [pa.int32(), pa.int64(), pa.int64(), *kept_type, pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(zip(*chunk), types)], names=names)

    settled = written(lines.mapInArrow(stream, f"kind int, {line}, docs long"), "line_runs")
    # Two runs per partition at most, whatever their length.
    runs = (settled.where(F.col("kind") == RUN).groupBy("a", "b")
            .agg(F.sum("docs").alias("total"), F.max("doc").alias("keeper")).where(F.col("total") >= min_docs))
    left_open = (settled.where(F.col("kind") == OPEN).join(F.broadcast(runs), ["a", "b"])
                 .where(F.col("doc") != F.col("keeper")))
    columns = ["doc", "text_hash", "position", "n_lines"]
    dropped = settled.where(F.col("kind") == DROP).select(*columns).union(left_open.select(*columns))

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series, n_lines: pd.Series) -> pd.Series:
        def one(gone: np.ndarray, n: int) -> bytes:
            keep = np.ones(n, dtype=bool)
            keep[gone] = False
            return zlib.compress(np.packbits(keep).tobytes())
        return pd.Series([one(p, n) for p, n in zip(positions, n_lines)])

    return (dropped.groupBy("doc", "text_hash")
            .agg(F.collect_set("position").alias("positions"), F.max("n_lines").alias("n_lines"))
            .select("doc", "text_hash", F.size("positions").cast("long").alias("n_dropped"),
                    bitmap("positions", "n_lines").alias("keep")))


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of ``text`` whose bit in ``keep`` is set, joined again; null where either is null."""
    def one(t: str | None, k: bytes | None) -> str | None:
        if t is None or k is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), dtype=np.uint8))
        return "\n".join(line for line, bit in zip(t.split("\n"), bits) if bit)
    return pd.Series([one(t, k) for t, k in zip(text, keep)], dtype=object)


def dedup_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the shared lines taken out of the text, and ``n_dropped``.

    See ``keep_bitmaps``. Null texts stay null.
    """
    names = {c: free_name(docs, f"{c}_of_lines") for c in ("doc", "text_hash", "keep")}
    count = free_name(docs, "n_dropped")
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, id_col, text_col).select(
        *[F.col(c).alias(n) for c, n in names.items()], F.col("n_dropped").alias(count))
    text, keep = F.col(text_col), F.col(names["keep"])
    cut: Column = kept_lines(F.when(keep.isNotNull(), text), keep)
    return (docs.join(bitmaps, (F.col(id_col) == F.col(names["doc"]))
                      & (F.xxhash64(text) == F.col(names["text_hash"])), "left")
            .withColumn(text_col, F.when(keep.isNull(), text).otherwise(cut))
            .withColumn(count, F.coalesce(count, F.lit(0)).cast("long"))
            .drop(*names.values()))
