"""Jaccard join of word-shingle sets with adaptive multi-match prefixes.

If two sets reach the threshold t, then under any common order of shingles the
first n - ceil(t n) + m shingles of each share at least m. The join uses this twice.

1. Ordered by hash, every distinct set sends a prefix with m near a twentieth of its
   size. Sets of which fewer than m of these occur elsewhere have no partner.
   That settles most of a corpus with a third of its shingles.
2. The others send all their shingles, and those with too few shared ones drop out.
   The rest are ordered by frequency, rarest first.
3. The most typical set of a shingle leads the others. Each set is verified
   against its two closest leaders, which joins large groups of near copies
   with a number of pairs in proportion to their size.
4. Further pairs are searched between the components found so far. Each set
   estimates its candidates from how common its prefix is; the more there are,
   the longer its prefix and the more shared shingles it asks for.

Verification compares the full sets. Links inside a component that is known
already aren't spelled out, since they can't change the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.components import components
from pitchside.llm.shingles import shingle_sets
from pitchside.llm.tables import free_name, written

LEADERS = 2


def _matches(size: int) -> int:
    return 1 + size // 20


def _key(found: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes()))))


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _key(s)) for s in shingle_sets(batch.column("text"))]
        sizes, keys = zip(*sets) if sets else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc", "text_hash"]).columns, pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())],
            names=["doc", "text_hash", "set", "size"])


def _shingles(batches: Iterable[pa.RecordBatch], threshold: float | None) -> Iterator[pa.RecordBatch]:
    """A row per shingle: the prefix that the threshold asks for, or the whole set without one."""
    for batch in batches:
        hashes, keys, sizes = [], [], []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(keys)),
                 pa.array(np.concatenate(sizes))], names=["shingle", "set", "size"])
            for column in (hashes, keys, sizes):
                column.clear()
            return out

        for found in shingle_sets(batch.column("text")):
            n = len(found)
            if n:
                length = n if threshold is None else min(n, n - int(np.ceil(threshold * n - 1e-9)) + _matches(n))
                hashes.append(found[:length])
                keys.append(np.full(length, _key(found), dtype=np.int64))
                sizes.append(np.full(length, n, dtype=np.int32))
                if sum(map(len, hashes)) > 200_000 or len(hashes) > 2_000:
                    yield flush()
        if hashes:
            yield flush()


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (shingle, set), one for each pair whose shingle occurs in another set.

    A shingle's sets may be split between partitions, so a partition's first and
    last row always stay.
    """
    held, matched = None, True
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        shingle, owner = (batch.column(c).to_numpy() for c in ("shingle", "set"))
        fresh = np.append(True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1]))
        batch, shingle = batch.filter(pa.array(fresh)), shingle[fresh]
        beside = shingle[1:] == shingle[:-1]
        behind = np.append(matched, beside)
        yield batch.slice(0, len(shingle) - 1).filter(pa.array(behind[:-1] | beside))
        held, matched = batch.slice(len(shingle) - 1), bool(behind[-1])
    if held is not None:
        yield held


def _verified(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(both >= threshold * (len(x) + len(y) - both) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _verify(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs of sets ``a`` and ``b`` whose Jaccard similarity reaches the threshold."""
    side = {c: texts.select(F.col("set").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")}
    return written(pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "text_a", "text_b")
                   .mapInArrow(lambda batches: _verified(batches, threshold), "a long, b long"), "similar_sets")


def _shared(texts: DataFrame, threshold: float | None, name: str) -> DataFrame:
    """``shingle``, ``set`` and ``size`` for the shingles that occur in more than one set."""
    row = "shingle long, set long, size int"
    return written(texts.select("text").mapInArrow(lambda batches: _shingles(batches, threshold), row)
                   .repartitionByRange("shingle", "set").sortWithinPartitions("shingle", "set")
                   .mapInArrow(_repeated, row), name)


def _matches_of(size: Column) -> Column:
    return (1 + F.floor(size / 20)).cast("int")


def similar_groups(docs: DataFrame, threshold: float = 0.75, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc``, ``text_hash``, ``size``, ``group`` and ``component`` for each row of ``docs``.

    Two documents are linked when the Jaccard similarity of their shingle sets is
    at least ``threshold``; ``component`` is the smallest id that links lead to.
    Texts without words have no links, and their component is their own id.
    ``group`` is a key of the component that doesn't need ids. Rows without an id
    take part; the component of a group of such rows is null.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")
                        ).withColumn("text_hash", F.xxhash64("text"))
    profiles = written(texts.mapInArrow(
        _profiles, f"doc {id_type}, text_hash long, set long, size long"), "shingle_profiles")

    # 1: sets that have enough of their prefix in common with others.
    size = F.col("size")
    needed = F.ceil(size * threshold - 1e-9)
    active = written(
        _shared(texts, threshold, "shared_prefixes").groupBy("set")
        .agg(F.max("size").alias("size"), F.count("*").alias("shared"))
        .where(F.col("shared") >= _matches_of(needed)).select("set"), "active_sets")
    one_each = (profiles.join(active, "set", "left_semi").groupBy("set")
                .agg(F.min(F.struct("doc", "text_hash")).alias("row"))
                .select("set", F.col("row.doc").alias("one"), F.col("row.text_hash").alias("hash")))
    set_texts = written(
        texts.join(one_each, (F.col("text_hash") == F.col("hash")) & F.col("doc").eqNullSafe(F.col("one")))
        .select("set", "text"), "set_texts")

    # 2: of these, sets that share enough of all their shingles, ordered rarest first.
    shared = _shared(set_texts, None, "shared_shingles")
    enough = written(shared.groupBy("set").agg(F.max("size").alias("size"), F.count("*").alias("shared"))
                     .where(F.col("shared") >= needed).select("set"), "overlapping_sets")
    shared = shared.join(enough, "set")
    sets = shared.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("set")
    prefix = written(
        shared.join(sets, "shingle")
        .withColumn("shared", F.count("*").over(own))
        .withColumn("typical", F.sum("sets").over(own) / size)
        .withColumn("rank", size - F.col("shared") + F.row_number().over(own.orderBy("sets", "shingle")) - 1)
        .where(F.col("rank") < size - needed + _matches_of(size)), "frequency_prefixes")

    # 3: each set against the leaders that it shares most with.
    leaders = prefix.groupBy("shingle").agg(F.max(F.struct("typical", "set")).alias("lead"))
    closest = Window.partitionBy("set").orderBy(F.desc("hits"), "b")
    pairs = (prefix.join(leaders, "shingle").select("set", F.col("lead.set").alias("b")).where("set <> b")
             .groupBy("set", "b").agg(F.count("*").alias("hits"))
             .withColumn("n", F.row_number().over(closest)).where(F.col("n") <= LEADERS)
             .select(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).distinct())
    known = components(_verify(pairs, set_texts, threshold))

    # 4: the remaining pairs, between components. Sets of sizes p and q that reach the
    # threshold t share t / (1 + t) of p + q, which neither can if it has fewer shared shingles.
    share = threshold / (1 + threshold)
    labelled = written(
        prefix.join(known, prefix["set"] == known["node"], "left")
        .select("shingle", "set", "size", "shared", "rank", F.coalesce("root", "set").alias("part")), "labelled_prefixes")
    open_ = (labelled.groupBy("shingle")
             .agg(F.count("*").alias("sets"), F.min("size").alias("least"),
                  F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low <> high").select("shingle", "sets", "least"))
    open_ = written(
        labelled.join(open_, "shingle")
        .where(F.col("shared") >= share * (size + F.greatest(F.col("least"), needed)) - 1e-9), "open_prefixes")
    # Candidates are estimated for partners of the same size, which need the shortest prefix.
    # Each match more adds a joined row per candidate, so it takes a hundred times as many.
    short = size - F.ceil(2 * share * size - 1e-9)
    cost = open_.groupBy("set").agg(F.sum(F.when(F.col("rank") <= short, F.col("sets") - 1)).alias("cost"))
    matches = F.least(_matches_of(size), 1 + F.floor(F.log10(1 + F.coalesce("cost", F.lit(0))) / 2)).cast("int")
    open_ = written(open_.join(cost, "set").withColumn("matches", matches)
                    .where(F.col("rank") < size - needed + F.col("matches"))
                    .select("shingle", "set", "size", "shared", "part", "matches", "rank"), "adaptive_prefixes")
    x, y = open_.alias("x"), open_.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    overlap, asked = F.ceil(share * sizes - 1e-9), F.least("x.matches", "y.matches")
    near = ((F.least("x.shared", "y.shared") >= overlap) & (F.least("x.size", "y.size") >= overlap)
            & (F.col("x.rank") < F.col("x.size") - overlap + asked)
            & (F.col("y.rank") < F.col("y.size") - overlap + asked))
    behind = F.least(F.col("x.size") - F.col("x.rank"), F.col("y.size") - F.col("y.rank")) - 1
    pairs = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set") < F.col("y.set"))
                    & (F.col("x.part") != F.col("y.part")) & near)
             .groupBy(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
             .agg(F.count("*").alias("hits"), F.min(asked).alias("asked"), F.min(behind).alias("behind"),
                  F.max(sizes).alias("sizes"))
             # After their last common prefix shingle, the sets can share what the shorter rest holds.
             .where((F.col("hits") >= F.col("asked")) & (F.col("hits") + F.col("behind") >= share * F.col("sizes") - 1e-9))
             .select("a", "b"))
    more = _verify(written(pairs, "candidate_sets"), set_texts, threshold)
    known = components(known.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    rows = (profiles.join(known, profiles["set"] == known["node"], "left")
            .select("doc", "text_hash", "set", "size", F.coalesce("root", "set").alias("part")))
    rows = written(rows, "similar_groups")
    smallest = rows.groupBy("part").agg(F.min("doc").alias("component"))
    return (rows.join(smallest, "part")
            .select("doc", "text_hash", "size", F.col("part").alias("group"),
                    F.when(F.col("size") == 0, F.col("doc")).otherwise(F.col("component")).alias("component")))


def drop_similar(docs: DataFrame, threshold: float = 0.75, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of similar texts, the one with the smallest id.

    Texts without words are kept, all of them. Where a group's smallest id is
    repeated, the row with the smallest text hash stays, and of equal rows one.
    """
    names = {c: free_name(docs, f"{c}_of_group") for c in ("doc", "text_hash")}
    groups = written(similar_groups(docs, threshold, id_col, text_col).where("size > 0")
                     .withColumn("row", F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text_hash"))
                     .groupBy("group", "row").agg(F.count("*").alias("rows")), "grouped_rows")
    kept = groups.groupBy("group").agg(F.min("row").alias("first"))
    placed = groups.join(kept, "group").select(
        *[F.col(f"row.{c}").alias(n) for c, n in names.items()],
        (F.col("row") == F.col("first")).alias("kept"), "rows")
    placed = written(placed.where("not kept or rows > 1"), "similar_rows")

    def same_row(other: DataFrame) -> Column:
        return (F.xxhash64(text_col) == other[names["text_hash"]]) & F.col(id_col).eqNullSafe(other[names["doc"]])

    dropped, repeated = placed.where("not kept"), placed.where("kept")
    docs = docs.join(dropped, same_row(dropped), "left_anti")
    if not repeated.head(1):
        return docs
    return docs.join(repeated, same_row(repeated), "left_anti").union(
        docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates([id_col, text_col]))
