"""Generic table operators: dedup, ranking, numbering, unions and profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orders(cols: Sequence[str], ascending: Sequence[bool] | None) -> list[Column]:
    ascending = list(ascending) if ascending is not None else [True] * len(cols)
    return [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
            for c, a in zip(cols, ascending)]


def top_k(df: DataFrame, order_by: Sequence[str], k: int,
          ascending: Sequence[bool] | None = None, tie_breaks: Sequence[str] = (),
          per: Sequence[str] = ()) -> DataFrame:
    """The first k rows by ``order_by`` then ``tie_breaks`` (ascending), with a
    1-based ``rank`` column; per group when ``per`` is given.

    Missing values sort last in both directions. Spark pushes the rank limit
    into the sort (``WindowGroupLimit``), so each task keeps at most k rows
    per group before the shuffle's final ranking.
    """
    orders = _orders(order_by, ascending) + [F.col(c).asc_nulls_last() for c in tie_breaks]
    w = (Window.partitionBy(*per) if per else Window.partitionBy()).orderBy(*orders)
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def rank_rows(df: DataFrame, order_by: Sequence[str], ascending: Sequence[bool] | None = None,
              tie_breaks: Sequence[str] = (), per: Sequence[str] = ()) -> DataFrame:
    """Every row with its 1-based ``rank`` by ``order_by`` then ``tie_breaks``.

    Meant for aggregated rows (one per team, place or label), whose number
    does not grow with the raw data."""
    orders = _orders(order_by, ascending) + [F.col(c).asc_nulls_last() for c in tie_breaks]
    w = (Window.partitionBy(*per) if per else Window.partitionBy()).orderBy(*orders)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def keep_first(df: DataFrame, keys: Sequence[str],
               order_by: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Keep the first row of each key group by an explicit ascending order
    (null keys form one group).

    ``order_by`` lists columns, each either a name (nulls first) or a
    ``(name, "nulls_last")`` pair. The first row is found with a grouped
    ``min`` over a struct of the order columns and the row, so every task
    reduces its share of a group before the shuffle and a hot key never
    reaches one task whole; rows tied on the order columns are told apart by
    their remaining values, so the choice is deterministic.
    """
    parts = []
    for i, o in enumerate(order_by):
        name, nulls = (o, "nulls_first") if isinstance(o, str) else o
        if nulls == "nulls_last":
            parts.append(F.col(name).isNull().alias(f"_o{i}_null"))
        parts.append(F.col(name).alias(f"_o{i}"))
    rest = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*parts, F.struct(*[F.col(c) for c in rest]).alias("_row")))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def surrogate_key(df: DataFrame, order_by: Sequence[str], name: str = "id") -> DataFrame:
    """Number rows 1..n in ``order_by`` order without gathering them in one task.

    Rows are range-partitioned on the order and checkpointed with their place in
    it. Each partition's rows are then shifted by the counts of the partitions
    before it. The checkpoint matters: partition numbers that are computed twice
    may differ, and rows would be lost in the join.
    """
    from pitchside.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
              # The upper bits of the id are the partition, the lower 33 the row in it.
              .withColumn("_pid", F.shiftright("_mid", 33)))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    row = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + row + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; columns absent from a table become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row dedup, null equal to null; lists and structs compare by value."""
    return df.dropDuplicates()


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows and the rows repeating an earlier one.

    Grouping by every column (partial aggregation first) keeps a heavily
    repeated row from reaching one task more than once per map task.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicates"))


def category_counts(df: DataFrame, col: str = "category", out: str = "places") -> DataFrame:
    """Occurrences of each list element; null lists and null elements add nothing."""
    return (df.select(F.explode(col).alias(col)).where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias(out)))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: its type, non-null count and the table's row count.

    A single aggregation pass computes every count; the result is then
    unpivoted into rows.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def merge_history(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Union-distinct of the stored history and new rows; absent history is empty."""
    merged = new if old is None else old.unionByName(new)
    return merged.dropDuplicates()


def upsert_history(old: DataFrame, new: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Keep every distinct stored row and add, for each key not yet stored,
    the first new row by ``order_by``. A key already stored is never readmitted."""
    old_d = old.dropDuplicates()
    fresh = keep_first(new, keys, order_by)
    old_keys = old_d.select(*keys).dropDuplicates()
    cond = reduce(lambda a, b: a & b, [fresh[k].eqNullSafe(old_keys[k]) for k in keys])
    added = fresh.join(old_keys, cond, "left_anti")
    return old_d.unionByName(added.select(*old_d.columns))


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort with missing values last in both directions."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*_orders(by, asc))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Strict casts: a value that does not convert fails the job (under ANSI
    mode) instead of silently becoming null."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with a value in every column of ``subset``."""
    return df.dropna(subset=list(subset))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail early when an input lacks a column the job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def collapse_duplicate_columns(df: DataFrame, how: str = "first") -> DataFrame:
    """One column per name where an input carries several of the same name
    (as stacked CSV exports do): ``first`` keeps the first, ``coalesce``
    takes the first non-null value across them."""
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    out = []
    for name in dict.fromkeys(names):
        same = [f"_c{i}" for i, n in enumerate(names) if n == name]
        col = F.col(same[0]) if how == "first" or len(same) == 1 else F.coalesce(*same)
        out.append(col.alias(name))
    return positional.select(*out)


def align_features(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two feature blocks on ``key``; a feature missing
    on one side becomes 0."""
    joined = left.join(right, key, "full")
    numeric = [f.name for f in joined.schema.fields
               if f.name != key and isinstance(f.dataType, T.NumericType)]
    return joined.fillna(0, numeric)


def stringify_nested(df: DataFrame) -> DataFrame:
    """Every list, map or struct column as its JSON text (null stays null)."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])
