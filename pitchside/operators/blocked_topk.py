"""Exact top-k neighbour search inside groups, spread over block pairs.

Scoring every item of a group against every other is quadratic, and a single
group may hold a large share of all items. Each group is therefore cut into
blocks of at most ``block_size`` items (by a hash of the item id); every
(left block, right block) pair of a group becomes one ``cogroup`` task that
scores its items with NumPy and returns only each left item's local top k.
A final window keeps the global top k per item. No task holds more than two
blocks, and no all-pairs table is ever written: each block pair emits at most
``k`` rows per left item.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.shipping import ship_by_value

ship_by_value(__name__)

DEFAULT_BLOCK_SIZE = 512


def _block_counts(items: DataFrame, group: Sequence[str], block_size: int, name: str) -> DataFrame:
    """Per group, the number of blocks of at most ``block_size`` items."""
    return (items.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
            .select(*group, F.ceil(F.col("_n") / block_size).cast("int").alias(name)))


def blocked_top_k(left: DataFrame, right: DataFrame, group: Sequence[str], id_col: str,
                  k: int, score_block: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray],
                  higher_is_better: bool, out_schema_extra: str,
                  exclude_self: bool = True, block_size: int = DEFAULT_BLOCK_SIZE,
                  tie_col: str | None = None) -> DataFrame:
    """For each left item, its k best right items of the same group.

    ``score_block(l, r)`` returns an ``len(l) x len(r)`` score matrix for two
    pandas blocks. Ties are broken by ``tie_col`` of the right item (default
    its id), ascending. Returns ``group..., <id>, other_<id>, score, rank``
    plus ``other_<tie_col>`` when it differs from the id.
    """
    tie_col = tie_col or id_col
    # Fresh column identities, so a self-search is not an ambiguous self-join.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    group_list = list(group)
    # Block counts per group: one small row per group, joined on the group key.
    nb = _block_counts(left, group_list, block_size, "_nbl").join(
        _block_counts(right, group_list, block_size, "_nbr"), group_list)
    blk = lambda n: F.pmod(F.xxhash64(F.col(id_col)), F.col(n)).cast("int")
    # Left block bl meets every right block br of its group, and vice versa.
    lx = (left.join(nb, group_list).withColumn("_bl", blk("_nbl"))
          .withColumn("_br", F.explode(F.sequence(F.lit(0), F.col("_nbr") - 1))))
    nb_again = nb.select(*[F.col(c).alias(c) for c in nb.columns])
    rx = (right.join(nb_again, group_list).withColumn("_br", blk("_nbr"))
          .withColumn("_bl", F.explode(F.sequence(F.lit(0), F.col("_nbl") - 1))))
    keys = [*group_list, "_bl", "_br"]
    other_id, other_tie = f"other_{id_col}", f"other_{tie_col}"
    tie_extra = "" if tie_col == id_col else f", {other_tie} string"

    def local_top(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        cols = group_list + [id_col, other_id, "score"] + ([] if tie_col == id_col else [other_tie])
        if l_pdf.empty or r_pdf.empty:
            return pd.DataFrame(columns=cols)
        scores = np.asarray(score_block(l_pdf, r_pdf), dtype=np.float64)
        key = -scores if higher_is_better else scores.copy()
        l_ids, r_ids = l_pdf[id_col].to_numpy(), r_pdf[id_col].to_numpy()
        if exclude_self:
            key[l_ids[:, None] == r_ids[None, :]] = np.inf
        r_ties = r_pdf[tie_col].to_numpy()
        tie_rank = np.argsort(np.argsort(r_ties, kind="stable"), kind="stable")
        # Candidates: everything at or below each row's k-th key, so ties at
        # the cut are all kept; then an exact sort on (row, key, tie).
        kk = min(k, key.shape[1])
        kth = np.partition(key, kk - 1, axis=1)[:, kk - 1]
        rows, cand = np.nonzero((key <= kth[:, None]) & np.isfinite(key))
        order = np.lexsort((tie_rank[cand], key[rows, cand], rows))
        rows, cand = rows[order], cand[order]
        starts = np.searchsorted(rows, rows, side="left")
        keep = (np.arange(len(rows)) - starts) < k
        rows, cand = rows[keep], cand[keep]
        out = {c: l_pdf[c].to_numpy()[rows] for c in group_list}
        out[id_col] = l_ids[rows]
        out[other_id] = r_ids[cand]
        out["score"] = scores[rows, cand]
        if tie_col != id_col:
            out[other_tie] = r_ties[cand]
        return pd.DataFrame(out, columns=cols)

    group_types = ", ".join(f"{g} {left.schema[g].dataType.simpleString()}" for g in group_list)
    id_type = left.schema[id_col].dataType.simpleString()
    schema = (f"{group_types + ', ' if group_types else ''}{id_col} {id_type}, "
              f"{other_id} {id_type}, score double{tie_extra}{out_schema_extra}")
    partial = lx.groupBy(*keys).cogroup(rx.groupBy(*keys)).applyInPandas(local_top, schema)
    order = F.col("score").desc() if higher_is_better else F.col("score").asc()
    w = Window.partitionBy(*group_list, id_col).orderBy(order, F.col(other_tie).asc())
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
