"""Cosine similarity of places by rating, review count and category labels.

A place's vector is ``[avg_rating, num_of_reviews, 1 per distinct label]``,
unscaled, so the dot product of two places is
``r1*r2 + n1*n2 + |labels1 ∩ labels2|`` and a squared norm is
``r² + n² + |labels|``. A zero vector scores 0 against everything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.shipping import ship_by_value
from pitchside.operators.blocked_topk import blocked_top_k
from pitchside.operators.pivots import checkpointed
from pitchside.operators.relational import keep_first, top_k

ship_by_value(__name__)

MAX_BANDS = 256

def candidate_order() -> list:
    """Lowest gmap_id first; among rows of one gmap_id, smallest rating, count, url and categories."""
    return [("gmap_id", "nulls_last"), "avg_rating", "num_of_reviews", "url", "category"]


def candidates(places: DataFrame) -> DataFrame:
    """One place per (stadium, name), the lowest gmap_id winning, with its
    similarity features: rating and count (null as 0) and distinct labels.

    A place listed twice under one gmap_id (a changed rating or count) keeps
    the row with the smallest (avg_rating, num_of_reviews, url, category), nulls first.
    """
    firsts = keep_first(places.where(F.col("stadium").isNotNull() & F.col("name").isNotNull()),
                        ["stadium", "name"], candidate_order())
    return firsts.select(
        "stadium", "name", "gmap_id", "avg_rating", "url",
        F.coalesce("avg_rating", F.lit(0.0)).alias("_r"),
        F.coalesce(F.col("num_of_reviews").cast("double"), F.lit(0.0)).alias("_n"),
        F.coalesce(F.array_distinct(F.filter("category", lambda x: x.isNotNull())),
                   F.array().cast("array<string>")).alias("_labels"))


def cosine(r1: Column, n1: Column, l1: Column, r2: Column, n2: Column, l2: Column) -> Column:
    """Cosine of two place vectors as Spark expressions; 0 for a zero vector."""
    dot = r1 * r2 + n1 * n2 + F.size(F.array_intersect(l1, l2))
    norm1 = r1 * r1 + n1 * n1 + F.size(l1)
    norm2 = r2 * r2 + n2 * n2 + F.size(l2)
    return F.when((norm1 == 0) | (norm2 == 0), F.lit(0.0)) \
        .otherwise(dot / (F.sqrt(norm1) * F.sqrt(norm2)))


def cosine_block(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Cosine scores of two blocks of places, the same formula as :func:`cosine`."""
    vocab = {}
    for labels in list(left["_labels"]) + list(right["_labels"]):
        for x in labels:
            vocab.setdefault(x, len(vocab))

    def hot(labels) -> np.ndarray:
        m = np.zeros((len(labels), max(len(vocab), 1)))
        for i, ls in enumerate(labels):
            for x in ls:
                m[i, vocab[x]] = 1
        return m

    hl, hr = hot(list(left["_labels"])), hot(list(right["_labels"]))
    common = hl @ hr.T
    rl, nl = left["_r"].to_numpy(float), left["_n"].to_numpy(float)
    rr, nr = right["_r"].to_numpy(float), right["_n"].to_numpy(float)
    dot = rl[:, None] * rr[None, :] + nl[:, None] * nr[None, :] + common
    norm_l = rl * rl + nl * nl + hl.sum(axis=1)
    norm_r = rr * rr + nr * nr + hr.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = dot / (np.sqrt(norm_l)[:, None] * np.sqrt(norm_r)[None, :])
    zero = (norm_l[:, None] == 0) | (norm_r[None, :] == 0)
    return np.where(zero, 0.0, score)


def similar_to(cands: DataFrame, stadium: str, name: str, k: int = 5) -> DataFrame:
    """The k candidates of ``stadium`` most similar to the place ``name``.

    The name is matched exactly, else ignoring case (the first such name in
    code-point order); a missing place raises ``LookupError``. The query
    place's single row is the only thing broadcast.
    """
    at = cands.where(F.col("stadium") == stadium)
    exact = at.where(F.col("name") == name)
    query = exact if not exact.isEmpty() else (
        at.where(F.lower("name") == name.lower()).orderBy("name").limit(1))
    if query.isEmpty():
        raise LookupError(f"place {name!r} not found at stadium {stadium!r}")
    q = query.select(F.col("name").alias("_q_name"), F.col("_r").alias("_q_r"),
                     F.col("_n").alias("_q_n"), F.col("_labels").alias("_q_labels"))
    scored = (at.join(F.broadcast(q), F.col("name") != F.col("_q_name"), "inner")
              .withColumn("score", cosine(F.col("_r"), F.col("_n"), F.col("_labels"),
                                          F.col("_q_r"), F.col("_q_n"), F.col("_q_labels"))))
    ranked = top_k(scored, ["score"], k, ascending=[False], tie_breaks=["name"])
    return ranked.select("name", "avg_rating", "url", "stadium", "score", "rank")


def similar_all(cands: DataFrame, k: int = 5, block_size: int = 512, band_rows: int = 256) -> DataFrame:
    """For every candidate, its k most similar other candidates of the same stadium.

    The angle between the review count and the rest of a vector bounds the score:
    two places score at most the cosine of the difference of their angles. A stadium's
    places are dealt into bands of about ``band_rows`` by angle. A place is compared with its
    own band first, and then only with the bands that can still hold one of its best k.
    """
    items = checkpointed(_with_bands(cands.select("stadium", "name", "_r", "_n", "_labels"), band_rows))
    vectors, zeros = items.where("_band >= 0"), items.where("_band < 0")
    # A zero vector scores 0 against everything, so only the names decide and k of them are enough.
    index = vectors.unionByName(top_k(zeros, ["name"], k, per=["stadium"]).drop("rank"))

    def compare(queries: DataFrame) -> DataFrame:
        return blocked_top_k(queries.select("stadium", "_band", "name", "_r", "_n", "_labels"), index.drop("_angle"),
                             ["stadium", "_band"], "name", k, cosine_block, higher_is_better=True, out_schema_extra="",
                             block_size=block_size).select("stadium", "name", "other_name", "score")

    def ranked(found: DataFrame) -> DataFrame:
        best = top_k(found, ["score"], k, ascending=[False], tie_breaks=["other_name"], per=["stadium", "name"])
        return best.select("stadium", "name", "rank", F.col("other_name").alias("similar_name"), "score")

    if items.where("_band != 0").isEmpty():
        return ranked(compare(vectors))
    own = checkpointed(compare(vectors))
    limits = own.groupBy("stadium", "name").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("_limit"))
    rest = compare(_open_bands(vectors.join(limits, ["stadium", "name"], "left"), index))
    firsts = top_k(items, ["name"], k + 1, per=["stadium"]).select("stadium", F.col("name").alias("other_name"))
    unlike = (zeros.join(firsts, "stadium").where("name != other_name")
              .select("stadium", "name", "other_name", F.lit(0.0).alias("score")))
    return ranked(own.unionByName(rest).unionByName(unlike))


def _with_bands(items: DataFrame, band_rows: int) -> DataFrame:
    """``items`` with their ``_angle`` and ``_band``, which is -1 for zero vectors."""
    beside = F.sqrt(F.col("_r") * F.col("_r") + F.size("_labels"))
    items = items.withColumn("_angle", F.when((beside != 0) | (F.col("_n") != 0), F.atan2(beside, "_n")))
    steps = [i / MAX_BANDS for i in range(1, MAX_BANDS)]
    edges = items.groupBy("stadium").agg(
        F.least(F.ceil(F.count("_angle") / band_rows), F.lit(MAX_BANDS)).cast("int").alias("_bands"),
        F.percentile_approx("_angle", steps).alias("_steps")).select("stadium", F.when(
            F.col("_bands") > 1, F.transform(F.sequence(F.lit(1), F.col("_bands") - 1), lambda i: F.get(
                "_steps", F.floor(i * MAX_BANDS / F.col("_bands")).cast("int") - 1))).otherwise(F.array().cast("array<double>"))
        .alias("_edges"))
    band = F.when(F.col("_angle").isNull(), -1).otherwise(F.size(F.filter("_edges", lambda e: e < F.col("_angle"))))
    return items.join(edges, "stadium").withColumn("_band", band).drop("_edges")


def _open_bands(queries: DataFrame, index: DataFrame) -> DataFrame:
    """A row per query and further band that can hold a place scoring at least the query's ``_limit``."""
    spans = (index.groupBy("stadium", "_band").agg(F.min("_angle").alias("low"), F.max("_angle").alias("high"))
             .groupBy("stadium").agg(F.collect_list(F.struct("_band", "low", "high")).alias("_spans")))

    def is_open(span: Column) -> Column:
        apart = F.greatest(span["low"] - F.col("_angle"), F.col("_angle") - span["high"], F.lit(0.0))
        most = F.when(span["_band"] < 0, 0.0).otherwise(F.cos(apart))
        # The margin covers rounding.
        return (span["_band"] != F.col("_band")) & (F.col("_limit").isNull() | (most + 1e-9 >= F.col("_limit")))

    visits = queries.join(spans, "stadium").withColumn("_visit", F.explode(F.filter("_spans", is_open)))
    return visits.withColumn("_band", F.col("_visit._band")).drop("_visit", "_spans")


def multi_hot(cands: DataFrame) -> DataFrame:
    """0/1 indicator per (candidate, label) over the labels of all candidates.

    The result has a row for each such pair by definition, so each candidate
    meets the whole vocabulary, which stays a table of any size.
    """
    vocabulary = cands.select(F.explode("_labels").alias("label")).distinct()
    return (cands.select("stadium", "name", "_labels").crossJoin(vocabulary)
            .select("stadium", "name", "label",
                    F.array_contains("_labels", F.col("label")).cast("int").alias("value")))
