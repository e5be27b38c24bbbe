"""Toxicity scores from gradient-boosted trees over a few dense text features.

The lexicon isn't given: word beginnings that are far more frequent in texts
labelled toxic become its stems, so it follows the languages of the corpus. The
trees see how dense its stems are, how near they are to words that address the
reader, and how much of the text is capitals, punctuation and disguised spelling.
Isotonic regression on rows that the trees haven't seen turns their output into
a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.similarity_join import similar_groups
from pitchside.llm.tables import free_name, written

STEM_SIZES = (4, 5, 6, 8)
NEAR = 6
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split())
# Signs that stand for letters in disguised spelling.
DISGUISE = str.maketrans("013457@$!|+", "oieastasiit")
_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¿¡«»“”„…"
_CLASSES = np.zeros((256, 5))
_CLASSES[65:91, 0] = 1
_CLASSES[97:123, 1] = 1
_CLASSES[[33, 63], 2] = 1
_CLASSES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 3] = 1
_CLASSES[48:58, 4] = 1


def _plain(word: str) -> str:
    """The word in lower case without signs at its ends, letters restored where signs stand inside."""
    word = word.strip(_EDGE).lower()
    return word if word.isalpha() else word.translate(DISGUISE)


def stems(text: str) -> set[str]:
    words = {_plain(w) for w in text.split()}
    return {w[:n] for w in words for n in STEM_SIZES if len(w) >= n}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text; null and empty texts have all zeros."""
    if not text:
        return [0.0] * 12
    words = text.split()
    hits, weight, kinds, disguised, address = [], 0.0, set(), 0, []
    for at, word in enumerate(words):
        if not word.isalpha():
            core = word.strip(_EDGE)
            disguised += not core.isalpha() and any(c.isalpha() for c in core)
            word = core if core.isalpha() else core.lower().translate(DISGUISE)
        word = word.lower()
        if word in SECOND_PERSON:
            address.append(at)
        best = max((lexicon.get(word[:n], 0.0) for n in STEM_SIZES), default=0.0)
        if best:
            hits.append(at)
            weight += best
            kinds.add(word)
    near = 0
    if hits and address:
        hits_at = np.array(hits)
        first, last = np.searchsorted(address, [hits_at - NEAR, hits_at + NEAR + 1])
        near = np.count_nonzero(first < last)
    count = max(len(words), 1)
    upper, lower, calls, signs, digits = (
        np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256) @ _CLASSES)
    letters = max(upper + lower, 1)
    return [math.log1p(len(words)), len(hits) / count, math.log1p(len(hits)), weight / count, weight / max(len(hits), 1),
            float(len(kinds)), near / count, upper / letters, calls / len(text), signs / len(text),
            digits / len(text), disguised / count]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon) for t in texts], dtype=object)
    return array_to_vector(F.pandas_udf(features, "array<double>")(text))


def _stem_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(s, y) for t, y in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
                 for s in stems(t or "")]
        names, labels = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(labels, pa.int32())],
                                         names=["stem", "toxic"])


def learn_lexicon(rows: DataFrame, min_ratio: float = 4.0, min_share: float = 0.02, size: int = 2000) -> dict[str, float]:
    """The ``size`` most telling stems with their log ratio of rates in toxic and other texts.

    A stem is in at least ``min_share`` of the toxic texts, so one language's words suffice.
    Near copies count once, or a copied text would pass for vocabulary; whole texts are
    compared, so those that only open alike all count.
    """
    groups = similar_groups(rows, id_col="id").select("text_hash", "group").distinct()
    once = written(rows.join(groups, F.xxhash64("text") == F.col("text_hash"))
                   .groupBy("group", "toxic").agg(F.min("text").alias("text")), "lexicon_texts")
    totals = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0) + 1, totals.get(0, 0) + 1

    def rate(label: int, total: int) -> Column:
        return (F.count_if(F.col("toxic") == label) + 0.5) / total

    found = (once.select("text", F.col("toxic").cast("int").alias("toxic"))
             .mapInArrow(_stem_rows, "stem string, toxic int")
             .groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("seen"),
                                  (rate(1, toxic) / rate(0, other)).alias("ratio"))
             .where((F.col("ratio") >= min_ratio) & (F.col("seen") >= max(3.0, min_share * toxic)))
             .orderBy(F.desc(F.col("seen") * F.log("ratio")), "stem").limit(size).collect())
    return {r["stem"]: math.log(r["ratio"]) for r in found}


@dataclass
class ToxicityModel:
    """A fitted scorer; without trees it has learnt nothing and every text scores 0."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "toxicity") -> DataFrame:
        """``docs`` with a column ``name``: the probability that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(0.0))
        used = {c: free_name(docs, f"{name}_{c}") for c in ("features", "raw", "probability", "predicted", "fit")}
        found = docs.withColumn(used["features"], feature_column(F.col(text_col), self.lexicon))
        trees = (self.trees.copy().setFeaturesCol(used["features"]).setRawPredictionCol(used["raw"])
                 .setProbabilityCol(used["probability"]).setPredictionCol(used["predicted"]))
        found = trees.transform(found)
        raw = vector_to_array(used["probability"])[1]
        score = raw
        if self.calibration is not None:
            found = found.withColumn(used["features"], raw)
            found = (self.calibration.copy().setFeaturesCol(used["features"]).setPredictionCol(used["fit"])
                     .transform(found))
            # Isotonic steps are flat; a thousandth of the trees' output keeps the order inside a step.
            score = 0.999 * F.col(used["fit"]) + 0.001 * F.col(used["features"])
        return found.withColumn(name, F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))).drop(*used.values())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored and
    repeated ones count as toxic if any says so. A quarter of the rows calibrates.
    If one of the classes is missing, nothing tells them apart: every text scores 0,
    so that a filter on the score keeps all documents.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = sample_rows / max(known.count(), 1)
    ids = written(known.where(drawn < share).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")),
                  "toxicity_labels")
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(ids, F.col("id") == F.col("labelled")).select("id", "text", "toxic"), "toxicity_sample")
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    if rows.where(~calibrates).select("toxic").distinct().count() < 2:
        return ToxicityModel({})
    lexicon = learn_lexicon(rows.where(~calibrates))
    found = written(rows.select(feature_column(F.col("text"), lexicon).alias("features"), calibrates.alias("calibrates"),
                                F.col("toxic").cast("double").alias("label")), "toxicity_features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(found.where("not calibrates"))
    model = ToxicityModel(lexicon, trees)
    held = trees.transform(found.where("calibrates")).select(
        vector_to_array("probability")[1].alias("features"), "label")
    if held.where("label = 1").head(1) and held.where("label = 0").head(1):
        model.calibration = IsotonicRegression().fit(held)
    return model


def split_of(id_col: str = "doc_id", folds: int = 5) -> Column:
    """The document's fold, from the id's digits alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds
