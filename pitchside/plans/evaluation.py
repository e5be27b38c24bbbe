"""Evaluation reports of the well-rated-place classifier over the place dump.

The scored rows are the places with a known rating: the label says whether a
place is well rated (> 3.5) and popular (> 20 reviews), the score is the
rating's whole stars over 5, and the prediction is a score above 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import evaluation
from pitchside.plans.common import table
from pitchside.plans.recommender import well_rated_label


def scored_places(places: DataFrame) -> DataFrame:
    """One scored row per place-dump row with a rating (NaN is no rating)."""
    rated = places.where(F.col("avg_rating").isNotNull() & ~F.isnan("avg_rating"))
    score = F.floor("avg_rating") / 5
    return rated.select(well_rated_label("avg_rating", "num_of_reviews").alias("label"),
                        score.alias("score"),
                        F.when(score > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_places(table(spark, base_dir, "place_dump"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows by actual label and predicted class."""
    return evaluation.confusion_matrix(_scored(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the scored rows."""
    return evaluation.classification_metrics(_scored(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the scored rows, one per distinct score."""
    return evaluation.roc_curve(_scored(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the scored rows."""
    return evaluation.roc_auc(_scored(spark, base_dir))


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the scored rows per distinct score."""
    return evaluation.precision_recall_curve(_scored(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows in 20 equal bins of score."""
    return evaluation.score_histogram(_scored(spark, base_dir))


SCORED_SQL = """
SELECT CASE WHEN avg_rating > 3.5 AND num_of_reviews > 20 THEN 1 ELSE 0 END AS label,
       floor(avg_rating) / 5 AS score,
       CASE WHEN floor(avg_rating) / 5 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM place_dump WHERE avg_rating IS NOT NULL AND NOT isnan(avg_rating)
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT l.label, p.prediction,
       (SELECT count(*) FROM s WHERE s.label = l.label AND s.prediction = p.prediction) AS rows
FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({SCORED_SQL}), c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS hit,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn FROM s
), m AS (
  SELECT CASE WHEN n = 0 THEN 0.0 ELSE hit / n END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

_COUNTS_SQL = f"""
WITH s AS ({SCORED_SQL}), per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY score
), c AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS pos_ge,
         sum(neg) OVER (ORDER BY score DESC) AS neg_ge,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per
)"""

ROC_CURVE_SQL = _COUNTS_SQL + """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score,
       CASE WHEN N = 0 THEN NULL ELSE neg_ge / N END, CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END
FROM c
"""

ROC_AUC_SQL = _COUNTS_SQL + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * ((pos_ge - pos) + 0.5 * pos)) / (max(P) * max(N)) END AS auc
FROM c
"""

PRECISION_RECALL_CURVE_SQL = _COUNTS_SQL + """
SELECT score AS threshold, pos_ge / (pos_ge + neg_ge) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS recall FROM c
UNION ALL
SELECT NULL, 1.0, 0.0
"""
