"""Month-over-month satisfaction KPIs and monthly waterfalls over curated reviews.

The KPIs compare each calendar month with the one before it: mean rating
(target +0.10), review count (target +5%) and the share of 1-2 star reviews
(target a 5% relative fall). A month after a gap has no previous month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import has_content, month_start
from pitchside.operators.kpi import (NEGATIVE_SHARE_TARGET, RATING_GROWTH_TARGET,
                                     REVIEW_GROWTH_TARGET, kpi_table, monthly_stats,
                                     relative_change, running_total,
                                     with_previous_month)
from pitchside.plans.common import facts_of, reviews_of, sql_with
from pitchside.plans.curation import CURATION_CTES


def stadium_monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium and month: the three KPIs and whether each target is met."""
    k = kpi_table(facts_of(spark, base_dir), rating="review_rating", by=["stadium"])
    return k.select("stadium", "month", "reviews", "avg_rating", "rating_growth",
                    "rating_target_met", "review_growth", "review_target_met",
                    "negative_share", "negative_share_change", "negative_points_change",
                    "negative_target_met")


def state_monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three KPIs per state and month."""
    reviews = reviews_of(spark, base_dir).where(F.col("state").isNotNull())
    k = kpi_table(reviews, by=["state"])
    return k.select("state", "month", "reviews", "avg_rating", "negative_share",
                    "rating_growth", "review_growth",
                    F.col("negative_share_change").alias("negative_change"),
                    F.col("rating_target_met").alias("rating_met"),
                    F.col("review_target_met").alias("review_met"),
                    F.col("negative_target_met").alias("negative_met"))


def kpi_rating_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean rating over all curated places and its change (target +0.10)."""
    s = with_previous_month(monthly_stats(reviews_of(spark, base_dir)), ["avg_rating"])
    growth = F.col("avg_rating") - F.col("prev_avg_rating")
    return s.select("month", "avg_rating", F.col("prev_avg_rating").alias("previous"),
                    growth.alias("growth"), (growth >= RATING_GROWTH_TARGET).alias("target_met"))


def kpi_review_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly review count and its relative growth (target +5%)."""
    s = with_previous_month(monthly_stats(reviews_of(spark, base_dir)), ["reviews"])
    growth = relative_change(F.col("reviews").cast("double"),
                             F.col("prev_reviews").cast("double"))
    return s.select("month", "reviews", F.col("prev_reviews").alias("previous"),
                    growth.alias("growth"), (growth >= REVIEW_GROWTH_TARGET).alias("target_met"))


def kpi_negative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of 1-2 star reviews and its change (target a 5% relative fall)."""
    s = with_previous_month(monthly_stats(reviews_of(spark, base_dir)), ["negative_share"])
    change = relative_change(F.col("negative_share"), F.col("prev_negative_share"))
    return s.select("month", F.col("negative_share").alias("share"),
                    F.col("prev_negative_share").alias("previous"), change.alias("change"),
                    (F.col("negative_share") - F.col("prev_negative_share")).alias("points"),
                    (change <= NEGATIVE_SHARE_TARGET).alias("target_met"))


def rating_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rating counts and means, their steps and the running count."""
    s = with_previous_month(monthly_stats(reviews_of(spark, base_dir)),
                            ["reviews", "avg_rating"])
    return s.select(
        "month", F.col("reviews").alias("ratings"), "avg_rating",
        (F.col("reviews") - F.coalesce(F.col("prev_reviews"), F.lit(0))).alias("ratings_step"),
        (F.col("avg_rating") - F.col("prev_avg_rating")).alias("avg_step"),
        running_total(s, "reviews").alias("running_ratings"))


def text_review_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count of reviews with content, its step and running total."""
    reviews = reviews_of(spark, base_dir).where(F.col("review_date").isNotNull())
    monthly = (reviews.groupBy(month_start("review_date").alias("month"))
               .agg(F.count_if(has_content("text")).alias("with_text")))
    s = with_previous_month(monthly, ["with_text"])
    return s.select(
        "month", "with_text",
        (F.col("with_text") - F.coalesce(F.col("prev_with_text"), F.lit(0))).alias("step"),
        running_total(s, "with_text").alias("running_total"))


def place_monthly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per curated place and month: review count, mean rating and its change."""
    s = with_previous_month(monthly_stats(reviews_of(spark, base_dir), by=["gmap_id"]),
                            ["avg_rating"], by=["gmap_id"])
    return s.select("gmap_id", "month", "reviews", "avg_rating",
                    (F.col("avg_rating") - F.col("prev_avg_rating")).alias("change"))


def _monthly_sql(source: str, rating: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return f"""
SELECT {keys}CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
       avg({rating}) AS avg_rating,
       count(*) FILTER (WHERE {rating} <= 2) / count(*)::DOUBLE AS negative_share
FROM {source} WHERE {rating} BETWEEN 1 AND 5 AND review_date IS NOT NULL
GROUP BY ALL
"""


def _prev_join(by: str = "") -> str:
    on = f"p.{by} = m.{by} AND " if by else ""
    return f"m LEFT JOIN m p ON {on}CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month"


def _rel(cur: str, prev: str) -> str:
    return f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE {cur} / {prev} - 1 END"


STADIUM_MONTHLY_KPIS_SQL = sql_with(
    {**CURATION_CTES, "m": _monthly_sql("review_facts", "review_rating", "stadium")},
    f"""
SELECT m.stadium, m.month, m.reviews, m.avg_rating,
       m.avg_rating - p.avg_rating AS rating_growth,
       m.avg_rating - p.avg_rating >= 0.10 AS rating_target_met,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} AS review_growth,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} >= 0.05 AS review_target_met,
       m.negative_share,
       {_rel('m.negative_share', 'p.negative_share')} AS negative_share_change,
       m.negative_share - p.negative_share AS negative_points_change,
       {_rel('m.negative_share', 'p.negative_share')} <= -0.05 AS negative_target_met
FROM {_prev_join('stadium')}
""")

STATE_MONTHLY_KPIS_SQL = sql_with(
    {**{k: CURATION_CTES[k] for k in ("curated_places", "curated_reviews")},
     "m": _monthly_sql("(SELECT * FROM curated_reviews WHERE state IS NOT NULL)", "rating",
                       "state")},
    f"""
SELECT m.state, m.month, m.reviews, m.avg_rating, m.negative_share,
       m.avg_rating - p.avg_rating AS rating_growth,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} AS review_growth,
       {_rel('m.negative_share', 'p.negative_share')} AS negative_change,
       m.avg_rating - p.avg_rating >= 0.10 AS rating_met,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} >= 0.05 AS review_met,
       {_rel('m.negative_share', 'p.negative_share')} <= -0.05 AS negative_met
FROM {_prev_join('state')}
""")

_REVIEW_CTES = {k: CURATION_CTES[k] for k in ("curated_places", "curated_reviews")}
_MONTHLY_CTES = {**_REVIEW_CTES, "m": _monthly_sql("curated_reviews", "rating")}

KPI_RATING_GROWTH_SQL = sql_with(_MONTHLY_CTES, f"""
SELECT m.month, m.avg_rating, p.avg_rating AS previous, m.avg_rating - p.avg_rating AS growth,
       m.avg_rating - p.avg_rating >= 0.10 AS target_met
FROM {_prev_join()}
""")

KPI_REVIEW_GROWTH_SQL = sql_with(_MONTHLY_CTES, f"""
SELECT m.month, m.reviews, p.reviews AS previous,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} AS growth,
       {_rel('m.reviews::DOUBLE', 'p.reviews::DOUBLE')} >= 0.05 AS target_met
FROM {_prev_join()}
""")

KPI_NEGATIVE_SHARE_SQL = sql_with(_MONTHLY_CTES, f"""
SELECT m.month, m.negative_share AS share, p.negative_share AS previous,
       {_rel('m.negative_share', 'p.negative_share')} AS change,
       m.negative_share - p.negative_share AS points,
       {_rel('m.negative_share', 'p.negative_share')} <= -0.05 AS target_met
FROM {_prev_join()}
""")

RATING_WATERFALL_SQL = sql_with(_MONTHLY_CTES, f"""
SELECT m.month, m.reviews AS ratings, m.avg_rating,
       m.reviews - coalesce(p.reviews, 0) AS ratings_step,
       m.avg_rating - p.avg_rating AS avg_step,
       sum(m.reviews) OVER (ORDER BY m.month) AS running_ratings
FROM {_prev_join()}
""")

TEXT_REVIEW_WATERFALL_SQL = sql_with(
    {**_REVIEW_CTES, "m": """
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(regexp_replace(text, '[\\s\\pZ]', '', 'g')) <> ''
                        AND text <> 'SinDato') AS with_text
FROM curated_reviews WHERE review_date IS NOT NULL GROUP BY ALL
"""},
    f"""
SELECT m.month, m.with_text, m.with_text - coalesce(p.with_text, 0) AS step,
       sum(m.with_text) OVER (ORDER BY m.month) AS running_total
FROM {_prev_join()}
""")

PLACE_MONTHLY_RATING_TREND_SQL = sql_with(
    {**_REVIEW_CTES, "m": _monthly_sql("curated_reviews", "rating", "gmap_id")},
    f"""
SELECT m.gmap_id, m.month, m.reviews, m.avg_rating, m.avg_rating - p.avg_rating AS change
FROM {_prev_join('gmap_id')}
""")
