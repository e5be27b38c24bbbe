"""Stadium dimension and season attendance jobs.

The stadium dimension is rebuilt from the newest daily delivery of the team
list. Attendance records come from scraped season pages; their aggregates
feed the season charts and the comparison with nearby review activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.functions.columns import is_valid_rating, normalize_key, title_case, try_double
from pitchside.operators.relational import keep_first, rank_rows, surrogate_key, top_k
from pitchside.operators.resampling import bootstrap_means
from pitchside.plans.common import facts_of, table
from pitchside.session import run_folder
from pitchside.sources.attendance import extract_attendance as extract_records
from pitchside.sources.attendance import ATTENDANCE_COLUMNS, typed_attendance
from pitchside.sources.files import (read_csv, read_parquet_table, replace_table,
                                     write_csv)

DELIVERY_DATE = r"(\d{4}-\d{2}-\d{2})"
BOOTSTRAP_RESAMPLES = 2000
BOOTSTRAP_SEED = 17

ATTENDANCE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ATTENDANCE_COLUMNS])


def delivery_date(name) -> F.Column:
    """The date in a delivery file name such as ``stadium_data_2024-01-08.csv``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.to_date(F.regexp_extract(c, DELIVERY_DATE, 1))


def newest_delivery(feed: DataFrame) -> DataFrame:
    """The rows of the delivery whose file name carries the latest date."""
    dated = feed.withColumn("_date", delivery_date("delivery"))
    newest = dated.agg(F.max("_date").alias("_date"))
    return dated.join(newest, "_date", "left_semi").drop("_date")


def build_stadium_dimension(delivery: DataFrame) -> DataFrame:
    """One cleaned, numbered row per team of one delivery, in line order.

    Team names are trimmed and lower-cased, the first line of each team is
    kept (null teams form one group), lines without a city are dropped, the
    rest are numbered 1..n and the team is title-cased.
    """
    keyed = delivery.withColumn("team", normalize_key("team"))
    first = keep_first(keyed, ["team"], ["line_no"]).where(F.col("city").isNotNull())
    numbered = surrogate_key(first, ["line_no"], "stadium_id")
    return numbered.select(
        "stadium_id", title_case("team").alias("team"), F.col("stadium_name").alias("name"),
        "address", "city", try_double("lat").alias("latitude"),
        try_double("lng").alias("longitude"),
        try_double("capacity").cast("bigint").alias("capacity"))


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stadium CSV deliveries with the declared feed schema."""
    return read_csv(spark, path, schemas.STADIUM_FEED)


def dimension_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_stadium_dimension(newest_delivery(table(spark, base_dir, "stadium_feed")))


def stadium_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the stadium dimension from the newest delivery and replace the table."""
    out = run_folder(spark, "stadium_dimension")
    replace_table(dimension_of(spark, base_dir), out)
    return read_parquet_table(spark, out, schemas.STADIUM_DIMENSION)


def top_stadiums(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k stadiums with the largest capacity."""
    dim = dimension_of(spark, base_dir).where(F.col("capacity").isNotNull())
    return top_k(dim, ["capacity"], k, ascending=[False], tie_breaks=["stadium_id"]) \
        .select("rank", "stadium_id", "team", "name", "capacity")


def attendance_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed attendance records extracted from the scraped pages."""
    return typed_attendance(extract_records(table(spark, base_dir, "attendance_html")))


def extract_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract one record per scraped team page, write them as headered CSV
    and return what was written."""
    out = run_folder(spark, "attendance_csv")
    write_csv(extract_records(table(spark, base_dir, "attendance_html")), out)
    return read_csv(spark, out, ATTENDANCE_TEXT)


def attendance_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spectators per season."""
    a = attendance_of(spark, base_dir).where(F.col("season").isNotNull())
    return a.groupBy("season").agg(
        F.coalesce(F.sum("total_spectators"), F.lit(0)).cast("bigint").alias("spectators"))


def sellouts_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold-out matches per season."""
    a = attendance_of(spark, base_dir).where(F.col("season").isNotNull())
    return a.groupBy("season").agg(
        F.coalesce(F.sum("sellouts"), F.lit(0)).cast("bigint").alias("sellouts"))


def attendance_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spectators per team over all seasons, ranked largest first."""
    a = attendance_of(spark, base_dir).where(F.col("team").isNotNull())
    per_team = a.groupBy("team").agg(
        F.coalesce(F.sum("total_spectators"), F.lit(0)).cast("bigint").alias("spectators"))
    ranked = rank_rows(per_team, ["spectators"], ascending=[False], tie_breaks=["team"])
    return ranked.select("rank", "team", "spectators")


def mean_attendance_by_season(spark: SparkSession, base_dir: str,
                              resamples: int = BOOTSTRAP_RESAMPLES,
                              seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Mean team average attendance per season with a 95% bootstrap interval."""
    a = attendance_of(spark, base_dir).select("season", F.col("avg_spectators").cast("double").alias("v"))
    return bootstrap_means(a, "season", "v", resamples, seed).withColumnRenamed("n", "teams").select(
        "season", "teams", "mean", "ci_low", "ci_high")


def attendance_with_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season attendance records with their stadium's city and coordinates."""
    a = attendance_of(spark, base_dir)
    dim = dimension_of(spark, base_dir).select(
        F.col("name").alias("stadium"), "city", "latitude", "longitude")
    return a.join(dim, "stadium", "left").select(
        "season", "team", "stadium", "capacity", "total_spectators", "avg_spectators",
        "city", "latitude", "longitude")


def stadium_attendance_vs_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium and season: spectators beside the count and mean rating of
    nearby food reviews dated in that season's year."""
    a = attendance_of(spark, base_dir).where(
        F.col("stadium").isNotNull() & F.col("season").isNotNull())
    per = a.groupBy("stadium", "season").agg(
        F.coalesce(F.sum("total_spectators"), F.lit(0)).cast("bigint").alias("spectators"))
    facts = facts_of(spark, base_dir).where(
        is_valid_rating("review_rating") & F.col("review_date").isNotNull())
    yearly = facts.groupBy("stadium", F.year("review_date").alias("_year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_rating").alias("avg_rating"))
    joined = per.join(
        yearly, (per["stadium"] == yearly["stadium"])
        & (per["season"].try_cast("int") == yearly["_year"]), "left")
    return joined.select(per["stadium"], "season", "spectators",
                         F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating")
