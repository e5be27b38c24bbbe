"""Weekly extraction jobs over landed search and details responses.

A week's snapshot is every shown review of every place a stadium's search
found that week, using the place's newest details of the week. The filled
variant replaces absent values with sentinels, as the fact table's loaders
expect, and is written once per week before it is appended to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.plans.common import sql_with, table
from pitchside.session import run_folder
from pitchside.sources import api
from pitchside.sources.files import (append_table, read_json_arrays,
                                     read_parquet_table, write_json_arrays,
                                     write_jsonl)

SNAPSHOT = T.StructType([T.StructField("snapshot_week", T.DateType()),
                         *schemas.REVIEW_FACT.fields])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, base_dir, "search_responses"), table(spark, base_dir, "detail_responses")


def snapshot_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.review_snapshot(*_inputs(spark, base_dir))


def filled_snapshot_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return api.fill_snapshot_defaults(snapshot_of(spark, base_dir))


def search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place hit of every landed search page with its position."""
    return api.search_hits(table(spark, base_dir, "search_responses"))


def place_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's newest place details attached to each stadium's search hits."""
    return api.place_details(*_inputs(spark, base_dir))


def flatten_api_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review of every details response, keeping places without reviews."""
    return api.flatten_reviews(table(spark, base_dir, "detail_responses"))


def api_review_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct review epoch-second times with their UTC dates and how often each is shown."""
    return api.review_times(table(spark, base_dir, "detail_responses"))


def api_places_per_stadium_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extraction monitor: pages, hits and details per stadium and week."""
    return api.extraction_monitor(*_inputs(spark, base_dir))


def api_review_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review fact rows of every weekly snapshot, written as JSON lines."""
    out = run_folder(spark, "api_review_snapshot")
    write_jsonl(snapshot_of(spark, base_dir), out)
    return spark.read.schema(SNAPSHOT).json(out).select(*SNAPSHOT_COLUMNS)


def write_weekly_extracts(snapshot: DataFrame, path: str) -> None:
    """One JSON-lines extract per snapshot week (``snapshot_week=<date>`` folders)."""
    write_jsonl(snapshot, path, partition_by=["snapshot_week"])


def api_review_snapshot_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled weekly extracts: written per week as JSON lines, then appended
    (without the week) to the review fact table. Returns the extracts."""
    root = run_folder(spark, "api_review_snapshot_filled")
    write_weekly_extracts(filled_snapshot_of(spark, base_dir), f"{root}/extracts")
    extracts = spark.read.schema(SNAPSHOT).json(f"{root}/extracts").select(*SNAPSHOT_COLUMNS)
    append_table(extracts.select(*schemas.FACT_COLUMNS), f"{root}/review_facts")
    return extracts


def new_negative_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews rated 1 or 2 with the week that first showed them near a stadium.

    A review shown again, also after a gap or with a changed rating of its
    place, isn't new again, so each can be followed up once.
    """
    review = ["stadium", "gmap_id", "review_author", "review_date", "review_text", "review_rating"]
    weekly = (snapshot_of(spark, base_dir).where(F.col("review_rating").isin(1.0, 2.0))
              .groupBy(*review, "snapshot_week").agg(F.min("name").alias("name")))
    shown = weekly.groupBy(*review).agg(
        F.min("snapshot_week").alias("first_week"), F.min_by("name", "snapshot_week").alias("name"),
        F.count(F.lit(1)).cast("int").alias("weeks_shown"))
    return shown.select("first_week", "stadium", "gmap_id", "name", "review_author", "review_date",
                        "review_text", "review_rating", "weeks_shown")


def load_extract(spark: SparkSession, extract_path: str, table_path: str) -> None:
    """Append one written weekly extract to the fact table unchanged.

    The extract's schema is detected from its records; values are then
    conformed to the table's declared column types, as a warehouse load does.
    """
    detected = spark.read.option("multiLine", "false").json(extract_path)
    cols = []
    for f in schemas.REVIEW_FACT.fields:
        c = F.col(f.name) if f.name in detected.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    append_table(detected.select(*cols), table_path)


def load_snapshot_to_table(spark: SparkSession, base_dir: str, weeks=None) -> DataFrame:
    """Fallback manual load: append written weekly extracts to the fact table
    one week at a time (all weeks by default) and return the table."""
    root = run_folder(spark, "load_snapshot_to_table")
    extracts = f"{root}/extracts"
    write_weekly_extracts(filled_snapshot_of(spark, base_dir), extracts)
    if weeks is None:
        # One small row per week folder written above.
        weeks = [r[0] for r in spark.read.schema(SNAPSHOT).json(extracts)
                 .select("snapshot_week").distinct().orderBy("snapshot_week").collect()]
    target = f"{root}/review_facts"
    for week in weeks:
        load_extract(spark, f"{extracts}/snapshot_week={week}", target)
    if not weeks:
        return spark.createDataFrame([], schemas.REVIEW_FACT)
    return read_parquet_table(spark, target, schemas.REVIEW_FACT)


def export_snapshot_json_arrays(spark: SparkSession, base_dir: str,
                                buckets: int = 16) -> DataFrame:
    """Write the snapshot as at most ``buckets`` JSON array documents and read them back."""
    out = run_folder(spark, "snapshot_json_arrays")
    write_json_arrays(snapshot_of(spark, base_dir), out, buckets)
    return read_json_arrays(spark, out, SNAPSHOT)


_SEARCH_JSON = '{"results": [{"place_id": "VARCHAR", "name": "VARCHAR"}]}'
_DETAIL_JSON = ('{"result": {"place_id": "VARCHAR", "name": "VARCHAR", '
                '"formatted_address": "VARCHAR", '
                '"geometry": {"location": {"lat": "DOUBLE", "lng": "DOUBLE"}}, '
                '"rating": "DOUBLE", "user_ratings_total": "BIGINT", "url": "VARCHAR", '
                '"reviews": [{"author_name": "VARCHAR", "rating": "DOUBLE", "text": "VARCHAR", '
                '"time": "BIGINT"}]}}')


def _epoch_date_sql(c: str) -> str:
    return f"DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER)"


# Parsed search pages and each place's newest details per week.
_PARSED_SQL = {
    "s": f"""
SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS snapshot_week,
       CASE WHEN json_valid(body) THEN json_transform(body, '{_SEARCH_JSON}') END AS b
FROM search_responses""",
    "hits": """
SELECT DISTINCT snapshot_week, stadium, h.place_id AS place_id
FROM (SELECT snapshot_week, stadium, unnest(b.results) AS h FROM s)
WHERE h.place_id IS NOT NULL""",
    "d": f"""
SELECT place_id, CAST(date_trunc('week', fetched_at) AS DATE) AS snapshot_week, response_id,
       CASE WHEN json_valid(body) THEN json_transform(body, '{_DETAIL_JSON}') END AS b
FROM detail_responses
QUALIFY row_number() OVER (PARTITION BY place_id, CAST(date_trunc('week', fetched_at) AS DATE)
                           ORDER BY fetched_at DESC, response_id DESC) = 1""",
    "hd": """
SELECT h.snapshot_week, h.stadium, h.place_id, d.b.result AS r
FROM hits h JOIN d ON d.place_id = h.place_id AND d.snapshot_week = h.snapshot_week
WHERE d.b.result IS NOT NULL""",
}

_SNAPSHOT_PLACE_COLS = """snapshot_week, stadium, r.name AS name, r.formatted_address AS address,
       r.place_id AS gmap_id, r.geometry.location.lat AS latitude,
       r.geometry.location.lng AS longitude, r.rating AS avg_rating,
       CAST(r.user_ratings_total AS DOUBLE) AS num_of_reviews, r.url AS url"""

_SNAPSHOT_SQL = f"""
SELECT {_SNAPSHOT_PLACE_COLS}, rv.author_name AS review_author, rv.rating AS review_rating,
       rv.text AS review_text, {_epoch_date_sql('rv.time')} AS review_date
FROM (SELECT *, unnest(r.reviews) AS rv FROM hd)
UNION ALL
SELECT {_SNAPSHOT_PLACE_COLS}, NULL, NULL, NULL, NULL
FROM hd WHERE r.reviews IS NULL OR len(r.reviews) = 0"""

SEARCH_HITS_SQL = f"""
SELECT response_id, CAST(pos - 1 AS INTEGER) AS position, stadium, page_no, fetched_at,
       h.place_id AS place_id, h.name AS hit_name
FROM (SELECT response_id, stadium, page_no, fetched_at,
             unnest(b.results) AS h, generate_subscripts(b.results, 1) AS pos
      FROM ({_PARSED_SQL['s']}))
WHERE h.place_id IS NOT NULL
"""

PLACE_DETAILS_SQL = sql_with(_PARSED_SQL, """
SELECT snapshot_week, stadium, place_id, r.name AS name, r.formatted_address AS address,
       r.geometry.location.lat AS latitude, r.geometry.location.lng AS longitude,
       r.rating AS rating, r.user_ratings_total AS user_ratings_total, r.url AS url,
       CAST(len(r.reviews) AS INTEGER) AS review_count
FROM hd
""")

API_REVIEW_SNAPSHOT_SQL = sql_with(_PARSED_SQL, _SNAPSHOT_SQL)

API_REVIEW_SNAPSHOT_FILLED_SQL = sql_with({**_PARSED_SQL, "snap": _SNAPSHOT_SQL}, """
SELECT snapshot_week, coalesce(stadium, 'SinDato') AS stadium, coalesce(name, 'SinDato') AS name,
       coalesce(address, 'SinDato') AS address, coalesce(gmap_id, 'SinDato') AS gmap_id,
       coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude,
       coalesce(avg_rating, 0.0) AS avg_rating, coalesce(num_of_reviews, 0.0) AS num_of_reviews,
       coalesce(url, 'SinDato') AS url, coalesce(review_author, 'SinDato') AS review_author,
       coalesce(review_rating, 0.0) AS review_rating,
       coalesce(review_text, 'SinDato') AS review_text,
       coalesce(review_date, DATE '1970-01-01') AS review_date
FROM snap
""")

LOAD_SNAPSHOT_TO_TABLE_SQL = (
    "SELECT * EXCLUDE (snapshot_week) FROM ("
    + API_REVIEW_SNAPSHOT_FILLED_SQL + ")")

EXPORT_SNAPSHOT_JSON_ARRAYS_SQL = API_REVIEW_SNAPSHOT_SQL

NEW_NEGATIVE_REVIEWS_SQL = sql_with({**_PARSED_SQL, "snap": _SNAPSHOT_SQL, "weekly": """
SELECT stadium, gmap_id, review_author, review_date, review_text, review_rating, snapshot_week,
       min(name) AS name
FROM snap WHERE review_rating IN (1, 2) GROUP BY ALL"""}, """
SELECT min(snapshot_week) AS first_week, stadium, gmap_id,
       first(name ORDER BY snapshot_week) AS name, review_author, review_date, review_text,
       review_rating, CAST(count(*) AS INTEGER) AS weeks_shown
FROM weekly GROUP BY stadium, gmap_id, review_author, review_date, review_text, review_rating
""")

DETAILS_PARSED_SQL = f"""
SELECT response_id, place_id,
       CASE WHEN json_valid(body) THEN json_transform(body, '{_DETAIL_JSON}') END AS b
FROM detail_responses"""

FLATTEN_API_REVIEWS_SQL = f"""
WITH p AS ({DETAILS_PARSED_SQL})
SELECT response_id, CAST(pos - 1 AS INTEGER) AS review_pos, place_id, rv.author_name AS author_name,
       rv.rating AS rating, rv.text AS text, rv.time AS time,
       {_epoch_date_sql('rv.time')} AS review_date
FROM (SELECT response_id, place_id, unnest(b.result.reviews) AS rv,
             generate_subscripts(b.result.reviews, 1) AS pos
      FROM p WHERE b.result IS NOT NULL)
UNION ALL
SELECT response_id, NULL, place_id, NULL, NULL, NULL, NULL, NULL
FROM p WHERE b.result IS NOT NULL AND (b.result.reviews IS NULL OR len(b.result.reviews) = 0)
"""

API_REVIEW_DATES_SQL = f"""
WITH p AS ({DETAILS_PARSED_SQL})
SELECT t AS time, {_epoch_date_sql('t')} AS review_date, count(*) AS shown
FROM (SELECT unnest(b.result.reviews).time AS t FROM p)
GROUP BY t
"""

API_PLACES_PER_STADIUM_WEEK_SQL = sql_with(_PARSED_SQL, """
SELECT pg.snapshot_week, pg.stadium, pg.pages, pg.failed_pages,
       coalesce(h.hits, 0) AS hits, coalesce(h.detailed, 0) AS detailed,
       coalesce(h.no_reviews, 0) AS no_reviews, h.avg_rating
FROM (SELECT snapshot_week, stadium, count(*) AS pages,
             count(*) FILTER (WHERE b.results IS NULL) AS failed_pages
      FROM s GROUP BY ALL) pg
LEFT JOIN (
  SELECT hits.snapshot_week, hits.stadium, count(*) AS hits,
         count(*) FILTER (WHERE d.b.result IS NOT NULL) AS detailed,
         count(*) FILTER (WHERE d.b.result IS NOT NULL AND coalesce(len(d.b.result.reviews), 0) = 0)
           AS no_reviews,
         avg(d.b.result.rating) AS avg_rating
  FROM hits LEFT JOIN d ON d.place_id = hits.place_id AND d.snapshot_week = hits.snapshot_week
  GROUP BY ALL) h
ON h.snapshot_week = pg.snapshot_week AND h.stadium = pg.stadium
""")


def api_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per place and week with details: its rating and review total beside
    those of its previous week with details, and the change. Shown reviews
    repeat week after week while these drift, which is why a whole-row
    history admits a review again."""
    from pyspark.sql import Window

    details = api.weekly_details(table(spark, base_dir, "detail_responses"))
    found = details.where(F.col("result").isNotNull()).select(
        "place_id", "snapshot_week", F.col("result.rating").alias("rating"),
        F.col("result.user_ratings_total").alias("user_ratings_total"))
    w = Window.partitionBy("place_id").orderBy("snapshot_week")
    return found.select(
        "place_id", "snapshot_week", "rating", "user_ratings_total",
        F.lag("snapshot_week").over(w).alias("previous_week"),
        (F.col("rating") - F.lag("rating").over(w)).alias("rating_change"),
        (F.col("user_ratings_total") - F.lag("user_ratings_total").over(w))
        .alias("reviews_added"))


API_RATING_DRIFT_SQL = f"""
WITH d AS ({_PARSED_SQL['d']}), f AS (
  SELECT place_id, snapshot_week, b.result.rating AS rating,
         b.result.user_ratings_total AS user_ratings_total
  FROM d WHERE b.result IS NOT NULL
)
SELECT place_id, snapshot_week, rating, user_ratings_total,
       lag(snapshot_week) OVER w AS previous_week,
       rating - lag(rating) OVER w AS rating_change,
       user_ratings_total - lag(user_ratings_total) OVER w AS reviews_added
FROM f WINDOW w AS (PARTITION BY place_id ORDER BY snapshot_week)
"""
