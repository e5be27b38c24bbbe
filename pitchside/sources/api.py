"""Landed responses of the places search and place-details web service.

The service is called elsewhere; its responses land as rows holding the raw
JSON body. These operators parse the bodies with declared schemas
(``from_json``, no inference), pair each week's search hits with that week's
newest details of the same place, and flatten the nested reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import NO_DATA, epoch_s_to_date
from pitchside.schemas import FACT_COLUMNS

SEARCH_BODY = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("vicinity", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]))),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("status", T.StringType()),
])

REVIEW_ELEMENT = T.StructType([
    T.StructField("author_name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("language", T.StringType()),
])

DETAIL_BODY = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("location", T.StructType([
                T.StructField("lat", T.DoubleType()),
                T.StructField("lng", T.DoubleType()),
            ])),
        ])),
        T.StructField("rating", T.DoubleType()),
        T.StructField("user_ratings_total", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
    ])),
    T.StructField("status", T.StringType()),
])


def week_of(ts) -> F.Column:
    """The Monday of a timestamp's week, as a date."""
    return F.trunc(F.to_date(ts), "week")


def parse_search(search: DataFrame) -> DataFrame:
    """Search pages with their parsed body (null when absent or unparsable)."""
    return search.withColumn("_body", F.from_json("body", SEARCH_BODY))


def search_hits(search: DataFrame) -> DataFrame:
    """One row per result element with a place id, keeping its 0-based position."""
    parsed = parse_search(search)
    hits = parsed.select("response_id", "stadium", "page_no", "fetched_at",
                         F.posexplode("_body.results").alias("position", "hit"))
    return (hits.where(F.col("hit.place_id").isNotNull())
            .select("response_id", F.col("position").cast("int").alias("position"),
                    "stadium", "page_no", "fetched_at",
                    F.col("hit.place_id").alias("place_id"),
                    F.col("hit.name").alias("hit_name")))


def weekly_hits(search: DataFrame) -> DataFrame:
    """Distinct (snapshot_week, stadium, place_id) found by each week's searches."""
    return (search_hits(search)
            .select(week_of("fetched_at").alias("snapshot_week"), "stadium", "place_id")
            .dropDuplicates())


def weekly_details(details: DataFrame) -> DataFrame:
    """Per place and week, the newest details response (latest fetched_at,
    then highest response_id), parsed; its ``result`` may be null."""
    newest = (details.groupBy("place_id", week_of("fetched_at").alias("snapshot_week"))
              .agg(F.max(F.struct("fetched_at", "response_id", "body")).alias("_latest")))
    return newest.select("place_id", "snapshot_week",
                         F.col("_latest.response_id").alias("response_id"),
                         F.from_json("_latest.body", DETAIL_BODY)["result"].alias("result"))


def hits_with_details(search: DataFrame, details: DataFrame) -> DataFrame:
    """Each weekly hit with its week's newest details; hits whose details are
    missing or have no result are dropped. A place hit from two stadiums
    keeps both rows."""
    return (weekly_hits(search)
            .join(weekly_details(details), ["place_id", "snapshot_week"], "inner")
            .where(F.col("result").isNotNull()))


def place_details(search: DataFrame, details: DataFrame) -> DataFrame:
    """Flattened place fields per weekly hit, with the number of shown reviews."""
    r = F.col("result")
    return hits_with_details(search, details).select(
        "snapshot_week", "stadium", "place_id",
        r["name"].alias("name"), r["formatted_address"].alias("address"),
        r["geometry"]["location"]["lat"].alias("latitude"),
        r["geometry"]["location"]["lng"].alias("longitude"),
        r["rating"].alias("rating"), r["user_ratings_total"].alias("user_ratings_total"),
        r["url"].alias("url"),
        F.when(r["reviews"].isNotNull(), F.size(r["reviews"])).cast("int").alias("review_count"))


def review_snapshot(search: DataFrame, details: DataFrame) -> DataFrame:
    """Review fact rows per weekly hit and shown review, with ``snapshot_week``.

    A place without reviews gives one row with null review fields.
    """
    r = F.col("result")
    rows = hits_with_details(search, details).select(
        "snapshot_week", "stadium", r.alias("r"), F.explode_outer(r["reviews"]).alias("rv"))
    return rows.select(
        "snapshot_week", "stadium",
        F.col("r.name").alias("name"), F.col("r.formatted_address").alias("address"),
        F.col("r.place_id").alias("gmap_id"),
        F.col("r.geometry.location.lat").alias("latitude"),
        F.col("r.geometry.location.lng").alias("longitude"),
        F.col("r.rating").alias("avg_rating"),
        F.col("r.user_ratings_total").cast("double").alias("num_of_reviews"),
        F.col("r.url").alias("url"),
        F.col("rv.author_name").alias("review_author"),
        F.col("rv.rating").alias("review_rating"),
        F.col("rv.text").alias("review_text"),
        epoch_s_to_date(F.col("rv.time")).alias("review_date"))


def fill_snapshot_defaults(snapshot: DataFrame) -> DataFrame:
    """Sentinel defaults for every absent value: ``SinDato`` for text, 0.0 for
    numbers and 1970-01-01 for the date, so a place without reviews keeps a
    placeholder review row."""
    text = ["stadium", "name", "address", "gmap_id", "url", "review_author", "review_text"]
    nums = ["latitude", "longitude", "avg_rating", "num_of_reviews", "review_rating"]
    return (snapshot.fillna(NO_DATA, text).fillna(0.0, nums)
            .withColumn("review_date",
                        F.coalesce("review_date", F.lit("1970-01-01").cast("date"))))


def flatten_reviews(details: DataFrame) -> DataFrame:
    """One row per review of every details response that has a result; a
    result without reviews keeps one row with null review fields."""
    parsed = details.select("response_id", "place_id",
                            F.from_json("body", DETAIL_BODY)["result"].alias("result"))
    rows = parsed.where(F.col("result").isNotNull()).select(
        "response_id", "place_id",
        F.posexplode_outer("result.reviews").alias("review_pos", "rv"))
    return rows.select(
        "response_id", F.col("review_pos").cast("int").alias("review_pos"), "place_id",
        F.col("rv.author_name").alias("author_name"), F.col("rv.rating").alias("rating"),
        F.col("rv.text").alias("text"), F.col("rv.time").alias("time"),
        epoch_s_to_date(F.col("rv.time")).alias("review_date"))


def review_times(details: DataFrame) -> DataFrame:
    """Per distinct review time (null included): its UTC date and how many
    review elements show it."""
    parsed = details.select(F.from_json("body", DETAIL_BODY)["result"]["reviews"].alias("rs"))
    times = parsed.select(F.explode("rs").alias("rv")).select(F.col("rv.time").alias("time"))
    return (times.groupBy("time").agg(F.count(F.lit(1)).alias("shown"))
            .select("time", epoch_s_to_date(F.col("time")).alias("review_date"), "shown"))


def extraction_monitor(search: DataFrame, details: DataFrame) -> DataFrame:
    """Per week and stadium searched: pages, failed pages, distinct hits, hits
    with details, detailed hits without reviews and their mean rating."""
    pages = (parse_search(search)
             .groupBy(week_of("fetched_at").alias("snapshot_week"), "stadium")
             .agg(F.count(F.lit(1)).alias("pages"),
                  F.count_if(F.col("_body.results").isNull()).alias("failed_pages")))
    hits = weekly_hits(search)
    detailed = hits.join(weekly_details(details), ["place_id", "snapshot_week"], "left")
    has_result = F.col("result").isNotNull()
    no_reviews = has_result & (F.col("result.reviews").isNull()
                               | (F.size("result.reviews") == 0))
    per_hit = detailed.groupBy("snapshot_week", "stadium").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(has_result).alias("detailed"),
        F.count_if(no_reviews).alias("no_reviews"),
        F.avg(F.when(has_result, F.col("result.rating"))).alias("avg_rating"))
    return (pages.join(per_hit, ["snapshot_week", "stadium"], "left")
            .select("snapshot_week", "stadium", "pages", "failed_pages",
                    F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("detailed", F.lit(0)).alias("detailed"),
                    F.coalesce("no_reviews", F.lit(0)).alias("no_reviews"), "avg_rating"))


def without_week(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*FACT_COLUMNS)
