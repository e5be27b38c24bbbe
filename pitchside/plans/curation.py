"""Curation jobs: places near stadiums, their reviews, and the review fact table.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
tables, and returns a DataFrame. Jobs whose purpose is to produce a table
write it under the session's shared folder and return what they read back.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.functions.columns import epoch_ms_to_timestamp
from pitchside.operators.curation import (FOOD_KEYWORDS, clean_places,
                                          filter_by_keywords)
from pitchside.operators.spatial import nearest_anchor, within_radius, within_range
from pitchside.plans.common import facts_of, places_of, reviews_of, sql_with, table
from pitchside.session import run_folder
from pitchside.sources.files import (append_table, read_csv, read_parquet_table,
                                     replace_table, write_csv, write_jsonl)


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)")
    return f"2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - ({a})))"


def _keyword_sql(labels: str) -> str:
    tests = " OR ".join(f"contains(array_to_string({labels}, ' '), '{k}')" for k in FOOD_KEYWORDS)
    return f"coalesce(({tests}), false)"


def _nan_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


BOX_SQL = ("abs(p.latitude - a.lat) <= 10 / 111.0 AND "
           "abs(p.longitude - a.lng) <= 10 / (111.0 * cos(radians(a.lat)))")

# Food places near stadiums, tagged with the nearest stadium.
CURATED_PLACES_SQL = f"""
WITH p AS (
  SELECT gmap_id, name, address, {_nan_sql('latitude')} AS latitude,
         {_nan_sql('longitude')} AS longitude, category, {_nan_sql('avg_rating')} AS avg_rating,
         num_of_reviews, url
  FROM place_dump WHERE {_keyword_sql('category')}
), boxed AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT DISTINCT * FROM p
    WHERE EXISTS (SELECT 1 FROM anchor_list a WHERE {BOX_SQL}))
), ranked AS (
  SELECT b.*, a.anchor_id, a.name AS stadium,
         {haversine_sql('b.latitude', 'b.longitude', 'a.lat', 'a.lng')} AS distance_km
  FROM boxed b, anchor_list a
)
SELECT gmap_id, name, address, latitude, longitude, category, avg_rating, num_of_reviews, url,
       anchor_id, stadium, distance_km
FROM ranked
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance_km, anchor_id) = 1
"""

# Reviews of curated places, with state from the shard path and UTC times.
CURATED_REVIEWS_SQL = """
SELECT gmap_id, name AS author, "time", rating, text,
       nullif(replace(regexp_extract(shard, 'review-([^/]+)/', 1), '_', ' '), '') AS state,
       CASE WHEN "time" BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp("time" * 1000) END AS review_time,
       CAST(CASE WHEN "time" BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp("time" * 1000) END AS DATE) AS review_date
FROM review_dump WHERE gmap_id IN (SELECT gmap_id FROM curated_places)
"""

# Distinct fact rows of curated reviews joined to curated places, defaults filled.
REVIEW_FACTS_SQL = """
SELECT DISTINCT coalesce(p.stadium, 'SinDato') AS stadium, coalesce(p.name, 'SinDato') AS name,
       coalesce(p.address, 'SinDato') AS address, p.gmap_id, p.latitude, p.longitude,
       coalesce(p.avg_rating, 0.0) AS avg_rating,
       coalesce(CAST(p.num_of_reviews AS DOUBLE), 0.0) AS num_of_reviews, p.url,
       coalesce(r.author, 'SinDato') AS review_author,
       coalesce(CAST(r.rating AS DOUBLE), 0.0) AS review_rating,
       coalesce(r.text, 'SinDato') AS review_text, r.review_date
FROM curated_reviews r JOIN curated_places p ON r.gmap_id = p.gmap_id
"""

CURATION_CTES = {"curated_places": CURATED_PLACES_SQL,
                 "curated_reviews": CURATED_REVIEWS_SQL,
                 "review_facts": REVIEW_FACTS_SQL}

EXPORT_PLACES_CSV_SQL = sql_with(
    {"curated_places": CURATED_PLACES_SQL},
    "SELECT * REPLACE (CAST(to_json(category) AS VARCHAR) AS category) FROM curated_places")

CURATE_PLACES_SQL = sql_with({"curated_places": CURATED_PLACES_SQL},
                             "SELECT * FROM curated_places")
CURATE_REVIEWS_SQL = sql_with({"curated_places": CURATED_PLACES_SQL,
                               "curated_reviews": CURATED_REVIEWS_SQL},
                              "SELECT * FROM curated_reviews")
BUILD_REVIEW_FACTS_SQL = sql_with(CURATION_CTES, "SELECT * FROM review_facts")

KEYWORD_FILTER_PLACES_SQL = (
    f"SELECT gmap_id, name, category FROM place_dump WHERE {_keyword_sql('category')}")

PLACES_WITHIN_RANGE_SQL = f"""
SELECT DISTINCT gmap_id, name, latitude, longitude FROM (
  SELECT gmap_id, name, {_nan_sql('latitude')} AS latitude, {_nan_sql('longitude')} AS longitude
  FROM place_dump) p
WHERE EXISTS (SELECT 1 FROM anchor_list a WHERE {BOX_SQL})
"""

_DISTINCT_POINTS_SQL = """
SELECT DISTINCT gmap_id, latitude, longitude FROM place_dump
"""

NEAREST_STADIUM_SQL = f"""
WITH pts AS ({_DISTINCT_POINTS_SQL}), ranked AS (
  SELECT p.gmap_id, p.latitude, p.longitude, a.anchor_id, a.name AS stadium,
         {haversine_sql('p.latitude', 'p.longitude', 'a.lat', 'a.lng')} AS distance_km
  FROM pts p, anchor_list a
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
  QUALIFY row_number() OVER (PARTITION BY p.gmap_id, p.latitude, p.longitude
                             ORDER BY distance_km, a.anchor_id) = 1
)
SELECT * FROM ranked
UNION ALL
SELECT gmap_id, latitude, longitude, NULL, NULL, NULL FROM pts
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
"""

PLACES_WITHIN_RADIUS_SQL = f"""
WITH pts AS ({_DISTINCT_POINTS_SQL}), d AS (
  SELECT p.gmap_id, p.latitude, p.longitude, a.anchor_id, a.name AS stadium,
         {haversine_sql('p.latitude', 'p.longitude', 'a.lat', 'a.lng')} AS distance_km
  FROM pts p, anchor_list a
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
)
SELECT * FROM d WHERE distance_km <= 10
"""


def keyword_filter_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places whose category labels mention a food keyword."""
    places = table(spark, base_dir, "place_dump")
    return filter_by_keywords(places, "category", FOOD_KEYWORDS).select(
        "gmap_id", "name", "category")


def places_within_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct places inside the 10 km box of at least one stadium."""
    places = clean_places(table(spark, base_dir, "place_dump")).select(
        "gmap_id", "name", "latitude", "longitude")
    return within_range(places, table(spark, base_dir, "anchor_list"), 10.0).dropDuplicates()


def _distinct_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct place locations as dumped (a NaN coordinate stays NaN in the
    output; the spatial operators read it as missing)."""
    return (table(spark, base_dir, "place_dump")
            .select("gmap_id", "latitude", "longitude").dropDuplicates())


def nearest_stadium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct place location tagged with its nearest stadium and distance."""
    return nearest_anchor(_distinct_points(spark, base_dir),
                          table(spark, base_dir, "anchor_list"))


def places_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (place, stadium) pair within a true 10 km haversine radius."""
    points = _distinct_points(spark, base_dir)
    return within_radius(points, table(spark, base_dir, "anchor_list"), 10.0).select(
        "gmap_id", "latitude", "longitude", "anchor_id", "stadium", "distance_km")


def curate_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate food places near stadiums and write the curated place table."""
    out = run_folder(spark, "curated_places")
    replace_table(places_of(spark, base_dir), out)
    return read_parquet_table(spark, out, schemas.CURATED_PLACE)


def curate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep and date the reviews of curated places; write them as JSON lines
    partitioned by state (null fields kept) and return what was written."""
    out = run_folder(spark, "curated_reviews")
    write_jsonl(reviews_of(spark, base_dir), out, partition_by=["state"])
    back = spark.read.schema(schemas.CURATED_REVIEW).json(out)
    return back.select(*[f.name for f in schemas.CURATED_REVIEW.fields])


def build_review_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the review fact table from curated reviews and places and append it."""
    out = run_folder(spark, "review_facts")
    append_table(facts_of(spark, base_dir), out)
    return read_parquet_table(spark, out, schemas.REVIEW_FACT)


PLACES_CSV = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "category" else f.dataType)
    for f in schemas.CURATED_PLACE.fields])


def export_places_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated places with the category list as JSON text, written as a
    headered CSV (quoted where needed, no index column) and read back."""
    out = run_folder(spark, "places_csv")
    places = places_of(spark, base_dir).withColumn("category", F.to_json("category"))
    write_csv(places.select(*PLACES_CSV.fieldNames()), out)
    return read_csv(spark, out, PLACES_CSV)


def address_parts(address) -> list[F.Column]:
    """Name, street, city, state and ZIP of ``name, street, city, ST zip``.

    The address is cut at its first three ``', '`` and the tail at its first
    space; missing parts are null, nothing is trimmed or re-cased.
    """
    parts = F.split(address, ", ", 4)
    tail = F.get(parts, 3)
    state_zip = F.split(tail, " ", 2)
    return [F.get(parts, 0).alias("addr_name"), F.get(parts, 1).alias("street"),
            F.get(parts, 2).alias("city"), F.get(state_zip, 0).alias("state"),
            F.get(state_zip, 1).alias("zip")]


def split_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each place row's address split into name, street, city, state and ZIP."""
    places = table(spark, base_dir, "place_dump")
    return places.select("gmap_id", "address", *address_parts(F.col("address")))


def review_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct review time (epoch milliseconds) as a UTC timestamp and as
    day/month/year and ISO dates; impossible times give nulls."""
    reviews = table(spark, base_dir, "review_dump")
    per_time = reviews.groupBy("time").agg(F.count(F.lit(1)).alias("rows"))
    ts = epoch_ms_to_timestamp(F.col("time"))
    return per_time.select("time", ts.alias("review_time"),
                           F.date_format(ts, "dd/MM/yyyy").alias("date_dmy"),
                           F.date_format(ts, "yyyy-MM-dd").alias("date_iso"), "rows")


SPLIT_ADDRESS_SQL = """
SELECT gmap_id, address,
       parts[1] AS addr_name, parts[2] AS street, parts[3] AS city,
       CASE WHEN parts[4] IS NULL THEN NULL
            WHEN strpos(parts[4], ' ') = 0 THEN parts[4]
            ELSE substr(parts[4], 1, strpos(parts[4], ' ') - 1) END AS state,
       CASE WHEN strpos(parts[4], ' ') = 0 THEN NULL
            ELSE substr(parts[4], strpos(parts[4], ' ') + 1) END AS zip
FROM (
  SELECT gmap_id, address,
         CASE WHEN address IS NULL THEN NULL ELSE list_concat(
           list_slice(string_split(address, ', '), 1, 3),
           CASE WHEN len(string_split(address, ', ')) > 3
                THEN [array_to_string(string_split(address, ', ')[4:], ', ')]
                ELSE [] END) END AS parts
  FROM place_dump)
"""

REVIEW_TIMESTAMPS_SQL = """
SELECT "time", ts AS review_time, strftime(ts, '%d/%m/%Y') AS date_dmy,
       strftime(ts, '%Y-%m-%d') AS date_iso, rows
FROM (SELECT "time", count(*) AS rows,
             CASE WHEN "time" BETWEEN -62135596800000 AND 253402300799999
                  THEN make_timestamp("time" * 1000) END AS ts
      FROM review_dump GROUP BY "time")
"""
