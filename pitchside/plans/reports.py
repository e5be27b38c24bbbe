"""Dashboard measures and data-quality reports over the curated tables.

Each measure is a grouped aggregate (map-side partial aggregation, then one
shuffle on the grouping key); top-k reports rank inside the aggregated
result, where Spark applies the rank limit before the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import (RATING_BANDS, is_valid_rating,
                                         rating_band, trim_whitespace)
from pitchside.operators.relational import (category_counts as count_categories,
                                            duplicate_count as count_duplicates,
                                            profile_columns as profile, top_k)
from pitchside.operators.text import dictionary_terms
from pitchside.plans.common import facts_of, places_of, reviews_of, sql_with, table
from pitchside.plans.curation import CURATION_CTES

PLACE_CELL_DEG = 0.5


def summary_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: states with curated reviews, stadiums and places, and the most common type."""
    places = places_of(spark, base_dir)
    reviews = reviews_of(spark, base_dir, places)
    parts = [
        reviews.agg(F.count_distinct("state").alias("states")),
        places.agg(F.count_distinct("stadium").alias("stadiums"),
                   F.count_distinct("gmap_id").alias("places")),
        top_k(_label_places(places), ["places"], 1, ascending=[False], tie_breaks=["category"])
        .select(F.col("category").alias("top_type")),
    ]
    # Each part is a single-row aggregate; stacking them and taking the one
    # non-null value per column combines them without a join.
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True) \
        .unionByName(parts[2], allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in ("states", "stadiums", "places", "top_type")])


def _label_places(places: DataFrame) -> DataFrame:
    """Distinct curated places per category label."""
    return (places.select("gmap_id", F.explode("category").alias("category"))
            .where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count_distinct("gmap_id").alias("places")))


def place_distribution(spark: SparkSession, base_dir: str,
                       cell_deg: float = PLACE_CELL_DEG) -> DataFrame:
    """Distinct curated places per grid cell of ``cell_deg`` degrees."""
    places = places_of(spark, base_dir)
    return (places.groupBy(F.floor(F.col("latitude") / cell_deg).alias("cell_lat"),
                           F.floor(F.col("longitude") / cell_deg).alias("cell_lng"))
            .agg(F.count_distinct("gmap_id").alias("places")))


def top_states(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k states with the most curated places that have reviews there."""
    reviews = reviews_of(spark, base_dir).where(F.col("state").isNotNull())
    per_state = reviews.groupBy("state").agg(F.count_distinct("gmap_id").alias("places"))
    return top_k(per_state, ["places"], k, ascending=[False], tie_breaks=["state"]) \
        .select("rank", "state", "places")


def top_place_types(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most common place labels with their share of curated places."""
    places = places_of(spark, base_dir)
    total = places.agg(F.count_distinct("gmap_id").alias("_total"))
    ranked = top_k(_label_places(places), ["places"], k, ascending=[False],
                   tie_breaks=["category"])
    # At most k ranked rows plus the one total row: a window over them is tiny.
    stacked = ranked.unionByName(total, allowMissingColumns=True)
    return (stacked.withColumn("_total", F.max("_total").over(Window.partitionBy()))
            .where(F.col("rank").isNotNull())
            .select("rank", "category", "places",
                    (F.col("places") / F.col("_total")).alias("share")))


def ratings_by_year_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per review year and rating band."""
    reviews = reviews_of(spark, base_dir).where(
        is_valid_rating("rating") & F.col("review_date").isNotNull())
    return (reviews.groupBy(F.year("review_date").alias("year"),
                            rating_band("rating").alias("band"))
            .agg(F.count(F.lit(1)).alias("ratings")))


def reviews_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per year, all of them and those with non-blank text."""
    reviews = reviews_of(spark, base_dir).where(F.col("review_date").isNotNull())
    with_text = F.col("text").isNotNull() & (trim_whitespace("text") != "")
    return (reviews.groupBy(F.year("review_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(with_text).alias("with_text")))


def most_rated_places(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k curated places with the most 1-5 star ratings, split by band."""
    places = places_of(spark, base_dir)
    reviews = reviews_of(spark, base_dir, places).where(is_valid_rating("rating"))
    band_cols = ["muy_malo", "malo", "neutro", "bueno", "muy_bueno"]
    per_place = reviews.groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        *[F.count_if(F.col("rating") == i + 1).alias(c) for i, c in enumerate(band_cols)])
    ranked = top_k(per_place, ["ratings"], k, ascending=[False], tie_breaks=["gmap_id"])
    names = places.groupBy("gmap_id").agg(F.min("name").alias("name"))
    return ranked.join(names, "gmap_id", "left").select(
        "rank", "gmap_id", "name", "ratings", *band_cols)


def slice_reviews(spark: SparkSession, base_dir: str,
                  states: Sequence[str] = ("Texas",), types: Sequence[str] = (),
                  years: Sequence[int] = (), months: Sequence[int] = (),
                  bands: Sequence[str] = ("Muy Malo", "Malo")) -> DataFrame:
    """Curated reviews matching the dashboard slicers; an empty list means no filter."""
    places = places_of(spark, base_dir)
    reviews = reviews_of(spark, base_dir, places)
    if states:
        reviews = reviews.where(F.col("state").isin(list(states)))
    if years:
        reviews = reviews.where(F.year("review_date").isin(list(years)))
    if months:
        reviews = reviews.where(F.month("review_date").isin(list(months)))
    if bands:
        unknown = set(bands) - set(RATING_BANDS)
        if unknown:
            raise ValueError(f"unknown rating bands: {sorted(unknown)}")
        reviews = reviews.where(rating_band("rating").isin(list(bands)))
    if types:
        typed = (places.select("gmap_id", F.explode("category").alias("label"))
                 .where(F.col("label").isin(list(types))).select("gmap_id"))
        reviews = reviews.join(typed, "gmap_id", "left_semi")
    return reviews.select("gmap_id", "author", "rating", "text", "state", "review_date")


def negative_review_hotspots(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per stadium, the k places with the most 1-2 star reviews and their negative share."""
    facts = facts_of(spark, base_dir).where(
        is_valid_rating("review_rating") & F.col("gmap_id").isNotNull())
    per_place = (facts.groupBy("stadium", "gmap_id")
                 .agg(F.count_if(F.col("review_rating") <= 2).alias("negative"),
                      F.count(F.lit(1)).alias("reviews"), F.min("name").alias("name"))
                 .where(F.col("negative") > 0))
    ranked = top_k(per_place, ["negative"], k, ascending=[False], tie_breaks=["gmap_id"],
                   per=["stadium"])
    return ranked.select("stadium", "rank", "gmap_id", "name", "negative", "reviews",
                         (F.col("negative") / F.col("reviews")).alias("share"))


def stadium_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium: curated places, their 1-5 star reviews, mean rating and negative share."""
    places = places_of(spark, base_dir)
    facts = facts_of(spark, base_dir, places).where(is_valid_rating("review_rating"))
    per_stadium = places.where(F.col("stadium").isNotNull()).groupBy("stadium").agg(
        F.count_distinct("gmap_id").alias("places"))
    rev = facts.groupBy("stadium").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_rating").alias("avg_rating"),
        (F.count_if(F.col("review_rating") <= 2) / F.count(F.lit(1))).alias("negative_share"))
    return per_stadium.join(rev, "stadium", "left").select(
        "stadium", "places", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "avg_rating", "negative_share")


def stadium_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stadiums that have curated places."""
    return (places_of(spark, base_dir).select("stadium")
            .where(F.col("stadium").isNotNull()).distinct())


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many place rows carry each category label."""
    return count_categories(table(spark, base_dir, "place_dump"), "category", "places")


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of the place dump."""
    return profile(table(spark, base_dir, "place_dump"))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows that repeat an earlier identical row."""
    return count_duplicates(table(spark, base_dir, "review_dump"))


_P = {"curated_places": CURATION_CTES["curated_places"]}
_PR = {k: CURATION_CTES[k] for k in ("curated_places", "curated_reviews")}

SUMMARY_CARDS_SQL = sql_with(_PR, """
SELECT (SELECT count(DISTINCT state) FROM curated_reviews) AS states,
       (SELECT count(DISTINCT stadium) FROM curated_places) AS stadiums,
       (SELECT count(DISTINCT gmap_id) FROM curated_places) AS places,
       (SELECT label FROM (SELECT label, count(DISTINCT gmap_id) AS n
                          FROM (SELECT gmap_id, unnest(category) AS label FROM curated_places)
                          WHERE label IS NOT NULL GROUP BY label)
        ORDER BY n DESC, label LIMIT 1) AS top_type
""")

PLACE_DISTRIBUTION_SQL = sql_with(_P, """
SELECT CAST(floor(latitude / 0.5) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.5) AS BIGINT) AS cell_lng, count(DISTINCT gmap_id) AS places
FROM curated_places GROUP BY ALL
""")

TOP_STATES_SQL = sql_with(_PR, """
SELECT CAST(row_number() OVER (ORDER BY places DESC, state) AS INTEGER) AS rank, state, places
FROM (SELECT state, count(DISTINCT gmap_id) AS places FROM curated_reviews
      WHERE state IS NOT NULL GROUP BY state)
QUALIFY rank <= 10
""")

TOP_PLACE_TYPES_SQL = sql_with(_P, """
SELECT CAST(row_number() OVER (ORDER BY places DESC, category) AS INTEGER) AS rank, category,
       places, places / (SELECT count(DISTINCT gmap_id) FROM curated_places)::DOUBLE AS share
FROM (SELECT label AS category, count(DISTINCT gmap_id) AS places
      FROM (SELECT gmap_id, unnest(category) AS label FROM curated_places)
      WHERE label IS NOT NULL GROUP BY label)
QUALIFY rank <= 5
""")

_BAND_SQL = ("CASE rating WHEN 1 THEN 'Muy Malo' WHEN 2 THEN 'Malo' WHEN 3 THEN 'Neutro' "
             "WHEN 4 THEN 'Bueno' WHEN 5 THEN 'Muy Bueno' END")

RATINGS_BY_YEAR_BAND_SQL = sql_with(_PR, f"""
SELECT CAST(year(review_date) AS INTEGER) AS year, {_BAND_SQL} AS band, count(*) AS ratings
FROM curated_reviews WHERE rating BETWEEN 1 AND 5 AND review_date IS NOT NULL GROUP BY ALL
""")

REVIEWS_BY_YEAR_SQL = sql_with(_PR, """
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS reviews,
       count(*) FILTER (WHERE text IS NOT NULL AND regexp_replace(text, '[\\s\\pZ]', '', 'g') <> '')
         AS with_text
FROM curated_reviews WHERE review_date IS NOT NULL GROUP BY ALL
""")

MOST_RATED_PLACES_SQL = sql_with(_PR, """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, r.gmap_id) AS INTEGER) AS rank, r.gmap_id,
       (SELECT min(name) FROM curated_places p WHERE p.gmap_id = r.gmap_id) AS name, ratings,
       muy_malo, malo, neutro, bueno, muy_bueno
FROM (SELECT gmap_id, count(*) AS ratings, count(*) FILTER (WHERE rating = 1) AS muy_malo,
             count(*) FILTER (WHERE rating = 2) AS malo, count(*) FILTER (WHERE rating = 3) AS neutro,
             count(*) FILTER (WHERE rating = 4) AS bueno,
             count(*) FILTER (WHERE rating = 5) AS muy_bueno
      FROM curated_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY gmap_id) r
QUALIFY rank <= 10
""")

SLICE_REVIEWS_SQL = sql_with(_PR, f"""
SELECT gmap_id, author, rating, text, state, review_date FROM curated_reviews
WHERE state IN ('Texas') AND {_BAND_SQL} IN ('Muy Malo', 'Malo')
""")

NEGATIVE_REVIEW_HOTSPOTS_SQL = sql_with(CURATION_CTES, """
SELECT stadium, CAST(row_number() OVER (PARTITION BY stadium ORDER BY negative DESC, gmap_id)
                     AS INTEGER) AS rank,
       gmap_id, name, negative, reviews, negative / reviews::DOUBLE AS share
FROM (SELECT stadium, gmap_id, count(*) FILTER (WHERE review_rating <= 2) AS negative,
             count(*) AS reviews, min(name) AS name
      FROM review_facts WHERE review_rating BETWEEN 1 AND 5 AND gmap_id IS NOT NULL
      GROUP BY ALL)
WHERE negative > 0
QUALIFY rank <= 10
""")

STADIUM_REVIEW_SUMMARY_SQL = sql_with(CURATION_CTES, """
SELECT p.stadium, p.places, coalesce(f.reviews, 0) AS reviews, f.avg_rating, f.negative_share
FROM (SELECT stadium, count(DISTINCT gmap_id) AS places FROM curated_places
      WHERE stadium IS NOT NULL GROUP BY stadium) p
LEFT JOIN (SELECT stadium, count(*) AS reviews, avg(review_rating) AS avg_rating,
                  count(*) FILTER (WHERE review_rating <= 2) / count(*)::DOUBLE AS negative_share
           FROM review_facts WHERE review_rating BETWEEN 1 AND 5 GROUP BY stadium) f
  ON f.stadium = p.stadium
""")

STADIUM_LIST_SQL = sql_with(_P, """
SELECT DISTINCT stadium FROM curated_places WHERE stadium IS NOT NULL
""")

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS places
FROM (SELECT unnest(category) AS category FROM place_dump)
WHERE category IS NOT NULL GROUP BY category
"""

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM review_dump)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review_dump)) AS duplicates
FROM review_dump
"""


def review_reply_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium and month: curated reviews and the share with an owner reply.

    The owner reply is dropped by curation, so this reads it from the raw
    reviews, dates them the same way and attaches each curated place's
    stadium (a place near two stadiums counts at both)."""
    from pitchside.functions.columns import epoch_ms_to_timestamp, month_start

    places = places_of(spark, base_dir).select("gmap_id", "stadium").dropDuplicates()
    raw = table(spark, base_dir, "review_dump")
    dated = raw.select("gmap_id", F.to_date(epoch_ms_to_timestamp("time")).alias("review_date"),
                       F.col("resp").isNotNull().alias("_replied"))
    rows = dated.where(F.col("review_date").isNotNull()).join(places, "gmap_id")
    return (rows.groupBy("stadium", month_start("review_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_replied").alias("replied"))
            .withColumn("reply_share", F.col("replied") / F.col("reviews")))


def stadium_catchment_overlap(spark: SparkSession, base_dir: str, km: float = 10.0) -> DataFrame:
    """Curated places lying in the ±km box of two or more stadiums, one row
    per (place, stadium) box that holds it, with the distance and the number
    of boxes; it sizes how much nearby stadiums share their catchment."""
    from pitchside.functions.columns import in_box
    from pitchside.operators.spatial import within_radius

    place = ["gmap_id", "name", "latitude", "longitude"]
    places = places_of(spark, base_dir).select(*place).dropDuplicates()
    anchors = table(spark, base_dir, "anchor_list")
    # A circle of one and a half times the half side holds the whole box.
    boxes = (within_radius(places, anchors, 1.5 * km)
             .join(anchors.select("anchor_id", "lat", "lng"), "anchor_id")
             .where(in_box(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng"), km))
             .withColumn("boxes", F.count(F.lit(1)).over(Window.partitionBy(*place)).cast("int")))
    return boxes.where("boxes >= 2").select("gmap_id", "name", "anchor_id", "stadium", "distance_km", "boxes")


REVIEW_REPLY_RATE_SQL = sql_with(_P, """
SELECT p.stadium, CAST(date_trunc('month', d.review_date) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE d.replied) AS replied,
       count(*) FILTER (WHERE d.replied) / count(*)::DOUBLE AS reply_share
FROM (SELECT gmap_id, resp IS NOT NULL AS replied,
             CAST(CASE WHEN "time" BETWEEN -62135596800000 AND 253402300799999
                       THEN make_timestamp("time" * 1000) END AS DATE) AS review_date
      FROM review_dump) d
JOIN (SELECT DISTINCT gmap_id, stadium FROM curated_places) p ON p.gmap_id = d.gmap_id
WHERE d.review_date IS NOT NULL
GROUP BY ALL
""")

STADIUM_CATCHMENT_OVERLAP_SQL = sql_with(_P, """
SELECT gmap_id, name, anchor_id, stadium, distance_km,
       count(*) OVER (PARTITION BY gmap_id, name, latitude, longitude) AS boxes
FROM (
  SELECT p.gmap_id, p.name, p.latitude, p.longitude, a.anchor_id, a.name AS stadium,
         2 * 6371.0 * atan2(sqrt(pow(sin((radians(a.lat) - radians(p.latitude)) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(a.lat))
           * pow(sin((radians(a.lng) - radians(p.longitude)) / 2), 2)),
           sqrt(1 - (pow(sin((radians(a.lat) - radians(p.latitude)) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(a.lat))
           * pow(sin((radians(a.lng) - radians(p.longitude)) / 2), 2)))) AS distance_km
  FROM (SELECT DISTINCT gmap_id, name, latitude, longitude FROM curated_places) p, anchor_list a
  WHERE abs(p.latitude - a.lat) <= 10 / 111.0
    AND abs(p.longitude - a.lng) <= 10 / (111.0 * cos(radians(a.lat))))
QUALIFY boxes >= 2
""")


def complaint_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium, the words of negative and other reviews of nearby food places.

    ``difference`` is the word's share of negative reviews less its share of the
    others, so the largest values tell what guests complain about.
    """
    review = ["stadium", "gmap_id", "review_author", "review_rating", "review_text", "review_date"]
    reviews = (facts_of(spark, base_dir).select(*review)
               .where(F.col("review_rating").between(1, 5) & (F.col("review_text") != "SinDato")
                      & F.col("review_text").rlike(r"[^\s\p{Z}]"))
               .distinct())
    reviews = dictionary_terms(reviews, "review_text", table(spark, base_dir, "word_forms")).select(
        "stadium", (F.col("review_rating") <= 2).alias("negative"), F.array_distinct("terms").alias("terms"))

    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count_if("negative").alias("negative_reviews"),
                                       F.count_if(~F.col("negative")).alias("other_reviews"))

    totals = counts(reviews, "stadium").toDF("stadium", "all_negative", "all_other")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    found = counts(reviews.select("stadium", "negative", F.explode("terms").alias("term")), "stadium", "term")
    return found.join(totals, "stadium").select(
        "stadium", "term", "negative_reviews", "other_reviews",
        share("negative_reviews", "all_negative").alias("negative_share"),
        share("other_reviews", "all_other").alias("other_share")).withColumn(
        "difference", F.col("negative_share") - F.col("other_share"))


COMPLAINT_TERMS_SQL = sql_with({**CURATION_CTES, "reviews": r"""
SELECT *, row_number() OVER () AS n FROM (
  SELECT DISTINCT stadium, gmap_id, review_author, review_rating, review_text, review_date FROM review_facts
  WHERE review_rating BETWEEN 1 AND 5 AND review_text <> 'SinDato' AND regexp_matches(review_text, '[^\s\pZ]'))""",
    "runs": r"""
SELECT n, stadium, review_rating <= 2 AS negative,
       unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{N}\-]+')) AS run FROM reviews""",
    "terms": """
SELECT DISTINCT n, stadium, negative, coalesce(lemma, run) AS term
FROM runs LEFT JOIN word_forms ON word = run
WHERE NOT contains(run, '-') AND NOT coalesce(stop, false) AND length(coalesce(lemma, run)) > 1""",
    "totals": """
SELECT stadium, count(*) FILTER (review_rating <= 2) AS bad, count(*) FILTER (review_rating > 2) AS good
FROM reviews GROUP BY stadium"""}, """
SELECT *, negative_share - other_share AS difference FROM (
  SELECT stadium, term, count(*) FILTER (negative) AS negative_reviews,
         count(*) FILTER (NOT negative) AS other_reviews,
         CASE WHEN any_value(bad) > 0 THEN count(*) FILTER (negative) / any_value(bad) ELSE 0 END AS negative_share,
         CASE WHEN any_value(good) > 0 THEN count(*) FILTER (NOT negative) / any_value(good) ELSE 0 END AS other_share
  FROM terms JOIN totals USING (stadium) GROUP BY stadium, term)
""")
