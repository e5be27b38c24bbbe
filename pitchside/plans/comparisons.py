"""Comparisons of place types and businesses for deciding on concessions, and the dashboard's cube.

Each job reads the reviews once and adds them up by place before anything is compared, so a
place with very many reviews costs no more than others from there on.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import normalize_key
from pitchside.plans.common import facts_of, places_of, reviews_of, sql_with, table
from pitchside.plans.curation import CURATION_CTES
from pitchside.session import run_folder
from pitchside.sources.files import read_parquet_table, replace_table

REVIEW = ["stadium", "gmap_id", "review_author", "review_rating", "review_text", "review_date"]
# The names of 1 to 5 stars in the dashboard's cube.
STARS = ["muy_malo", "malo", "neutro", "bueno", "muy_bueno"]


def _share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole``, null when there is nothing to share."""
    return F.try_divide(F.col(part) if isinstance(part, str) else part, F.col(whole) if isinstance(whole, str) else whole)


def _places_and_scores(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The curated places, and each one's number of different reviews, stars and negative reviews."""
    path = run_folder(spark, "compared_places")
    replace_table(places_of(spark, base_dir), path)
    places = spark.read.parquet(path)
    reviews = facts_of(spark, base_dir, places).where(F.col("review_rating").between(1, 5)).select(*REVIEW).distinct()
    return places, reviews.groupBy("stadium", "gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_rating").alias("stars"),
        F.count_if(F.col("review_rating") <= 2).alias("negative"))


def stadium_type_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each type of food place does at each stadium, beside its mean rating at all stadiums.

    The figures of one stadium and of all come from one aggregation with two grouping sets. There is a
    row for every stadium and type, also where no such place exists: that is a gap a concession could fill.
    """
    places, scores = _places_and_scores(spark, base_dir)
    typed = places.select("stadium", "gmap_id", F.explode("category").alias("category")).where("category IS NOT NULL").distinct()
    totals = [F.sum(c).alias(c) for c in ("reviews", "stars", "negative")]
    both = (typed.join(scores, ["stadium", "gmap_id"], "left")
            .groupingSets([[F.col("stadium"), F.col("category")], [F.col("category")]], "stadium", "category")
            .agg(F.grouping("stadium").alias("everywhere"), F.count(F.lit(1)).alias("places"), *totals))
    path = run_folder(spark, "type_totals")
    replace_table(both, path)
    both = spark.read.parquet(path)
    overall = both.where("everywhere = 1").select("category", _share("stars", "reviews").alias("all_avg_rating"))
    here = both.where("everywhere = 0").select(
        "stadium", "category", "places", "reviews", _share("stars", "reviews").alias("avg_rating"), _share("negative", "reviews").alias("negative_share"))
    # A row for every pair is the result itself; both lists are small dimensions.
    return (places.select("stadium").distinct().crossJoin(overall).join(here, ["stadium", "category"], "left")
            .select("stadium", "category", F.coalesce("places", F.lit(0)).alias("places"), F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    "avg_rating", "negative_share", "all_avg_rating", (F.col("avg_rating") - F.col("all_avg_rating")).alias("rating_gap")))


def compare_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well and how evenly each business does over its places and stadiums.

    A business is all places of one name, without regard to case and surrounding white space.
    """
    places, scores = _places_and_scores(spark, base_dir)
    branches = places.select(normalize_key("name").alias("business"), "stadium", "gmap_id").where("business <> ''").distinct()
    at_stadium = (branches.join(scores, ["stadium", "gmap_id"], "left").groupBy("business", "stadium")
                  .agg(*[F.sum(c).alias(c) for c in ("reviews", "stars", "negative")]))
    rating = _share("stars", "reviews")
    weakest = F.min(F.when(F.col("reviews") > 0, F.struct(rating.alias("rating"), "stadium")))
    found = at_stadium.groupBy("business").agg(
        F.count(F.lit(1)).alias("stadiums"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.sum("stars").alias("stars"), F.sum("negative").alias("negative"), weakest.alias("weakest"))
    counts = branches.groupBy("business").agg(F.count_distinct("gmap_id").alias("places"))
    return found.join(counts, "business").select(
        "business", "places", "stadiums", "reviews", rating.alias("avg_rating"), _share("negative", "reviews").alias("negative_share"),
        F.col("weakest.stadium").alias("weakest_stadium"), F.col("weakest.rating").alias("weakest_rating"))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's figures for every choice of state, place type, year and month, written as a table.

    Null stands for no choice. Reviews are first added up by place, state and month. A place with several
    types counts for each of them, but once where no type is chosen, so that part is a cube of its own.
    """
    places = places_of(spark, base_dir)
    reviews = reviews_of(spark, base_dir, places).where("rating BETWEEN 1 AND 5 AND review_date IS NOT NULL AND state IS NOT NULL")
    path = run_folder(spark, "monthly_places")
    replace_table(reviews.groupBy("gmap_id", "state", F.year("review_date").alias("year"), F.month("review_date").alias("month"))
                  .agg(*[F.count_if(F.col("rating") == n).alias(name) for n, name in enumerate(STARS, 1)]), path)
    monthly = spark.read.parquet(path)
    types = places.select("gmap_id", F.explode("category").alias("category")).where("category IS NOT NULL").distinct()
    filters = ["state", "category", "year", "month"]

    def cube(rows: DataFrame) -> DataFrame:
        """Sums for each choice of state, year and month; first by place, which counts the places as well."""
        chosen = [[*picked, "category", "gmap_id"] for n in range(4) for picked in combinations(("state", "year", "month"), n)]
        by_place = rows.groupingSets([[F.col(c) for c in one] for one in chosen], *filters, "gmap_id").agg(*[F.sum(s).alias(s) for s in STARS])
        return by_place.groupBy(*filters).agg(F.count(F.lit(1)).alias("places"), *[F.sum(s).alias(s) for s in STARS])

    chosen = cube(monthly.join(types, "gmap_id")).unionByName(cube(monthly.withColumn("category", F.lit(None).cast("string"))))
    count = sum((F.col(s) for s in STARS), F.lit(0))
    stars = sum((n * F.col(s) for n, s in enumerate(STARS, 1)), F.lit(0))
    out = run_folder(spark, "dashboard_cube")
    replace_table(chosen.select(*filters, "places", count.alias("reviews"), *STARS, (stars / count).alias("avg_rating"),
                                ((F.col("muy_malo") + F.col("malo")) / count).alias("negative_share")), out)
    return read_parquet_table(spark, out)


_REVIEWS_SQL = {**CURATION_CTES, "reviews": f"SELECT DISTINCT {', '.join(REVIEW)} FROM review_facts WHERE review_rating BETWEEN 1 AND 5"}

STADIUM_TYPE_COMPARISON_SQL = sql_with({
    **_REVIEWS_SQL,
    "typed": "SELECT DISTINCT stadium, gmap_id, category FROM (SELECT stadium, gmap_id, unnest(category) AS category FROM curated_places) WHERE category IS NOT NULL",
    "pairs": "SELECT * FROM (SELECT DISTINCT stadium FROM curated_places), (SELECT DISTINCT category FROM typed)",
    "here": """
SELECT stadium, category, count(review_rating) AS reviews, avg(review_rating) AS avg_rating, avg(CAST(review_rating <= 2 AS INTEGER)) AS negative_share
FROM typed JOIN reviews USING (stadium, gmap_id) GROUP BY ALL""",
    "overall": "SELECT category, avg(review_rating) AS all_avg_rating FROM typed JOIN reviews USING (stadium, gmap_id) GROUP BY ALL"}, """
SELECT stadium, category, (SELECT count(*) FROM typed t WHERE t.stadium = p.stadium AND t.category = p.category) AS places,
       coalesce(reviews, 0) AS reviews, avg_rating, negative_share, all_avg_rating, avg_rating - all_avg_rating AS rating_gap
FROM pairs p LEFT JOIN here USING (stadium, category) LEFT JOIN overall USING (category)
""")

COMPARE_BUSINESSES_SQL = sql_with({
    **_REVIEWS_SQL,
    "branches": """
SELECT DISTINCT lower(trim(name, E' \\t\\n\\r\\f\\x0b')) AS business, stadium, gmap_id FROM curated_places WHERE trim(name, E' \\t\\n\\r\\f\\x0b') <> ''""",
    "rated": "SELECT * FROM branches LEFT JOIN reviews USING (stadium, gmap_id)",
    "means": "SELECT business, stadium, avg(review_rating) AS mean FROM rated GROUP BY ALL HAVING mean IS NOT NULL",
    "weakest": "SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY business ORDER BY mean, stadium) = 1"}, """
SELECT business, count(DISTINCT gmap_id) AS places, count(DISTINCT r.stadium) AS stadiums, count(review_rating) AS reviews,
       avg(review_rating) AS avg_rating, avg(CAST(review_rating <= 2 AS INTEGER)) AS negative_share,
       any_value(w.stadium) AS weakest_stadium, any_value(w.mean) AS weakest_rating
FROM rated r LEFT JOIN weakest w USING (business) GROUP BY business
""")

_CUBE_SQL = """
SELECT state, category, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(DISTINCT gmap_id) AS places, count(*) AS reviews,
       count(*) FILTER (WHERE rating = 1) AS muy_malo, count(*) FILTER (WHERE rating = 2) AS malo, count(*) FILTER (WHERE rating = 3) AS neutro,
       count(*) FILTER (WHERE rating = 4) AS bueno, count(*) FILTER (WHERE rating = 5) AS muy_bueno,
       avg(rating) AS avg_rating, avg(CAST(rating <= 2 AS INTEGER)) AS negative_share
FROM {rows} GROUP BY category, CUBE (state, year, month)"""

DASHBOARD_CUBE_SQL = sql_with({
    **{k: CURATION_CTES[k] for k in ("curated_places", "curated_reviews")},
    "r": """
SELECT gmap_id, state, CAST(NULL AS VARCHAR) AS category, year(review_date) AS year, month(review_date) AS month, rating
FROM curated_reviews WHERE rating BETWEEN 1 AND 5 AND review_date IS NOT NULL AND state IS NOT NULL""",
    "types": "SELECT DISTINCT gmap_id, category FROM (SELECT gmap_id, unnest(category) AS category FROM curated_places) WHERE category IS NOT NULL",
    "t": "SELECT r.* REPLACE (types.category AS category) FROM r JOIN types USING (gmap_id)"},
    f"{_CUBE_SQL.format(rows='t')} UNION ALL {_CUBE_SQL.format(rows='r')}")
