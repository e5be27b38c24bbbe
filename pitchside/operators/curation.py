"""Curation of the raw place and review dumps into the analysis tables.

The place path keeps food places near a stadium and tags each with its
nearest stadium; the review path keeps the reviews of those places, dated,
and joins them into the 13-column review fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import (NO_DATA, epoch_ms_to_timestamp,
                                         mentions_keyword, nan_to_null)
from pitchside.operators.spatial import (in_any_circle, inline_anchors, nearest_anchor,
                                         within_radius, within_range)
from pitchside.schemas import FACT_COLUMNS

# Food keywords matched, case-sensitively, as substrings of a place's
# category labels joined by spaces. Entries that contain another entry
# (for example "pizza restaurant" under "pizza") are left out as redundant.
FOOD_KEYWORDS = [
    "bakery", "beans", "beer", "bistro", "breakfast", "brewery", "brunch", "buffet",
    "burger", "cafe", "canteen", "coffee", "cuisine", "dessert", "diner", "dinner",
    "eatery", "food", "fruit", "gastropub", "greens", "grill", "herbivore", "ice cream",
    "juice", "lentils", "lunch", "meatless", "non-dairy", "noodle", "nutritional yeast",
    "pasta", "pizza", "plant-based", "quinoa", "restaurant", "salad", "sandwich", "seitan",
    "smoothie", "steakhouse", "sushi", "taco", "tempeh", "tofu", "vegan", "vegetables",
    "vegetarian", "veggie", "wine",
]

def filter_by_keywords(df: DataFrame, labels: str = "category",
                       keywords=FOOD_KEYWORDS, ignore_case: bool = False) -> DataFrame:
    """Rows whose labels mention some keyword; null or empty labels fail."""
    return df.where(mentions_keyword(labels, keywords, ignore_case))


def clean_places(raw_places: DataFrame) -> DataFrame:
    """The place columns the analysis reads, with NaN numbers read as null."""
    return raw_places.select(
        "gmap_id", "name", "address",
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        "category",
        nan_to_null("avg_rating").alias("avg_rating"),
        "num_of_reviews", "url")


def curated_places(raw_places: DataFrame, anchors: DataFrame,
                   keywords=FOOD_KEYWORDS, km: float = 10.0, shape: str = "box",
                   ignore_case: bool = False) -> DataFrame:
    """Food places near some stadium, without repeated rows, each tagged with
    its nearest stadium (``anchor_id``, ``stadium``, ``distance_km``).

    ``shape="box"`` keeps places in a stadium's ±km box (its corners are
    about 1.4·km away); ``shape="circle"`` keeps places within a true km
    radius, the area the web-service search covers.
    """
    if shape not in ("box", "circle"):
        raise ValueError(f"unknown shape {shape!r}")
    table = inline_anchors(anchors)
    places = filter_by_keywords(clean_places(raw_places), "category", keywords, ignore_case)
    if shape == "box":
        places = within_range(places, anchors, km, table=table)
    elif table is not None:
        places = places.where(in_any_circle(table, "latitude", "longitude", km))
    else:
        places = within_radius(places, anchors, km).drop(
            "anchor_id", "stadium", "distance_km").dropDuplicates()
    return nearest_anchor(places.dropDuplicates(), anchors, table=table)


def state_from_path(path) -> F.Column:
    """The state folder of a review shard path: ``review-New_York/7.json``
    gives ``New York``; the last such folder counts, and a path without one gives null."""
    folder = F.regexp_extract(path, r"^.*review-([^/]+)/", 1)
    return F.when(folder != "", F.regexp_replace(folder, "_", " "))


def dated_reviews(raw_reviews: DataFrame, path_col: str = "shard") -> DataFrame:
    """Raw review rows in the curated layout: author, state and UTC time."""
    review_time = epoch_ms_to_timestamp("time")
    return raw_reviews.select(
        "gmap_id", F.col("name").alias("author"), "time", "rating", "text",
        state_from_path(F.col(path_col)).alias("state"),
        review_time.alias("review_time"),
        F.to_date(review_time).alias("review_date"))


def curated_reviews(raw_reviews: DataFrame, places: DataFrame,
                    path_col: str = "shard") -> DataFrame:
    """Reviews of curated places (a semi join: a place listed twice does not
    double its reviews); repeated input rows stay repeated."""
    return dated_reviews(raw_reviews, path_col).join(
        places.select("gmap_id"), "gmap_id", "left_semi")


def fill_fact_defaults(df: DataFrame) -> DataFrame:
    """Fact-table defaults: absent text becomes ``SinDato``, absent numbers 0;
    ids, url, coordinates and the date stay null."""
    return df.fillna(NO_DATA, ["stadium", "name", "address", "review_author", "review_text"]) \
             .fillna(0.0, ["avg_rating", "num_of_reviews", "review_rating"])


def review_facts(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Reviews joined to curated places as distinct fact rows.

    ``reviews`` are dated reviews, curated or not: the inner join itself
    keeps only reviews of curated places, and gives k fact rows per review
    for a place present as k curated rows. Hot places of the review side are
    split by adaptive skew handling rather than landing in one task.

    Rows are dealt out before repeats are dropped. Otherwise each reading task
    would first collect the distinct rows of all it reads, however large that is.
    They go to as many tasks as the session shuffles to: adaptive execution would merge
    these by their compressed size, and a task holds its distinct rows uncompressed.
    """
    joined = reviews.select("gmap_id", "author", "rating", "text", "review_date").join(
        places.select("gmap_id", "stadium", "name", "address", "latitude", "longitude",
                      "avg_rating", "num_of_reviews", "url"),
        "gmap_id", "inner")
    facts = joined.select(
        "stadium", "name", "address", "gmap_id", "latitude", "longitude", "avg_rating",
        F.col("num_of_reviews").cast("double").alias("num_of_reviews"), "url",
        F.col("author").alias("review_author"),
        F.col("rating").cast("double").alias("review_rating"),
        F.col("text").alias("review_text"), "review_date")
    # Without numbers among them, these columns also serve the grouping, which needs no second shuffle.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = fill_fact_defaults(facts).repartition(tasks, "gmap_id", "review_author", "review_text", "review_date")
    return dealt.dropDuplicates().select(*FACT_COLUMNS)
