"""Recommender jobs: place similarity, the review rows the neighbour model
learns from, keyword search and the sampling and splitting of those rows."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import any_label_contains_ci, contains_literal_ci
from pitchside.operators import similarity
from pitchside.operators.relational import top_k
from pitchside.plans.common import facts_of, places_of, sql_with, table
from pitchside.plans.curation import CURATION_CTES

# Defaults of the interactive recommenders: the example keyword the app
# suggests, and the first stadium in alphabetical order (the app's picker
# shows stadiums sorted and starts at the first).
DEFAULT_KEYWORD = "pizza"
SAMPLE_ROWS = 80_000
SPLIT_SEED = 42
TEST_SHARE = 0.2

KNN_INPUT_COLUMNS = ["review_text", "stadium", "num_of_reviews", "url", "avg_rating",
                     "category", "name"]


def label_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each place 1 when rating > 3.5 and review count > 20, else 0."""
    p = table(spark, base_dir, "place_dump")
    return p.select("gmap_id", "avg_rating", "num_of_reviews",
                    well_rated_label("avg_rating", "num_of_reviews").alias("label"))


def well_rated_label(rating: str, count: str) -> F.Column:
    """1 when both values are strictly above 3.5 and 20; 0 otherwise, including
    missing or NaN values."""
    r = F.col(rating)
    ok = (~F.isnan(r)) & (r > 3.5) & (F.col(count) > 20)
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0).cast("int")


def first_stadium(places: DataFrame) -> str | None:
    """The alphabetically first stadium with curated places (one value)."""
    row = places.where(F.col("stadium").isNotNull()).agg(F.min("stadium")).first()
    return row[0] if row else None


def first_reviewed_stadium(spark: SparkSession, base_dir: str) -> str | None:
    """The alphabetically first stadium near which some place has a review; no review text is read."""
    reviewed = table(spark, base_dir, "review_dump").select("gmap_id")
    return first_stadium(places_of(spark, base_dir).join(reviewed, "gmap_id", "left_semi"))


def place_mean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stadium and place name: mean rating, mean review count and places."""
    p = places_of(spark, base_dir).where(
        F.col("stadium").isNotNull() & F.col("name").isNotNull())
    return p.groupBy("stadium", "name").agg(
        F.avg("avg_rating").alias("avg_rating"),
        F.avg(F.col("num_of_reviews").cast("double")).alias("num_of_reviews"),
        F.count_distinct("gmap_id").alias("places"))


def place_category_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 label indicators per (stadium, place name) over the label vocabulary."""
    return similarity.multi_hot(similarity.candidates(places_of(spark, base_dir)))


def similar_places(spark: SparkSession, base_dir: str, stadium: str | None = None,
                   name: str | None = None, k: int = 5) -> DataFrame:
    """The k places at ``stadium`` most similar to the place ``name``.

    Without arguments it answers for the first stadium alphabetically and its
    first place name; an unknown place raises ``LookupError``.
    """
    cands = similarity.candidates(places_of(spark, base_dir))
    if stadium is None:
        stadium = first_stadium(cands)
    if name is None:
        row = cands.where(F.col("stadium") == stadium).agg(F.min("name")).first()
        name = row[0] if row else None
    if stadium is None or name is None:
        raise LookupError("no curated place to compare with")
    return similarity.similar_to(cands, stadium, name, k)


def similar_places_all(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every place near every stadium, its k most similar places there."""
    return similarity.similar_all(similarity.candidates(places_of(spark, base_dir)), k)


def knn_rows_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review fact row with its place's categories (an inner join: a
    place present as k curated rows gives k rows)."""
    places = places_of(spark, base_dir)
    facts = facts_of(spark, base_dir, places)
    return facts.join(places.select("gmap_id", "category"), "gmap_id", "inner")


def knn_input_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommender's input rows: review facts with their place categories."""
    return knn_rows_of(spark, base_dir).select(*KNN_INPUT_COLUMNS)


def matching_rows(rows: DataFrame, keyword: str, stadium: str) -> DataFrame:
    """Rows at ``stadium`` (ignoring case) whose categories or review text
    contain ``keyword`` literally, ignoring case."""
    mention = any_label_contains_ci("category", keyword) | contains_literal_ci("review_text", keyword)
    return rows.where((F.lower("stadium") == stadium.lower()) & mention)


def keyword_search_reviews(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD,
                           stadium: str | None = None) -> DataFrame:
    """Review rows at a stadium whose categories or text mention a keyword."""
    rows = knn_rows_of(spark, base_dir)
    stadium = stadium or first_reviewed_stadium(spark, base_dir)
    return matching_rows(rows, keyword, stadium or "").select(
        "stadium", "name", "gmap_id", "avg_rating", "num_of_reviews", "url", "category",
        "review_text")


def recommend_by_keyword(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD,
                         stadium: str | None = None, k: int = 5) -> DataFrame:
    """The k best-rated distinct places among the rows matching a keyword at a stadium.

    The neighbour search is run over an index of the matching rows only, so
    each matching row is its own nearest neighbour and pooling neighbours
    until k distinct places are found reaches every matching place; the
    answer is therefore the best-rated distinct (name, rating, url) of the
    matches, which is computed directly.
    """
    rows = knn_rows_of(spark, base_dir)
    stadium = stadium or first_reviewed_stadium(spark, base_dir)
    matches = matching_rows(rows, keyword, stadium or "").select(
        "name", "avg_rating", "url").dropDuplicates()
    return top_k(matches, ["avg_rating"], k, ascending=[False], tie_breaks=["name", "url"]) \
        .select("rank", "name", "avg_rating", "url")


def sample_rows(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """A uniform sample of at most n rows without replacement, fixed by seed.

    Each row gets a pseudo-random 64-bit key from a hash of its content and
    the seed, and the n smallest keys are kept. Counts of the keys' 4,096 equal
    ranges tell up to which one they lie, so only little more than n rows are
    sorted, and no task merges the first n of every partition.
    """
    keyed = rows.withColumn("_u", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    part = F.shiftright("_u", 52)
    sizes = keyed.groupBy(part.alias("part")).count().orderBy("part").collect()
    reached = [*accumulate(r["count"] for r in sizes)]
    if not reached or reached[-1] <= n:
        return rows
    return keyed.where(part <= sizes[bisect_left(reached, n)]["part"]).orderBy("_u").limit(n).drop("_u")


def sample_reviews(spark: SparkSession, base_dir: str, n: int = SAMPLE_ROWS,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """At most n recommender rows drawn uniformly without replacement."""
    return sample_rows(knn_input_rows(spark, base_dir), n, seed)


def split_of(gmap_id: str = "gmap_id", seed: int = SPLIT_SEED,
             test_share: float = TEST_SHARE) -> F.Column:
    """'test' for a place whose hash with the seed falls in the lowest
    ``test_share`` of the hash range, else 'train' (null ids form one group)."""
    bucket = F.pmod(F.xxhash64(F.col(gmap_id), F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train")


def train_test_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split review fact rows 80/20 by place: all rows of a place share a split."""
    facts = facts_of(spark, base_dir)
    return facts.select(split_of("gmap_id", seed).alias("split"), "stadium", "name", "gmap_id",
                        "avg_rating", "num_of_reviews", "review_rating", "review_text")


_CANDIDATES_SQL = """
SELECT stadium, name, gmap_id, avg_rating, url, coalesce(avg_rating, 0.0) AS r,
       coalesce(CAST(num_of_reviews AS DOUBLE), 0.0) AS n,
       coalesce(list_distinct(list_filter(category, lambda x: x IS NOT NULL)), []) AS labels
FROM curated_places WHERE stadium IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stadium, name ORDER BY gmap_id NULLS LAST,
                           avg_rating NULLS FIRST, num_of_reviews NULLS FIRST, url NULLS FIRST,
                           category NULLS FIRST) = 1
"""

_P = {"curated_places": CURATION_CTES["curated_places"]}

PLACE_MEAN_FEATURES_SQL = sql_with(_P, """
SELECT stadium, name, avg(avg_rating) AS avg_rating,
       avg(CAST(num_of_reviews AS DOUBLE)) AS num_of_reviews, count(DISTINCT gmap_id) AS places
FROM curated_places WHERE stadium IS NOT NULL AND name IS NOT NULL GROUP BY ALL
""")

PLACE_CATEGORY_MULTI_HOT_SQL = sql_with({**_P, "c": _CANDIDATES_SQL}, """
SELECT c.stadium, c.name, v.label, CAST(list_contains(c.labels, v.label) AS INTEGER) AS value
FROM c, (SELECT DISTINCT unnest(labels) AS label FROM c) v
""")

_COSINE_SQL = """
CASE WHEN a.r * a.r + a.n * a.n + len(a.labels) = 0 OR b.r * b.r + b.n * b.n + len(b.labels) = 0
     THEN 0.0
     ELSE (a.r * b.r + a.n * b.n + len(list_intersect(a.labels, b.labels)))
          / (sqrt(a.r * a.r + a.n * a.n + len(a.labels)) * sqrt(b.r * b.r + b.n * b.n + len(b.labels)))
END"""

SIMILAR_PLACES_ALL_SQL = sql_with({**_P, "c": _CANDIDATES_SQL}, f"""
SELECT a.stadium, a.name,
       CAST(row_number() OVER (PARTITION BY a.stadium, a.name
                               ORDER BY {_COSINE_SQL} DESC, b.name) AS INTEGER) AS rank,
       b.name AS similar_name, {_COSINE_SQL} AS score
FROM c a JOIN c b ON a.stadium = b.stadium AND a.name <> b.name
QUALIFY rank <= 5
""")

SIMILAR_PLACES_SQL = sql_with({**_P, "c": _CANDIDATES_SQL}, f"""
SELECT b.name, b.avg_rating, b.url, b.stadium, {_COSINE_SQL} AS score,
       CAST(row_number() OVER (ORDER BY {_COSINE_SQL} DESC, b.name) AS INTEGER) AS rank
FROM (SELECT * FROM c WHERE stadium = (SELECT min(stadium) FROM c)
        AND name = (SELECT min(name) FROM c WHERE stadium = (SELECT min(stadium) FROM c))) a
JOIN c b ON b.stadium = a.stadium AND b.name <> a.name
QUALIFY rank <= 5
""")

_KNN_ROWS_SQL = """
SELECT f.*, p.category FROM review_facts f JOIN curated_places p ON f.gmap_id = p.gmap_id
"""

KNN_INPUT_ROWS_SQL = sql_with({**CURATION_CTES, "k": _KNN_ROWS_SQL}, """
SELECT review_text, stadium, num_of_reviews, url, avg_rating, category, name FROM k
""")

_MATCH_SQL = """
lower(stadium) = lower((SELECT min(stadium) FROM k))
AND (coalesce(list_bool_or(list_transform(category, lambda x: contains(lower(x), 'pizza'))), false)
     OR coalesce(contains(lower(review_text), 'pizza'), false))
"""

KEYWORD_SEARCH_REVIEWS_SQL = sql_with({**CURATION_CTES, "k": _KNN_ROWS_SQL}, f"""
SELECT stadium, name, gmap_id, avg_rating, num_of_reviews, url, category, review_text
FROM k WHERE {_MATCH_SQL}
""")

RECOMMEND_BY_KEYWORD_SQL = sql_with({**CURATION_CTES, "k": _KNN_ROWS_SQL}, f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, name, url) AS INTEGER) AS rank,
       name, avg_rating, url
FROM (SELECT DISTINCT name, avg_rating, url FROM k WHERE {_MATCH_SQL})
QUALIFY rank <= 5
""")

LABEL_PLACES_SQL = """
SELECT gmap_id, avg_rating, num_of_reviews,
       CASE WHEN NOT isnan(avg_rating) AND avg_rating > 3.5 AND num_of_reviews > 20 THEN 1 ELSE 0 END
         AS label
FROM place_dump
"""
