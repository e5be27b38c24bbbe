"""Declared schemas of the raw inputs and of the curated tables.

Every source is read with one of these instead of inferring types, so a
new shard with an odd first row cannot change a column's type.
"""

from pyspark.sql import types as T

ANCHOR_LIST = T.StructType([
    T.StructField("anchor_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])

PLACE_DUMP = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("hours", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("state", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("misc", T.StructType([
        T.StructField("service_options", T.ArrayType(T.StringType())),
        T.StructField("accessibility", T.ArrayType(T.StringType())),
    ])),
    T.StructField("relative_results", T.ArrayType(T.StringType())),
])

REVIEW_DUMP = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("pics", T.ArrayType(T.StringType())),
    T.StructField("resp", T.StructType([
        T.StructField("time", T.LongType()),
        T.StructField("text", T.StringType()),
    ])),
    T.StructField("shard", T.StringType()),
])

# A review shard as landed on disk: the state lives only in the file path.
REVIEW_SHARD = T.StructType([f for f in REVIEW_DUMP.fields if f.name != "shard"])

REVIEW_WIDE = T.StructType([
    T.StructField(c, T.StringType()) for c in (
        "estadium", "gmap_id", "name_x", "name_y", "address", "latitude",
        "longitude", "avg_rating", "num_of_reviews", "url", "rating", "text",
        "fecha", "category")
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

DETAIL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

STADIUM_FEED = T.StructType([
    T.StructField("delivery", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("stadium_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("capacity", T.StringType()),
])

WORD_FORMS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("stop", T.BooleanType()),
    T.StructField("lemma", T.StringType()),
])

ATTENDANCE_HTML = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

RAW_TABLES = {
    "anchor_list": ANCHOR_LIST,
    "place_dump": PLACE_DUMP,
    "review_dump": REVIEW_DUMP,
    "review_wide": REVIEW_WIDE,
    "search_responses": SEARCH_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "stadium_feed": STADIUM_FEED,
    "attendance_html": ATTENDANCE_HTML,
    "word_forms": WORD_FORMS,
}

# The 13-column review fact table shared by every ingestion path.
REVIEW_FACT = T.StructType([
    T.StructField("stadium", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("gmap_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("review_author", T.StringType()),
    T.StructField("review_rating", T.DoubleType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.DateType()),
])
FACT_COLUMNS = [f.name for f in REVIEW_FACT.fields]

CURATED_PLACE = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("anchor_id", T.LongType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
])

CURATED_REVIEW = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("review_time", T.TimestampNTZType()),
    T.StructField("review_date", T.DateType()),
])

STADIUM_DIMENSION = T.StructType([
    T.StructField("stadium_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("capacity", T.LongType()),
])
