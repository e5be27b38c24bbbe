"""Links between the places of the search service and those of the dump.

The two sources name the same businesses but give them different ids, so their reviews
never join. A place of the service is taken for the dumped place of the same name that
lies nearest to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import nan_to_null, normalize_key
from pitchside.operators.spatial import nearest_targets
from pitchside.plans.api_snapshot import DETAILS_PARSED_SQL
from pitchside.plans.common import sql_with, table
from pitchside.plans.curation import haversine_sql
from pitchside.sources.api import DETAIL_BODY

# Branches of a chain lie close together in cities; cells of a quarter degree keep them apart.
START_DEG = 0.25


def newest_api_places(details: DataFrame) -> DataFrame:
    """Name and coordinates of each place in its newest details response that has a result."""
    parsed = details.select("place_id", "fetched_at", "response_id", F.from_json("body", DETAIL_BODY)["result"].alias("result"))
    location = F.col("result.geometry.location")
    newest = F.max(F.struct("fetched_at", "response_id", F.col("result.name").alias("name"),
                            nan_to_null(location["lat"]).alias("_lat"), nan_to_null(location["lng"]).alias("_lng")))
    return parsed.where(F.col("result").isNotNull()).groupBy("place_id").agg(newest.alias("n")).select("place_id", "n.name", "n._lat", "n._lng")


def link_api_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each place of the service with the number of dumped places of its name, and the nearest of these.

    Names are equal without regard to case and surrounding white space. A name that very many places
    share is searched cell by cell, so no task holds all of its branches.
    """
    places = newest_api_places(table(spark, base_dir, "detail_responses")).withColumn("key", normalize_key("name"))
    dumped = table(spark, base_dir, "place_dump").select(
        normalize_key("name").alias("key"), "gmap_id", nan_to_null("latitude").alias("_t_lat"), nan_to_null("longitude").alias("_t_lng")).dropna()
    located = places.select("key", "_lat", "_lng").dropna().distinct()
    nearest = nearest_targets(located, dumped, ["key"], ["gmap_id"], START_DEG)
    same_name = dumped.groupBy("key").agg(F.count_distinct("gmap_id").alias("same_name_places"))
    return (places.join(same_name, "key", "left").join(nearest, ["key", "_lat", "_lng"], "left")
            .select("place_id", "name", F.coalesce("same_name_places", F.lit(0)).alias("same_name_places"), "gmap_id", "distance_km"))


LINK_API_PLACES_SQL = sql_with({
    "parsed": DETAILS_PARSED_SQL,
    "api": """
SELECT p.place_id, p.b.result.name AS name, p.b.result.geometry.location.lat AS lat, p.b.result.geometry.location.lng AS lng
FROM parsed p JOIN detail_responses USING (response_id) WHERE p.b.result IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.place_id ORDER BY fetched_at DESC, response_id DESC) = 1""",
    "pairs": f"""
SELECT a.place_id, d.gmap_id, {haversine_sql('a.lat', 'a.lng', 'd.latitude', 'd.longitude')} AS km
FROM api a JOIN place_dump d ON lower(trim(a.name, E' \\t\\n\\r\\f\\x0b')) = lower(trim(d.name, E' \\t\\n\\r\\f\\x0b'))
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL AND NOT isnan(d.latitude) AND NOT isnan(d.longitude)"""}, """
SELECT place_id, any_value(name) AS name, count(DISTINCT gmap_id) AS same_name_places,
       CASE WHEN any_value(lat + lng) IS NOT NULL THEN min({'km': km, 'id': gmap_id}).id END AS gmap_id, min(km) AS distance_km
FROM api LEFT JOIN pairs USING (place_id) GROUP BY place_id
""")
