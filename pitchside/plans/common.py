"""Inputs shared by the jobs: the raw tables and the curated tables derived from them.

Every job takes the folder holding the raw Parquet tables and builds the
curated tables it needs as one lazy plan, so Catalyst prunes columns and
pushes filters down to the scans of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.curation import (curated_places, curated_reviews,
                                          dated_reviews, review_facts)
from pitchside.sources.files import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def places_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated food places near stadiums."""
    return curated_places(table(spark, base_dir, "place_dump"),
                          table(spark, base_dir, "anchor_list"))


def reviews_of(spark: SparkSession, base_dir: str, places: DataFrame | None = None) -> DataFrame:
    """Dated reviews of curated places."""
    places = places if places is not None else places_of(spark, base_dir)
    return curated_reviews(table(spark, base_dir, "review_dump"), places)


def facts_of(spark: SparkSession, base_dir: str, places: DataFrame | None = None) -> DataFrame:
    """The review fact table built from the dumps."""
    places = places if places is not None else places_of(spark, base_dir)
    return review_facts(dated_reviews(table(spark, base_dir, "review_dump")), places)


def sql_with(ctes: dict[str, str], body: str) -> str:
    """Assemble a ``WITH`` query from named SQL fragments."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
