"""Attendance and stadium reports against the same sums in pandas."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from pitchside.operators.relational import profile_columns
from pitchside.plans import stadiums


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def records(spark, base):
    """The extracted text records with their numbers read by pandas."""
    df = stadiums.extract_attendance(spark, base).toPandas()
    for column in ("total_spectators", "sellouts"):
        df[column] = pd.to_numeric(df[column].str.replace(".", "", regex=False), errors="coerce").fillna(0).astype(int)
    return df


def test_sums_by_season_and_team(spark, base, records):
    seasons = {r["season"]: r["spectators"] for r in stadiums.attendance_by_season(spark, base).collect()}
    assert seasons == records.groupby("season")["total_spectators"].sum().to_dict() and len(seasons) > 3
    sold_out = {r["season"]: r["sellouts"] for r in stadiums.sellouts_by_season(spark, base).collect()}
    assert sold_out == records.groupby("season")["sellouts"].sum().to_dict()
    teams = sorted(stadiums.attendance_by_team(spark, base).collect(), key=lambda r: r["rank"])
    totals = records.groupby("team")["total_spectators"].sum()
    assert {r["team"]: r["spectators"] for r in teams} == totals.to_dict()
    assert [r["rank"] for r in teams] == list(range(1, len(totals) + 1))
    assert [r["spectators"] for r in teams] == sorted(totals, reverse=True)


def test_locations_and_largest_stadiums(spark, base, records):
    dimension = stadiums.dimension_of(spark, base).toPandas()
    located = stadiums.attendance_with_location(spark, base).toPandas()
    merged = records[["stadium"]].merge(dimension[["name", "city"]], left_on="stadium", right_on="name", how="left")
    assert len(located) == len(merged) and located["city"].notna().sum() == merged["city"].notna().sum() > 0
    largest = stadiums.top_stadiums(spark, base).collect()
    known = dimension[dimension["capacity"].notna()].sort_values(["capacity", "stadium_id"], ascending=[False, True])
    assert [r["stadium_id"] for r in largest] == known["stadium_id"].head(5).tolist()


def test_attendance_beside_reviews(spark, base, records):
    found = stadiums.stadium_attendance_vs_reviews(spark, base).toPandas()
    sums = records.dropna(subset=["stadium", "season"]).groupby(["stadium", "season"])["total_spectators"].sum()
    assert found.set_index(["stadium", "season"])["spectators"].to_dict() == sums.to_dict()
    assert found["reviews"].sum() > 0 and found.loc[found["reviews"] == 0, "avg_rating"].isna().all()


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (None, None)], "n int, s string").withColumn("l", F.array("n"))
    assert {tuple(r) for r in profile_columns(df).collect()} == {
        ("n", "int", 2, 3), ("s", "string", 1, 3), ("l", "array<int>", 3, 3)}
