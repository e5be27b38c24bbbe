"""The review fact table: repeats are dropped after the rows are dealt out."""

from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators.curation import dated_reviews, review_facts


def test_no_reading_task_collects_distinct_rows(spark, capsys):
    raw = spark.createDataFrame([("p", "Ann", 0, 5, "good", None, None, "review-Ohio/1.json"), ("p", "Ann", 0, 5, "good", None, None, "x"),
                                 ("p", None, None, None, None, None, None, "x"), ("q", "Bo", 0, 1, "bad", None, None, "x")],
                                schemas.RAW_TABLES["review_dump"])
    places = spark.createDataFrame([("p", "S", "Grill", "1 Road", 0.0, -0.0, 4.5, 7, None)],
                                   "gmap_id string, stadium string, name string, address string, latitude double, longitude double, "
                                   "avg_rating double, num_of_reviews long, url string")
    facts = review_facts(dated_reviews(raw), places)
    assert sorted(facts.select("review_author", "review_text", F.col("review_rating").cast("int")).collect()) == [
        ("Ann", "good", 5), ("SinDato", "SinDato", 0)]
    facts.explain()
    above_join = capsys.readouterr().out.split("Join")[0].split("Exchange")
    assert len(above_join) == 2 and "Aggregate" in above_join[0] and "Aggregate" not in above_join[1]


def test_tasks_of_distinct_rows_are_not_merged(spark, capsys):
    raw = spark.createDataFrame([], schemas.RAW_TABLES["review_dump"])
    places = spark.createDataFrame([], "gmap_id string, stadium string, name string, address string, latitude double, longitude double, "
                                       "avg_rating double, num_of_reviews long, url string")
    review_facts(dated_reviews(raw), places).explain()
    # Adaptive execution keeps partitions that were asked for by number.
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
