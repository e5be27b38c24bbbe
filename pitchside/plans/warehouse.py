"""Jobs that keep the analysis tables between runs.

``load_warehouse`` fills the review, place and stadium tables that reports read;
``refresh_review_history`` merges weekly extracts into the stored review history.
Both go on from what the warehouse holds, so a scheduler can run them again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.plans.api_snapshot import API_REVIEW_SNAPSHOT_SQL, SNAPSHOT, filled_snapshot_of, snapshot_of
from pitchside.plans.common import places_of, sql_with, table
from pitchside.plans.curation import CURATED_PLACES_SQL
from pitchside.plans.history import CONFORMED_HISTORY_SQL, REVIEW_KEY, conformed_history
from pitchside.plans.stadiums import build_stadium_dimension, delivery_date
from pitchside.session import run_folder
from pitchside.sources.warehouse import Warehouse

MARKED_FACT = T.StructType([*schemas.REVIEW_FACT.fields, T.StructField("known", T.BooleanType())])
LOAD_COLUMNS = ["table_name", "load_no", "load", "rows_before", "rows_loaded", "rows_after"]


def _by_week(snapshot: DataFrame) -> tuple[DataFrame, list]:
    """The snapshot written once with a folder per week, and its weeks in order.

    Each week's load then reads its own folder instead of parsing all responses again.
    """
    spark = snapshot.sparkSession
    path = run_folder(spark, "weekly_extracts")
    snapshot.hint("rebalance", "snapshot_week").write.partitionBy("snapshot_week").parquet(path)
    weekly = spark.read.schema(SNAPSHOT).parquet(path)
    return weekly, [r[0] for r in weekly.select("snapshot_week").distinct().orderBy("snapshot_week").collect()]


def load_warehouse(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the warehouse in ``root`` (a new one by default) and return the row counts of all its loads.

    ``reviews`` gets the conformed history and each week's filled extract, one after the other and
    unchanged; ``places`` is replaced by the curated places, and ``stadiums`` by each delivery in the
    order of their dates. A week without rows makes no load.
    """
    store = Warehouse(spark, root or run_folder(spark, "warehouse"))
    store.append("reviews", conformed_history(table(spark, base_dir, "review_wide")), "history")
    weekly, weeks = _by_week(filled_snapshot_of(spark, base_dir))
    for week in weeks:
        store.append("reviews", weekly.where(F.col("snapshot_week") == F.lit(week)).select(*schemas.FACT_COLUMNS), str(week))
    store.replace("places", places_of(spark, base_dir), "dump")
    feed = table(spark, base_dir, "stadium_feed")
    deliveries = feed.select("delivery", delivery_date("delivery").alias("day")).distinct().orderBy("day", "delivery").collect()
    for delivery in deliveries:
        stadiums = build_stadium_dimension(feed.where(F.col("delivery") == delivery["delivery"]))
        store.replace("stadiums", stadiums, str(delivery["day"]))
    for name, schema in (("reviews", schemas.REVIEW_FACT), ("places", schemas.CURATED_PLACE), ("stadiums", schemas.STADIUM_DIMENSION)):
        store.publish(name, schema)
    return store.loads().select(*LOAD_COLUMNS)


def _equal(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def merge_week(store: Warehouse, rows: DataFrame, load: str) -> tuple[int, int]:
    """Add the rows of one extract that the stored history lacks; how many these are, and how many readmitted.

    A readmitted row is new only because its place's details changed: its review was stored before. Equal
    rows share their date, and loads are sorted by it, so only stored files with the extract's days are read.
    """
    days = [r[0] for r in rows.select("review_date").distinct().collect()]
    day = F.col("review_date")
    stored = store.read("review_history", schemas.REVIEW_FACT).where(
        day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))
    week, known = rows.select(*schemas.FACT_COLUMNS).distinct(), stored.select(*REVIEW_KEY).distinct()
    new = week.join(stored, _equal(week, stored, schemas.FACT_COLUMNS), "left_anti")
    path = run_folder(store.spark, "new_reviews")
    (new.join(known.withColumn("known", F.lit(True)), _equal(new, known, REVIEW_KEY), "left")
     .select(*[new[c] for c in schemas.FACT_COLUMNS], "known").write.parquet(path))
    new = store.spark.read.schema(MARKED_FACT).parquet(path)
    readmitted = new.where("known").count()
    return store.append("review_history", new.select(*schemas.FACT_COLUMNS).sort("review_date"), load), readmitted


def refresh_review_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge each weekly extract into the review history stored in ``root`` (a new one by default).

    The history starts as the conformed old reviews. A row of a week is added once unless the history
    holds an equal one, so merging a week again adds nothing. Returns one row per week with its rows,
    those added, and those of them that let a known review in again.
    """
    store = Warehouse(spark, root or run_folder(spark, "review_history"))
    if not store.loads().where("table_name = 'review_history'").head(1):
        store.append("review_history", conformed_history(table(spark, base_dir, "review_wide")).sort("review_date"), "history")
    weekly, weeks = _by_week(snapshot_of(spark, base_dir))
    sizes = {r[0]: r[1] for r in weekly.groupBy("snapshot_week").count().collect()}
    merged = {week: merge_week(store, weekly.where(F.col("snapshot_week") == F.lit(week)), str(week)) for week in weeks}
    after = {r["load"]: r["rows_after"] for r in store.loads().where("table_name = 'review_history'").orderBy("load_no").collect()}
    return spark.createDataFrame(
        [(week, sizes[week], after[str(week)] - added, added, readmitted, after[str(week)]) for week, (added, readmitted) in merged.items()],
        "snapshot_week date, extracted long, rows_before long, added long, readmitted long, rows_after long")


# Each table's loads as numbers of rows; a stadium delivery has one row per cleaned team with a city.
LOAD_WAREHOUSE_SQL = sql_with({
    "curated_places": CURATED_PLACES_SQL, "history": CONFORMED_HISTORY_SQL, "snapshot": API_REVIEW_SNAPSHOT_SQL,
    "first_lines": """
SELECT regexp_extract(delivery, '\\d{4}-\\d{2}-\\d{2}') AS load, city FROM stadium_feed
QUALIFY row_number() OVER (PARTITION BY delivery, lower(trim(team, E' \\t\\n\\r')) ORDER BY line_no) = 1""",
    "loaded": """
SELECT 'reviews' AS table_name, 'history' AS load, count(*) AS n FROM history
UNION ALL SELECT 'reviews', CAST(snapshot_week AS VARCHAR), count(*) FROM snapshot GROUP BY snapshot_week
UNION ALL SELECT 'places', 'dump', count(*) FROM curated_places
UNION ALL SELECT 'stadiums', load, count(city) FROM first_lines GROUP BY load""",
    "numbered": """
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY load = 'history' DESC, load) AS load_no FROM loaded""",
    "running": """
SELECT *, CASE WHEN table_name = 'reviews' THEN sum(n) OVER (PARTITION BY table_name ORDER BY load_no) ELSE n END AS rows_after
FROM numbered"""}, """
SELECT table_name, CAST(load_no AS INTEGER) AS load_no, load,
       CAST(coalesce(lag(rows_after) OVER (PARTITION BY table_name ORDER BY load_no), 0) AS BIGINT) AS rows_before,
       n AS rows_loaded, CAST(rows_after AS BIGINT) AS rows_after
FROM running
""")

# A distinct row is added in the first week that shows it, unless the old history has it.
REFRESH_REVIEW_HISTORY_SQL = sql_with({
    "history": CONFORMED_HISTORY_SQL, "snapshot": API_REVIEW_SNAPSHOT_SQL,
    "rows": """
SELECT DATE '0001-01-01' AS week, * FROM history
UNION ALL SELECT snapshot_week, * EXCLUDE (snapshot_week) FROM snapshot""",
    "firsts": "SELECT min(week) AS week, * EXCLUDE (week) FROM rows GROUP BY ALL",
    "marked": """
SELECT week, min(week) OVER (PARTITION BY stadium, gmap_id, review_author, review_date, review_text) < week AS known FROM firsts""",
    "weeks": "SELECT snapshot_week, count(*) AS extracted FROM snapshot GROUP BY snapshot_week",
    "counted": """
SELECT snapshot_week, extracted, count(week) AS added, count(*) FILTER (WHERE known) AS readmitted
FROM weeks LEFT JOIN marked ON week = snapshot_week GROUP BY ALL""",
    "totals": """
SELECT *, CAST((SELECT count(*) FROM history) + sum(added) OVER (ORDER BY snapshot_week) AS BIGINT) AS rows_after FROM counted"""}, """
SELECT snapshot_week, extracted, rows_after - added AS rows_before, added, readmitted, rows_after FROM totals
""")
