"""Structured Streaming versions of the ingestion jobs.

Every stream reads landed files, keeps its progress in a checkpoint folder
and runs with ``trigger(availableNow=True)``: each run processes whatever
has landed since the last run and stops, which is how a scheduled job uses a
stream. Sinks are exactly-once across restarts:

* the file sink commits through its own metadata log;
* ``foreachBatch`` sinks rebuild the weeks that a batch touches from everything
  landed for them. How a week is split into files, and whether its details land
  before or after its search pages, makes no difference, and a batch replayed
  after a failure rewrites the same data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.functions.columns import month_start
from pitchside.operators.curation import curated_reviews
from pitchside.operators.relational import upsert_history
from pitchside.plans.history import REVIEW_KEY
from pitchside.session import run_folder
from pitchside.sources import api
from pitchside.sources.warehouse import stored_table

WEEK = "snapshot_week"


def _run(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _overwrite(df: DataFrame, path: str, partition: str, values: list) -> None:
    """Replace the partitions of ``values``, leaving the others.

    Spark replaces only partitions that get rows. One that may have lost all of its
    rows therefore gets a marker row, which readers leave out.
    """
    marks = df.sparkSession.createDataFrame([(v, True) for v in values], T.StructType(
        [df.schema[partition], T.StructField(MARKER, T.BooleanType())]))
    (df.withColumn(MARKER, F.lit(False)).unionByName(marks, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def _rows_of(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a partitioned table without its markers; none before its first write."""
    df = stored_table(spark, path, T_HISTORY)
    return spark.createDataFrame([], T_HISTORY) if df is None else df.where(~F.col(MARKER))


def review_shard_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Review shards as they land under ``landing`` (``review-<State>/<n>.json``
    anywhere below it), with each row's source path in ``shard``."""
    reader = spark.readStream.schema(schemas.REVIEW_SHARD).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(landing).withColumn("shard", F.col("_metadata.file_path"))


def place_lookup(places: DataFrame) -> DataFrame:
    """The curated place ids as a fixed lookup for a stream.

    A stream plans its static side anew for every micro-batch, so the ids are
    written once. Adaptive execution is off in streams; the written table's size
    decides whether they are broadcast.
    """
    spark = places.sparkSession
    path = run_folder(spark, "place_lookup")
    ids = places.select("gmap_id").distinct()
    ids.write.parquet(path)
    return spark.read.schema(ids.schema).parquet(path)


def stream_curated_reviews(spark: SparkSession, landing: str, places: DataFrame,
                           target: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep, date and append the reviews of curated places as shards land,
    as JSON lines partitioned by state. The places are a fixed lookup."""
    kept = curated_reviews(review_shard_stream(spark, landing, max_files), place_lookup(places))
    writer = (kept.writeStream.format("json").outputMode("append")
              .option("ignoreNullFields", "false").partitionBy("state")
              .option("path", target))
    _run(writer, checkpoint)


def read_curated_reviews(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.schema(schemas.CURATED_REVIEW).json(target)
            .select(*schemas.CURATED_REVIEW.fieldNames()))


def stream_monthly_review_counts(spark: SparkSession, landing: str, places: DataFrame,
                                 target: str, checkpoint: str,
                                 max_files: int | None = None) -> None:
    """Running review counts and mean ratings per state and month as shards
    land. There is no watermark: a late review of any age still counts. The
    aggregate state (one row per state and month) lives in the checkpoint;
    each batch rewrites the counts table from it."""
    kept = curated_reviews(review_shard_stream(spark, landing, max_files),
                           place_lookup(places)).where(F.col("review_date").isNotNull())
    valid = F.col("rating").between(1, 5)
    counts = kept.groupBy("state", month_start("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(valid).alias("rated"),
        F.avg(F.when(valid, F.col("rating"))).alias("avg_rating"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def _landed(spark: SparkSession, landing: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


def touched_weeks(spark: SparkSession, search_landing: str, details_landing: str,
                  max_files: int | None = 1) -> DataFrame:
    """The weeks of search and details responses as they land, as a stream.

    A landing folder that doesn't exist yet is created with an empty file, so
    that the stream can start before the first details arrive.
    """
    weeks = None
    for landing, schema in ((search_landing, schemas.SEARCH_RESPONSES),
                            (details_landing, schemas.DETAIL_RESPONSES)):
        if stored_table(spark, landing, schema) is None:
            spark.createDataFrame([], schema).write.mode("append").parquet(landing)
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        landed = reader.parquet(landing).select(api.week_of("fetched_at").alias(WEEK))
        weeks = landed if weeks is None else weeks.union(landed)
    return weeks


def _snapshot_of_weeks(spark: SparkSession, batch: DataFrame, search_landing: str,
                       details_landing: str) -> tuple[list, DataFrame]:
    """The weeks of a batch and their snapshot over all responses landed for them so far.

    The weeks are asked for as ranges of ``fetched_at``, so that Parquet skips what other weeks
    landed: a batch costs what its own weeks hold, however long the stream has run.
    """
    weeks = [r[0] for r in batch.where(F.col(WEEK).isNotNull()).distinct().collect()]
    at, week = F.col("fetched_at"), dt.timedelta(days=7)
    within = reduce(or_, [(at >= F.lit(w)) & (at < F.lit(w + week)) for w in weeks], F.lit(False))
    search, details = (_landed(spark, landing, schema).where(within)
                       for landing, schema in ((search_landing, schemas.SEARCH_RESPONSES),
                                               (details_landing, schemas.DETAIL_RESPONSES)))
    return weeks, api.review_snapshot(search, details)


def stream_append_snapshots(spark: SparkSession, search_landing: str, details_landing: str,
                            target: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Keep the filled snapshot of every landed week in the fact table.

    A week that gets more responses is rebuilt, and may lose rows whose place no longer
    has details; the others stay as they are.
    """
    def append(batch: DataFrame, _batch_id: int) -> None:
        weeks, snapshot = _snapshot_of_weeks(spark, batch, search_landing, details_landing)
        if weeks:
            _overwrite(api.fill_snapshot_defaults(snapshot), target, WEEK, weeks)

    _run(touched_weeks(spark, search_landing, details_landing, max_files)
         .writeStream.foreachBatch(append), checkpoint)


def read_weekly_table(spark: SparkSession, target: str) -> DataFrame:
    """The fact table written by the weekly streams, without the week column."""
    return _rows_of(spark, target).select(*schemas.FACT_COLUMNS)


def _stream_months(spark: SparkSession, search_landing: str, details_landing: str, target: str,
                   checkpoint: str, max_files: int | None, history_of) -> None:
    """Keep a history table up to date that ``history_of`` derives month by month.

    The distinct rows of each week are kept beside the history, in
    ``<target>_weeks``. A batch rebuilds the weeks it touches there, and then the
    history of the review months that those weeks showed before or show now:
    ``history_of`` gets the weekly rows of these months and the condition that
    selects them. There is no watermark, and weeks may land in any order.

    The months that the old rows showed are noted in ``<target>_months`` before the
    rows are replaced, so a batch that stops in between and runs again still knows them.
    """
    by_week, noted = f"{target}_weeks", f"{target}_months"

    def merge(batch: DataFrame, batch_id: int) -> None:
        weeks, snapshot = _snapshot_of_weeks(spark, batch, search_landing, details_landing)
        if not weeks:
            return
        shown = _rows_of(spark, by_week).where(F.col(WEEK).isin(weeks)).select(REVIEW_MONTH).distinct()
        shown.withColumn("batch", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(noted)
        rows = snapshot.select(*schemas.FACT_COLUMNS, WEEK).distinct()
        _overwrite(rows.withColumn(REVIEW_MONTH, month_start("review_date")), by_week, WEEK, weeks)
        stored = _rows_of(spark, by_week)
        before = spark.read.schema(f"{REVIEW_MONTH} date, batch long").parquet(noted).where(F.col("batch") == batch_id)
        months = [r[0] for r in before.select(REVIEW_MONTH).union(
            stored.where(F.col(WEEK).isin(weeks)).select(REVIEW_MONTH)).distinct().collect()]
        month = F.col(REVIEW_MONTH)
        touched = month.isin([m for m in months if m is not None]) | (month.isNull() & F.lit(None in months))
        _overwrite(history_of(stored.where(touched), touched).select(*schemas.FACT_COLUMNS, REVIEW_MONTH),
                   target, REVIEW_MONTH, months)

    _run(touched_weeks(spark, search_landing, details_landing, max_files)
         .writeStream.foreachBatch(merge), checkpoint)


def stream_review_history(spark: SparkSession, search_landing: str, details_landing: str,
                          target: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Maintain a review history that holds each distinct row of the weekly snapshots once."""
    _stream_months(spark, search_landing, details_landing, target, checkpoint, max_files,
                   lambda weekly, _months: weekly.select(*schemas.FACT_COLUMNS, REVIEW_MONTH).distinct())


def stream_review_history_keyed(spark: SparkSession, old: DataFrame, search_landing: str,
                                details_landing: str, target: str, checkpoint: str,
                                max_files: int | None = 1) -> None:
    """Maintain a review history that a place's changed rating can't readmit reviews to.

    It starts as the distinct rows of ``old``. Each review that isn't there gets
    the row of the earliest week that shows it. A review's key includes its date,
    so a month's history depends on that month alone.
    """
    old = old.select(*schemas.FACT_COLUMNS).withColumn(REVIEW_MONTH, month_start("review_date"))
    if stored_table(spark, target, T_HISTORY) is None:
        _overwrite(old.distinct(), target, REVIEW_MONTH, [])
    order = [WEEK, "avg_rating", "num_of_reviews", "review_rating"]
    _stream_months(spark, search_landing, details_landing, target, checkpoint, max_files,
                   lambda weekly, months: upsert_history(old.where(months), weekly.drop(MARKER), REVIEW_KEY, order))


def delivery_stream(spark: SparkSession, landing: str, max_files: int | None = 1) -> DataFrame:
    """Stadium CSV deliveries as they land, with each file's path as
    ``delivery`` (the delivery date is read from the path)."""
    reader = (spark.readStream.schema(DELIVERY_CSV).option("header", "true")
              .option("recursiveFileLookup", "true")
              .option("multiLine", "true").option("escape", '"'))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(landing).withColumn("delivery", F.col("_metadata.file_path"))


def stream_stadium_dimension(spark: SparkSession, landing: str, target: str,
                             checkpoint: str, max_files: int | None = 1) -> None:
    """Rebuild the stadium table from each new delivery: the newest delivery
    of a batch replaces the whole table."""
    from pitchside.plans.stadiums import build_stadium_dimension, newest_delivery

    def replace(batch: DataFrame, _batch_id: int) -> None:
        dim = build_stadium_dimension(newest_delivery(batch))
        dim.write.mode("overwrite").parquet(target)

    _run(delivery_stream(spark, landing, max_files).writeStream.foreachBatch(replace),
         checkpoint)


REVIEW_MONTH, MARKER = "review_month", "is_marker"
T_HISTORY = T.StructType([*schemas.REVIEW_FACT.fields,
                          T.StructField(REVIEW_MONTH, T.DateType()),
                          T.StructField(WEEK, T.DateType()), T.StructField(MARKER, T.BooleanType())])

# A delivery file: the feed's columns without the file name, which is the delivery.
DELIVERY_CSV = T.StructType(
    [f for f in schemas.STADIUM_FEED.fields if f.name != "delivery"])
