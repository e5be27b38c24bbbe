"""Response streams give the batch result however the responses land."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from pitchside import schemas
from pitchside.operators.relational import upsert_history
from pitchside.session import run_folder
from pitchside.sources import api
from pitchside.streaming import jobs


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def responses(spark):
    base = data_dir("sf0.001")
    search = spark.read.parquet(f"{base}/search_responses.parquet")
    weeks = [r[0] for r in search.select(api.week_of("fetched_at").alias("w")).distinct().orderBy("w").limit(2).collect()]
    in_weeks = api.week_of("fetched_at").isin(weeks)
    return search.where(in_weeks), spark.read.parquet(f"{base}/detail_responses.parquet").where(in_weeks)


def same(a, b):
    return Counter(map(repr, a.collect())) == Counter(map(repr, b.collect()))


@pytest.mark.parametrize("stream", ["append", "history"])
def test_split_weeks_and_late_details(spark, responses, stream):
    search, details = responses
    root = run_folder(spark, "test_split_weeks")
    run = {"append": jobs.stream_append_snapshots, "history": jobs.stream_review_history}[stream]
    args = (spark, f"{root}/search", f"{root}/details", f"{root}/target", f"{root}/checkpoint")
    half = F.crc32("stadium") % 2 == 0
    land(search.where(half), f"{root}/search/a")
    run(*args)
    land(details.where("response_id % 2 = 0"), f"{root}/details/a")
    run(*args)
    land(search.where(~half), f"{root}/search/b")
    land(details.where("response_id % 2 <> 0"), f"{root}/details/b")
    run(*args)
    run(*args)
    snapshot = api.review_snapshot(search, details)
    expected = (api.fill_snapshot_defaults(snapshot).select(*schemas.FACT_COLUMNS) if stream == "append"
                else snapshot.select(*schemas.FACT_COLUMNS).distinct())
    assert expected.count() > 0
    assert same(jobs.read_weekly_table(spark, f"{root}/target"), expected)


STREAMS = {"append": jobs.stream_append_snapshots, "history": jobs.stream_review_history}


def expected_rows(search, details, stream):
    snapshot = api.review_snapshot(search, details)
    if stream == "append":
        return api.fill_snapshot_defaults(snapshot).select(*schemas.FACT_COLUMNS)
    return snapshot.select(*schemas.FACT_COLUMNS).distinct()


@pytest.mark.parametrize("stream", STREAMS)
def test_rows_vanish_with_their_details(spark, responses, stream):
    """The newest details of every place of a week turn null: the week ends without rows."""
    search, details = responses
    first = details.agg(F.min(api.week_of("fetched_at"))).first()[0]
    gone = (details.where(api.week_of("fetched_at") == F.lit(first)).withColumn("body", F.lit(None).cast("string"))
            .withColumn("response_id", F.col("response_id") + 1_000_000))
    root = run_folder(spark, "test_vanishing")
    args = (spark, f"{root}/search", f"{root}/details", f"{root}/target", f"{root}/checkpoint")
    land(search, f"{root}/search/a")
    land(details, f"{root}/details/a")
    STREAMS[stream](*args)
    land(gone, f"{root}/details/b")
    STREAMS[stream](*args)
    expected = expected_rows(search, details.unionByName(gone), stream)
    assert 0 < expected.count() < expected_rows(search, details, stream).count()
    assert same(jobs.read_weekly_table(spark, f"{root}/target"), expected)


def test_a_batch_stopped_midway_is_made_up_for(spark, responses, monkeypatch):
    """A run stops after the weekly rows are replaced and before the history is; the next one repairs it."""
    search, details = responses
    root = run_folder(spark, "test_replay")
    args = (spark, f"{root}/search", f"{root}/details", f"{root}/target", f"{root}/checkpoint")
    land(search, f"{root}/search/a")
    land(details, f"{root}/details/a")
    jobs.stream_review_history(*args)
    gone = details.withColumn("body", F.lit(None).cast("string")).withColumn("response_id", F.col("response_id") + 1_000_000)
    land(gone, f"{root}/details/b")
    write = jobs._overwrite

    def stop(df, path, partition, values):
        if partition == jobs.REVIEW_MONTH:
            raise RuntimeError("stopped for the test")
        write(df, path, partition, values)

    monkeypatch.setattr(jobs, "_overwrite", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.stream_review_history(*args)
    monkeypatch.undo()
    assert jobs.read_weekly_table(spark, f"{root}/target").count() > 0
    jobs.stream_review_history(*args)
    assert jobs.read_weekly_table(spark, f"{root}/target").count() == 0
