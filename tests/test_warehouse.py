"""Tables that last between runs: loads accumulate, replace, survive failures and can be read by name."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import data_dir, duck, duck_rows, spark_rows
from pitchside.plans import warehouse
from pitchside.session import run_folder
from pitchside.sources.files import scan_table
from pitchside.sources.warehouse import Warehouse

NUMBERS = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType())])


def rows(df):
    return sorted(r["n"] for r in df.collect())


def test_loads_append_and_replace(spark):
    store = Warehouse(spark, run_folder(spark, "test_warehouse"))
    assert rows(store.read("t", NUMBERS)) == [] and store.loads().count() == 0
    part = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], NUMBERS)
    assert store.append("t", part, "one") == 3
    before = store.read("t", NUMBERS)
    assert store.append("t", part.limit(0), "none") == 0
    assert store.append("t", part, "two") == 3
    assert rows(before) == [1, 1, 2]
    assert store.replace("t", store.read("t", NUMBERS).where("n = 1"), "three") == 4
    assert rows(store.read("t", NUMBERS)) == [1, 1, 1, 1] and rows(store.read("t", NUMBERS, load_no=3)) == [1, 1, 1, 1, 2, 2]
    found = store.loads().orderBy("load_no").select("load_no", "rows_before", "rows_loaded", "rows_after").collect()
    assert [tuple(r) for r in found] == [(1, 0, 3, 3), (2, 3, 0, 3), (3, 3, 3, 6), (4, 6, 4, 4)]
    store.publish("t", NUMBERS)
    assert rows(scan_table(spark, "t", ["n"])) == [1, 1, 1, 1]


def test_a_failed_load_is_never_seen(spark):
    store = Warehouse(spark, run_folder(spark, "test_warehouse"))
    good = spark.createDataFrame([(i, "x") for i in range(20)], NUMBERS)
    store.append("t", good, "good")
    broken = good.repartition(4).withColumn("text", F.when(F.col("n") == 7, F.raise_error(F.lit("broken"))).otherwise("y"))
    for load in (store.append, store.replace):
        with pytest.raises(Exception, match="broken"):
            load("t", broken, "bad")
    assert rows(store.read("t", NUMBERS)) == list(range(20)) and store.loads().count() == 1


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_warehouse_runs_accumulate(spark, base):
    root = run_folder(spark, "test_warehouse")
    first = spark_rows(warehouse.load_warehouse(spark, base, root))
    assert first == duck_rows(duck(base), warehouse.LOAD_WAREHOUSE_SQL)
    second = warehouse.load_warehouse(spark, base, root)
    assert second.count() == 2 * len(first)
    total = max(r[5] for r in first if r[0] == "reviews")
    again = {(r["table_name"], r["load_no"]): r for r in second.collect()}
    for name, load_no, load, before, loaded, after in first:
        n = sum(r[0] == name for r in first)
        repeat, kept = again[name, load_no + n], total if name == "reviews" else 0
        assert (repeat["load"], repeat["rows_loaded"], repeat["rows_after"]) == (load, loaded, after + kept)
    assert scan_table(spark, "reviews", ["stadium"]).count() == 2 * total
    assert scan_table(spark, "stadiums", ["team"]).count() == again["stadiums", 14]["rows_after"]
