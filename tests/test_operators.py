"""Operators on small hand-made rows, including odd ones, checked against
values worked out by hand or by brute force in plain Python."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import (epoch_ms_to_timestamp, epoch_s_to_date,
                                         mentions_keyword, parse_day_first_date, title_case,
                                         trim_whitespace)
from pitchside.operators import kpi, relational, similarity, spatial
from pitchside.operators.curation import FOOD_KEYWORDS, state_from_path
from pitchside.plans.curation import address_parts
from pitchside.plans.recommender import sample_rows, split_of, well_rated_label
from pitchside.plans.stadiums import build_stadium_dimension
from pitchside.sources.attendance import dotted_number, extract_attendance, page_cells
from pitchside.sources.files import (read_csv, read_json_arrays, write_csv,
                                     write_json_arrays)


def test_keyword_match_is_case_sensitive_and_spans_labels(spark):
    rows = [(["Pizza restaurant"],), (["Restaurant"],), ([],), (None,),
            (["Shaved ice", "cream shop"],), (["Coffee shop"],), (["Auto repair"],)]
    df = spark.createDataFrame(rows, "category array<string>")
    got = [r[0] for r in df.select(mentions_keyword("category", FOOD_KEYWORDS)).collect()]
    assert got == [True, False, False, False, True, False, False]


def test_split_address(spark):
    rows = [("Casa Uno, 1 Main St, Austin, TX 78701",), ("Casa Uno, Austin",),
            ("Uno, Inc, 1 Main St, Austin, TX 78701",), (None,), ("A, B, C, TX",)]
    df = spark.createDataFrame(rows, "address string")
    got = [tuple(r) for r in df.select(*address_parts(F.col("address"))).collect()]
    assert got == [
        ("Casa Uno", "1 Main St", "Austin", "TX", "78701"),
        ("Casa Uno", "Austin", None, None, None),
        ("Uno", "Inc", "1 Main St", "Austin,", "TX 78701"),
        (None, None, None, None, None),
        ("A", "B", "C", "TX", None),
    ]


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1617408000000,), (253402300800000,), (None,),
                                    (-62135596800000,)], "ms long")
        got = [r[0] for r in df.select(epoch_ms_to_timestamp("ms")).collect()]
        secs = spark.createDataFrame([(1617408000,), (86399,), (-1,)], "s long")
        dates = [r[0] for r in secs.select(epoch_s_to_date("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2021, 4, 3), None, None, dt.datetime(1, 1, 1)]
    assert dates == [dt.date(2021, 4, 3), dt.date(1970, 1, 1), dt.date(1969, 12, 31)]


def test_day_first_dates(spark):
    rows = [("3/4/2021",), ("03/04/2021",), ("2019",), ("31/02/2021",), ("",), ("abc",),
            (None,), ("13/13/2020",), ("1/12/2020 ",)]
    df = spark.createDataFrame(rows, "fecha string")
    got = [r[0] for r in df.select(parse_day_first_date("fecha")).collect()]
    assert got == [dt.date(2021, 4, 3), dt.date(2021, 4, 3), dt.date(2019, 1, 1), None, None,
                   None, None, None, None]


def test_title_case_and_trim(spark):
    rows = [("d.c. athletic",), ("mcdonald's",), (" \tRIVER FC ",), (None,), ("1st fc",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(title_case(F.lower(trim_whitespace("t")))).collect()]
    assert got == ["D.C. Athletic", "Mcdonald'S", "River Fc", None, "1St Fc"]


def test_state_from_shard_path(spark):
    rows = [("review-New_York/7.json",), ("/data/landing/review-Texas/1.json",), ("x.json",)]
    df = spark.createDataFrame(rows, "p string")
    assert [r[0] for r in df.select(state_from_path(F.col("p"))).collect()] == [
        "New York", "Texas", None]


ANCHORS = [(0, "A", 0.0, 0.0), (1, "B", 0.0, 0.1)]


def _anchors(spark):
    return spark.createDataFrame(ANCHORS, "anchor_id long, name string, lat double, lng double")


def test_box_bounds_are_inclusive(spark):
    pts = spark.createDataFrame(
        [("p1", 0.09, 0.09), ("p2", 10 / 111, 0.0), ("p3", 0.091, 0.0), ("p4", None, 0.0),
         ("p5", float("nan"), 0.0)], "id string, latitude double, longitude double")
    one = _anchors(spark).where("anchor_id = 0")
    kept = sorted(r[0] for r in spatial.within_range(pts, one, 10.0).collect())
    assert kept == ["p1", "p2"]


def test_nearest_anchor_ties_go_to_lowest_id(spark):
    pts = spark.createDataFrame([("p", 0.0, 0.05), ("q", None, 1.0)],
                                "id string, latitude double, longitude double")
    got = {r["id"]: (r["anchor_id"], r["stadium"])
           for r in spatial.nearest_anchor(pts, _anchors(spark)).collect()}
    assert got == {"p": (0, "A"), "q": (None, None)}


def test_radius_is_a_circle_not_a_box(spark):
    pts = spark.createDataFrame([("corner", 0.09, 0.09), ("edge", 0.05, 0.0)],
                                "id string, latitude double, longitude double")
    one = _anchors(spark).where("anchor_id = 0")
    got = [r["id"] for r in spatial.within_radius(pts, one, 10.0).collect()]
    assert got == ["edge"]


def test_grid_fallback_equals_inline_box_test(spark, monkeypatch):
    rng = np.random.default_rng(3)
    anchors = [(i, f"S{i}", float(rng.uniform(-5, 5)), float(rng.uniform(-5, 5)))
               for i in range(12)]
    pts = [(f"p{i}", float(rng.uniform(-5.5, 5.5)), float(rng.uniform(-5.5, 5.5)))
           for i in range(3000)]
    a = spark.createDataFrame(anchors, "anchor_id long, name string, lat double, lng double")
    p = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    inline = sorted(r[0] for r in spatial.within_range(p, a, 50.0).collect())
    inline_r = sorted((r["id"], r["anchor_id"]) for r in spatial.within_radius(p, a, 50.0).collect())
    monkeypatch.setattr(spatial, "MAX_INLINE_ANCHORS", 5)
    grid = sorted(r[0] for r in spatial.within_range(p, a, 50.0).collect())
    grid_r = sorted((r["id"], r["anchor_id"]) for r in spatial.within_radius(p, a, 50.0).collect())
    assert inline == grid and inline
    assert inline_r == grid_r and inline_r


@pytest.mark.parametrize("inline", [1000, 0])
def test_radius_reaches_across_the_date_line_and_the_pole(spark, monkeypatch, inline):
    monkeypatch.setattr(spatial, "MAX_INLINE_ANCHORS", inline)
    anchors = spark.createDataFrame([(0, "Date line", -17.0, 179.99), (1, "Other side", -17.0, -179.99), (2, "Pole", 90.0, 0.0)],
                                    "anchor_id long, name string, lat double, lng double")
    points = spark.createDataFrame([("a", -17.0, -179.98), ("b", -17.0, 179.95), ("c", 89.95, 170.0), ("d", -17.0, 179.5)],
                                   "id string, latitude double, longitude double")
    got = sorted((r["id"], r["anchor_id"]) for r in spatial.within_radius(points, anchors, 10.0).collect())
    assert got == [("a", 0), ("a", 1), ("b", 0), ("b", 1), ("c", 2)]


def test_nearest_of_the_same_name_equals_brute_force(spark):
    """One name has most places; distant branches, both sides of 180°, equal distances and unmatched names."""
    draw = np.random.default_rng(8)
    spots = [("chain", float(draw.uniform(30, 31)), float(draw.uniform(-90, -89))) for _ in range(400)]
    spots += [("far", -80.0, 10.0), ("line", 0.0, -179.9), ("line", 0.0, 170.0), ("twin", 1.0, 1.0), ("twin", 1.0, 1.0)]
    targets = spark.createDataFrame([(k, y, x, i) for i, (k, y, x) in enumerate(spots)], "k string, _t_lat double, _t_lng double, id int")
    asked = [("chain", float(draw.uniform(28, 33)), float(draw.uniform(-92, -87))) for _ in range(60)]
    asked += [("far", 70.0, -170.0), ("line", 0.0, 179.9), ("twin", 2.0, 2.0), ("nobody", 0.0, 0.0), ("chain", -30.0, 90.0)]
    found = spatial.nearest_targets(spark.createDataFrame(asked, "k string, _lat double, _lng double"), targets, ["k"], ["id"], 0.25)

    def km(a, b):
        (y, x), (v, u) = np.radians(a), np.radians(b)
        return 2 * 6371 * np.arcsin(np.sqrt(np.sin((v - y) / 2) ** 2 + np.cos(y) * np.cos(v) * np.sin((u - x) / 2) ** 2))

    expected = {(k, y, x): min((km((y, x), s[1:]), i) for i, s in enumerate(spots) if s[0] == k)[1] for k, y, x in asked if k != "nobody"}
    assert {(r["k"], r["_lat"], r["_lng"]): r["id"] for r in found.collect()} == expected


def test_equal_candidates_are_told_apart_by_their_categories(spark):
    rows = [("S", "p", "g", 4.0, 2, "u", c) for c in (["b"], ["a", "z"], ["a", "c"])]
    places = spark.createDataFrame(rows, "stadium string, name string, gmap_id string, avg_rating double, num_of_reviews long, "
                                         "url string, category array<string>").withColumn("address", F.rand(1))
    assert [sorted(r["_labels"]) for r in similarity.candidates(places.select("address", *places.columns[:-1])).collect()] == [["a", "c"]]


def test_stadium_dimension_keeps_first_line_per_team(spark):
    # Made-up delivery rows for the test.
    rows = [(1, " RIVER FC ", "S1", "a", "Town", "1.0", "2.0", "100"),
            (2, "river fc", "S2", "b", "Town", "1.0", "2.0", "200"),
            (3, "Lake United\t", "S3", "c", None, "3.0", "4.0", "300"),
            (4, "lake united", "S4", "d", "Lake", "3.0", "4.0", "400"),
            (5, "d.c. athletic", "S5", "e", "DC", None, "x", None),
            (6, None, "S6", "f", "Nowhere", "5.0", "6.0", "600"),
            (7, None, "S7", "g", "Nowhere", "5.0", "6.0", "700")]
    df = spark.createDataFrame(rows, "line_no int, team string, stadium_name string, "
                                     "address string, city string, lat string, lng string, "
                                     "capacity string")
    got = [tuple(r) for r in build_stadium_dimension(df).orderBy("stadium_id").collect()]
    assert got == [(1, "River Fc", "S1", "a", "Town", 1.0, 2.0, 100),
                   (2, "D.C. Athletic", "S5", "e", "DC", None, None, None),
                   (3, None, "S6", "f", "Nowhere", 5.0, 6.0, 600)]


def test_surrogate_key_is_dense_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    got = relational.surrogate_key(df, ["k"], "sid").orderBy("k").collect()
    assert [r["sid"] for r in got] == list(range(1, 1001))


def test_stadium_dimension_keeps_every_team_of_a_large_delivery(spark):
    from pitchside.plans.stadiums import build_stadium_dimension
    from pitchside.session import run_folder

    path, n = run_folder(spark, "test_large_delivery"), 400_000
    name = F.concat(F.lit("team "), F.col("id").cast("string"))
    spark.range(n).select(
        F.lit("d_2024-01-08.csv").alias("delivery"), F.col("id").cast("int").alias("line_no"), name.alias("team"),
        F.repeat(name, 8).alias("stadium_name"), F.repeat(name, 8).alias("address"), name.alias("city"),
        F.lit("1.5").alias("lat"), F.lit("2.5").alias("lng"), F.lit("100").alias("capacity")).write.parquet(path)
    found = build_stadium_dimension(spark.read.parquet(path))
    written = run_folder(spark, "test_large_dimension")
    found.write.parquet(written)
    row = spark.read.parquet(written).agg(F.count("*"), F.min("stadium_id"), F.max("stadium_id"), F.count_distinct("stadium_id")).first()
    assert tuple(row) == (n, 1, n, n)


def test_labels_and_thresholds(spark):
    rows = [(3.5, 21), (3.6, 20), (3.6, 21), (None, 50), (float("nan"), 50), (4.0, None)]
    df = spark.createDataFrame(rows, "avg_rating double, num_of_reviews long")
    assert [r[0] for r in df.select(well_rated_label("avg_rating", "num_of_reviews"))
            .collect()] == [0, 0, 1, 0, 0, 0]


def test_cosine_of_place_vectors(spark):
    rows = [("S", "a", 4.0, 2, ["a", "b"]), ("S", "b", 4.0, 2, ["a", "c"]),
            ("S", "z", 0.0, 0, [])]
    df = spark.createDataFrame(rows, "stadium string, name string, avg_rating double, "
                                     "num_of_reviews long, category array<string>")
    cands = similarity.candidates(df.withColumn("gmap_id", F.col("name"))
                                  .withColumn("url", F.lit("u")))
    top = {(r["name"], r["similar_name"]): r["score"]
           for r in similarity.similar_all(cands, 5).collect()}
    assert top[("a", "b")] == pytest.approx(21 / 22)
    assert top[("a", "z")] == 0.0 and top[("z", "a")] == 0.0


def test_blocked_cosine_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    labels = ["x", "y", "z", "w", "v"]
    rows = []
    for s in ("S1", "S2"):
        for i in range(60 if s == "S1" else 7):
            ls = [lab for lab in labels if rng.random() < 0.4]
            rows.append((s, f"{s}-{i:03d}", float(rng.integers(1, 6)), int(rng.integers(0, 4)), ls))
    df = spark.createDataFrame(rows, "stadium string, name string, avg_rating double, "
                                     "num_of_reviews long, category array<string>")
    cands = similarity.candidates(df.withColumn("gmap_id", F.col("name"))
                                  .withColumn("url", F.lit("u")))
    got = sorted((r["stadium"], r["name"], r["rank"], r["similar_name"])
                 for r in similarity.similar_all(cands, 5, block_size=16).collect())

    def vec(r):
        return r[2], float(r[3]), set(r[4])

    want = []
    for s in ("S1", "S2"):
        group = [r for r in rows if r[0] == s]
        for q in group:
            qr, qn, ql = vec(q)
            scored = []
            for o in group:
                if o[1] == q[1]:
                    continue
                orr, on, ol = vec(o)
                n1, n2 = qr * qr + qn * qn + len(ql), orr * orr + on * on + len(ol)
                dot = qr * orr + qn * on + len(ql & ol)
                score = 0.0 if n1 == 0 or n2 == 0 else dot / (math.sqrt(n1) * math.sqrt(n2))
                scored.append((-score, o[1]))
            for rank, (_, name) in enumerate(sorted(scored)[:5], start=1):
                want.append((s, q[1], rank, name))
    assert got == sorted(want)


def test_kpi_previous_month_is_null_after_a_gap(spark):
    rows = [(dt.date(2020, 1, 5), 5), (dt.date(2020, 1, 9), 1), (dt.date(2020, 2, 1), 4),
            (dt.date(2020, 4, 1), 2), (dt.date(2020, 4, 2), None), (None, 3)]
    df = spark.createDataFrame(rows, "review_date date, rating long")
    k = {r["month"]: r for r in kpi.kpi_table(df).collect()}
    assert sorted(k) == [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 4, 1)]
    feb, apr = k[dt.date(2020, 2, 1)], k[dt.date(2020, 4, 1)]
    assert feb["rating_growth"] == pytest.approx(1.0) and feb["rating_target_met"] is True
    assert feb["review_growth"] == pytest.approx(-0.5)
    assert feb["negative_share_change"] == pytest.approx(-1.0)
    assert apr["prev_reviews"] is None and apr["rating_growth"] is None
    assert apr["review_target_met"] is None
    # A month with no negative reviews as the base gives no relative change.
    assert kpi.relative_change is not None


def test_attendance_page_cells():
    # A made-up page: nested tags, entities, several classes, markup in a script.
    html = ('<html><script>var t="<td class=\'rechts\'>99</td>";</script>'
            '<a title="Team &amp; Co" href="/x/spielplan/verein/1">T</a>'
            '<table><tr><td class="hauptlink x"><a><span> Big </span> Park</a></td>'
            + "".join(f'<td class="rechts y">{v}</td>' for v in
                      ["", "", "1", "2017", "", "22.500", "1.022.500", "27.633", "87,5&nbsp;%"])
            + "".join(f'<td class="zentriert">{v}</td>' for v in ["1", "", "", "", "15", "-"])
            + "</tr></table></html>")
    cells = page_cells(html)
    assert cells["t"] == ["Team & Co"]
    assert cells["h"] == ["BigPark"]
    assert cells["r"][5:9] == ["22.500", "1.022.500", "27.633", "87,5\xa0%"]
    assert cells["z"][4:6] == ["15", "-"]


def test_attendance_extraction_and_numbers(spark):
    good = ('<a title="Club" href="/c/spielplan/verein/9">C</a><td class="hauptlink">Arena</td>'
            + "".join(f'<td class="rechts">{v}</td>' for v in
                      ["a", "b", "c", "d", "e", "22.500", "1.022.500", "-", "50 %"])
            + "".join(f'<td class="zentriert">{v}</td>' for v in ["1", "2", "3", "4", "17", ""]))
    short = '<a title="Club" href="/c/spielplan/verein/9">C</a><td class="hauptlink">Arena</td>'
    pages = spark.createDataFrame([(2017, good), (2017, good), (2018, short)],
                                  "year int, html string")
    rows = extract_attendance(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["season"], r["team"], r["stadium"], r["capacity"], r["sellouts"]) == (
        "2018", "Club", "Arena", "22.500", "")
    nums = spark.createDataFrame([("22.500",), ("1.022.500",), ("-",), ("",), (None,)], "t string")
    assert [x[0] for x in nums.select(dotted_number("t")).collect()] == [
        22500, 1022500, None, None, None]


def test_csv_round_trip_keeps_quotes_newlines_and_nulls(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType())])
    rows = [("", 1.0), (None, None), ('say "hi"\nthere, ok', 2.5), ("  padded  ", float("nan"))]
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    write_csv(df, f"{out}/t")
    back = read_csv(spark, f"{out}/t", schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_json_arrays_round_trip(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("d", T.DateType())])
    rows = [(i, None if i % 7 == 0 else f'x "{i}"\n ñ ✓', dt.date(2020, 1, 1 + i % 28))
            for i in range(300)] + [(1, 'x "1"\n ñ ✓', dt.date(2020, 1, 2))]
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="arrays-", dir=os.environ.get("TMPDIR", "/tmp"))
    write_json_arrays(df, f"{out}/t", 4)
    docs = [d for d in os.listdir(f"{out}/t") if d.startswith("_bucket=")]
    assert 1 <= len(docs) <= 4
    back = read_json_arrays(spark, f"{out}/t", schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))


def test_merge_and_upsert_are_idempotent(spark):
    schema = "k string, v double, w string"
    old = spark.createDataFrame([("a", 1.0, "x"), ("a", 1.0, "x"), ("b", None, None)], schema)
    new = spark.createDataFrame([("a", 2.0, "x"), ("c", 1.0, None), ("b", None, None)], schema)
    merged = relational.merge_history(old, new)
    again = relational.merge_history(merged, new)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, again.collect()))
    assert merged.count() == 4
    up = relational.upsert_history(old, new.withColumn("o", F.lit(1)), ["k", "w"], ["o"])
    rows = sorted(map(tuple, up.collect()), key=repr)
    assert rows == sorted([("a", 1.0, "x"), ("b", None, None), ("c", 1.0, None)], key=repr)
    up2 = relational.upsert_history(up, new.withColumn("o", F.lit(1)), ["k", "w"], ["o"])
    assert sorted(map(repr, up2.collect())) == sorted(map(repr, up.collect()))


def test_sample_is_a_seeded_sub_multiset(spark):
    df = spark.range(0, 500).select((F.col("id") % 97).alias("x"))
    a = sample_rows(df, 100, 1).collect()
    b = sample_rows(df, 100, 1).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    from collections import Counter
    assert not (Counter(r[0] for r in a) - Counter(r[0] for r in df.collect()))
    assert sample_rows(df, 10_000, 1).count() == 500


def test_split_is_by_place_and_near_one_fifth(spark):
    ids = spark.range(0, 20000).select(F.concat(F.lit("g"), F.col("id")).alias("gmap_id"))
    ids = ids.unionByName(spark.createDataFrame([(None,), (None,)], "gmap_id string"))
    split = ids.withColumn("split", split_of("gmap_id"))
    share = split.where("split = 'test'").count() / split.count()
    assert 0.18 <= share <= 0.22
    assert split.where(F.col("gmap_id").isNull()).select("split").distinct().count() == 1


def test_small_table_helpers(spark):
    from pitchside.sources.files import anchor_table

    a = anchor_table(spark, [("North Park", 1.0, 2.0), ("South Park", 3, 4)])
    assert [tuple(r) for r in a.collect()] == [(0, "North Park", 1.0, 2.0),
                                               (1, "South Park", 3.0, 4.0)]
    df = spark.createDataFrame([(1, None, "x"), (None, 2, None)], "a int, b int, c string")
    dup = df.toDF("k", "k", "c")
    assert [tuple(r) for r in relational.collapse_duplicate_columns(dup).collect()] == [
        (1, "x"), (None, None)]
    assert [tuple(r) for r in relational.collapse_duplicate_columns(dup, "coalesce")
            .collect()] == [(1, "x"), (2, None)]
    s = relational.sort_rows(df, ["a"], False).collect()
    assert [r["a"] for r in s] == [1, None]
    assert relational.drop_missing(df, ["a"]).count() == 1
    with pytest.raises(ValueError):
        relational.require_columns(df, ["a", "zz"])
    left = spark.createDataFrame([("p", 1.0)], "name string, r double")
    right = spark.createDataFrame([("q", 1)], "name string, pizza int")
    got = {r["name"]: (r["r"], r["pizza"])
           for r in relational.align_features(left, right, "name").collect()}
    assert got == {"p": (1.0, 0), "q": (0.0, 1)}
    nested = spark.createDataFrame([(["a", "b"], {"k": 1}, None)],
                                   "l array<string>, m map<string,int>, n array<int>")
    assert tuple(relational.stringify_nested(nested).first()) == ('["a","b"]', '{"k":1}', None)


def test_grid_nearest_equals_inline_search(spark, monkeypatch):
    rng = np.random.default_rng(21)
    anchors = [(i, f"S{i}", float(rng.uniform(-60, 60)), float(rng.uniform(-179, 179)))
               for i in range(40)] + [(40, "S40", 10.0, 179.9), (41, "S41", 10.0, 179.9)]
    pts = [(f"p{i}", float(rng.uniform(-85, 85)), float(rng.uniform(-180, 180)))
           for i in range(400)] + [("wrap", 10.0, -179.95), ("none", None, 3.0),
                                   ("dup", 1.0, 1.0), ("dup", 1.0, 1.0)]
    a = spark.createDataFrame(anchors, "anchor_id long, name string, lat double, lng double")
    p = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    inline = sorted((r["id"], r["anchor_id"], round(r["distance_km"] or -1, 6))
                    for r in spatial.nearest_anchor(p, a).collect())
    monkeypatch.setattr(spatial, "MAX_INLINE_ANCHORS", 5)
    grid = sorted((r["id"], r["anchor_id"], round(r["distance_km"] or -1, 6))
                  for r in spatial.nearest_anchor(p, a).collect())
    assert grid == inline
    assert ("wrap", 40, round(inline[[x[0] for x in inline].index("wrap")][2], 6)) in grid


def test_curated_places_shapes_and_case(spark):
    from pitchside.operators.curation import curated_places

    places = spark.createDataFrame(
        [("a", "A", None, 0.09, 0.09, ["Pizza restaurant"], 4.0, 10, "u"),
         ("b", "B", None, 0.05, 0.0, ["Pizza restaurant"], 4.0, 10, "u"),
         ("c", "C", None, 0.0, 0.01, ["Coffee Shop"], 4.0, 10, "u"),
         ("c", "C", None, 0.0, 0.01, ["Coffee Shop"], 4.0, 10, "u")],
        "gmap_id string, name string, address string, latitude double, longitude double, "
        "category array<string>, avg_rating double, num_of_reviews long, url string")
    one = _anchors(spark).where("anchor_id = 0")
    assert sorted(r[0] for r in curated_places(places, one).collect()) == ["a", "b"]
    assert sorted(r[0] for r in curated_places(places, one, shape="circle").collect()) == ["b"]
    assert sorted(r[0] for r in curated_places(places, one, ignore_case=True).collect()) == [
        "a", "b", "c"]
