"""Raw shards with damaged lines, written by the test."""

from pitchside.plans import ingest
from pitchside.sources.attendance import page_cells


def test_damaged_lines_are_set_aside(spark, tmp_path):
    good = ['{"gmap_id": "a", "time": 5, "text": "two\\nlines \\"é\\""}', '{"gmap_id": "b", "text": null}', "{}"]
    bad = ['{"gmap_id": "c", "ti', "[1]", "null", "", '{"gmap_id": "d"} and more']
    shards = {"review-New_York/1.json": good + bad + good[:1], "review-Utah/2.json": bad[:1]}
    for name, lines in shards.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    target = f"{tmp_path}/reviews"
    ingest.load_shards(spark, [f"{tmp_path}/{n}" for n in [*shards, "review-Utah/2.json"]], target)
    loaded = sorted((r["gmap_id"] or "", r["time"], r["text"]) for r in ingest.loaded_reviews(spark, target).collect())
    assert loaded == [("", None, None), ("a", 5, 'two\nlines "é"'), ("a", 5, 'two\nlines "é"'), ("b", None, None)]
    assert sorted(r["line"] for r in ingest.damaged_lines(spark, target).collect()) == sorted(bad + bad[:1])
    report = {r["state"]: (r["lines"], r["loaded"], r["damaged"], r["with_text"], r["first_time"]) for r in ingest.shard_report(spark, target).collect()}
    assert report == {"New York": (9, 4, 5, 2, 5), "Utah": (1, 0, 1, 0, None)}


def test_malformed_attendance_pages_are_read():
    page = '<td class="rechts">1</td><![foo[x]]><td class="rechts">2</td><![ foo'
    assert page_cells(page)["r"] == ["1", "2"]
