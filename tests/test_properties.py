"""Property checks with generated rows: results do not depend on how rows
are partitioned, merges are idempotent, and keep-first and top-k agree with
plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchside.operators import relational

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-3, 3)),
                          st.sampled_from(["x", "y", None])), max_size=25)
SCHEMA = "k string, v int, w string"
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _safe(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=_safe)


@SLOW
@given(rows=ROWS, parts=st.integers(1, 5))
def test_keep_first_matches_python_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = _tuples(relational.keep_first(df, ["k"], [("v", "nulls_last"), "w"]))
    best = {}
    for r in rows:
        # v ascending with nulls last, then w ascending with nulls first,
        # then the rest of the row.
        order = (r[1] is None, r[1] if r[1] is not None else 0, r[2] is not None, r[2] or "")
        if r[0] not in best or order < best[r[0]][0]:
            best[r[0]] = (order, r)
    assert got == sorted((v[1] for v in best.values()), key=_safe)


@SLOW
@given(old=ROWS, new=ROWS)
def test_merge_is_idempotent_and_distinct(spark, old, new):
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    once = relational.merge_history(o, n)
    twice = relational.merge_history(once, n)
    assert _tuples(once) == _tuples(twice)
    assert _tuples(once) == sorted(set(old) | set(new), key=_safe)


@SLOW
@given(rows=ROWS, k=st.integers(1, 4), parts=st.integers(1, 4))
def test_top_k_per_group(spark, rows, k, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(((r["w"], r["rank"], r["v"], r["k"]) for r in
                  relational.top_k(df, ["v"], k, ascending=[False], tie_breaks=["k"],
                                   per=["w"]).collect()), key=_safe)
    want = []
    for w in {r[2] for r in rows}:
        group = sorted((r for r in rows if r[2] == w),
                       key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
        want += [(w, i + 1, r[1], r[0]) for i, r in enumerate(group[:k])]
    # Rows equal in v and k are interchangeable; compare the values only.
    assert [(g[0], g[1], g[2]) for g in got] == [(x[0], x[1], x[2]) for x in
                                                 sorted(want, key=_safe)]
