"""Building blocks: column helpers, shaping, joins, aggregates, ranks, user code, views, reuse."""

from __future__ import annotations

import datetime as dt

from tablerows import rows_of, same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableworks.functions import columns as C
from tableworks.operators import aggregate as AG
from tableworks.operators import combine as CO
from tableworks.operators import extend as EX
from tableworks.operators import ranking as RK
from tableworks.operators import reuse as RE
from tableworks.operators import shape as SH
from tableworks.operators import views as VW


def test_split_helpers(spark):
    df = spark.createDataFrame([("1 - Cafe", "1 Main St, Raleigh, NC 27601-1234", [35.1, -78.2]),
                                ("Cafe", "no zip", [1.0]), (None, None, None)], "t string, a string, g array<double>")
    got = df.select(C.split_item("t", " - ", 1).alias("type"), C.last_token("a", " ").alias("last"),
                    C.array_item("g", 1).alias("y"), C.prefix("t", 4).alias("p")).collect()
    assert [tuple(r) for r in got] == [("Cafe", "27601-1234", -78.2, "1 - "), (None, "zip", None, "Cafe"),
                                       (None, None, None, None)]


def test_concat_and_fill(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = df.select(C.concat_fields(F.col("x"), F.lit(", "), F.col("y")).alias("n"), C.fill_null("y", "-").alias("f")).collect()
    assert [tuple(r) for r in got] == [("a, b", "b"), (None, "-")]


def test_numeric_helpers(spark):
    df = spark.createDataFrame([(37183, 3.0, 2.0, "1", "3"), (-7, None, 0.0, "x", "2")],
                               "code int, new double, old double, lo string, hi string")
    got = df.select(
        C.split_code("code").alias("s"), C.scaled_change("new", "old", 1_000_000, rounded=True).alias("c"),
        C.ratio("new", "old", 100).alias("r"), C.floor_to_long(F.lit(2.7)).alias("f"), C.midpoint("lo", "hi").alias("m"),
    ).collect()
    assert (got[0].s.quotient, got[0].s.remainder) == (37, 183)
    assert (got[1].s.quotient, got[1].s.remainder) == (0, -7)
    assert got[0].c == 1_000_000.0 and got[1].c is None
    assert got[0].r == 150.0 and got[1].r is None
    assert got[0].f == 2 and got[0].m == 2.0 and got[1].m is None


def test_like_any_and_clock(spark):
    df = spark.createDataFrame([("Blue BOLT",), ("gearbox",), ("nut",), (None,)], "n string")
    assert [r.m for r in df.select(C.like_any("n", ["%bolt%", "%gear%"]).alias("m")).collect()] == [True, True, False, None]
    ts = spark.createDataFrame([("2019-03-11 14:30:05",), ("bad",)], "t string").select(C.parse_timestamp("t").alias("ts"))
    assert [r.s for r in ts.select(C.seconds_of_day("ts").alias("s")).collect()] == [14 * 3600 + 30 * 60 + 5, None]


def test_shorten_and_hash(spark):
    df = spark.createDataFrame([("x" * 25,), ("short",), ("é" * 21,)], "t string")
    assert [r.s for r in df.select(C.shorten("t", 20).alias("s")).collect()] == ["x" * 17 + "...", "short", "é" * 17 + "..."]
    u = spark.range(1000).select(C.unit_hash("id", 42).alias("u")).collect()
    assert all(0 <= r.u < 1 for r in u)


def test_wallclock(spark):
    got = spark.createDataFrame([(1546301848,)], "s long").select(C.epoch_to_wallclock("s").alias("t")).collect()
    assert got[0].t == dt.datetime(2019, 1, 1, 0, 17, 28)


def test_excluded_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, `geo.name` string")
    assert [r.id for r in SH.exclude_values(df, "geo.name", ["b"]).collect()] == [1]


def test_top_k_plans_without_full_sort(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 17)
    top = SH.top_k(df, [F.col("v").desc(), "id"], 3)
    assert [tuple(r) for r in top.collect()] == [(16, 16), (33, 16), (50, 16)]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    assert SH.peak_row(df, "v", [F.col("id")]).collect()[0].id == 16
    assert SH.preview(df, 5, order=["id"]).count() == 5


def test_sampling_is_stable(spark):
    df = spark.range(5000)
    a = {r.id for r in SH.sample_rows(df, 0.1, 7, key="id").collect()}
    b = {r.id for r in SH.sample_rows(df.repartition(13), 0.1, 7, key="id").collect()}
    assert a == b and 350 < len(a) < 650
    assert {r.id for r in SH.sample_rows(df, 0.05, 7, key="id").collect()} <= a


def test_unions_and_copies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, w string")
    assert CO.union_all([left, left]).count() == 6
    assert CO.union_by_name([left, right.withColumnRenamed("w", "v")]).count() == 6
    assert CO.replicate(left, 61).count() == 183 and CO.replicate(left, 0).count() == 0
    paired = CO.pair_with_values(left, "probe", [F.lit(1), F.lit(2)])
    assert paired.count() == 6 and "Join" not in paired._jdf.queryExecution().executedPlan().toString()


def test_aggregates(spark):
    df = spark.createDataFrame([("a", "x", 1, 5), ("a", "x", 3, None), ("a", "y", 2, 1), ("b", "z", None, None)],
                               "k string, c string, v int, w int")
    assert dict(AG.group_count(df, ["k"]).collect()) == {"a": 3, "b": 1}
    best = dict(df.groupBy("k").agg(AG.best_of_group("c", "v", "c")).collect())
    assert best == {"a": "x", "b": "z"}
    capped = {r.k: r.p for r in df.groupBy("k").agg(AG.capped_sum("v").alias("p")).collect()}
    assert capped == {"a": 6, "b": 0}
    hr = AG.hit_ratio(df, F.col("v") > 1, scale=4).collect()[0]
    assert (hr.hits, hr.total, hr.ratio) == (2, 4, 2.0)
    gap = {r.c: (r.delta, r.top) for r in AG.gap_to_max(df.filter("v IS NOT NULL"), "v", peak_name="top").collect()}
    assert gap["y"] == (1, False)


def test_rank_matches_window(spark):
    rows = [(i, float(v) if v is not None else None) for i, v in enumerate([5, 3, 3, None, 9, 1, 9, 9, None, 0, -2, 4] * 7)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = RK.rank_column(RK.rank_column(df, "v", "lo", buckets=4), "v", "hi", descending=True, buckets=3)
    w_lo = Window.orderBy(F.col("v").asc_nulls_last())
    w_hi = Window.orderBy(F.col("v").desc_nulls_last())
    brute = df.select("id", "v", F.rank().over(w_lo).alias("lo"), F.rank().over(w_hi).alias("hi"))
    assert same_rows(rows_of(got.select("id", "v", "lo", "hi")), rows_of(brute))
    empty = RK.rank_column(df.filter("v > 100"), "v", "r")
    assert empty.count() == 0


def test_user_code(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    mapped = EX.map_records(df, lambda r: {"id": r["id"] * 10, "s": (r["s"] or "?").upper()}, "id long, s string")
    assert rows_of(mapped) == [(10, "A"), (20, "?")]
    dropped = EX.map_records(df, lambda r: None if r["s"] is None else r, "id long, s string")
    assert rows_of(dropped) == [(1, "a")]


def test_views(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert VW.run_sql(spark, "SELECT sum(x) AS s FROM nums", {"nums": df}).collect()[0].s == 3
    name = VW.share_view(df, "shared_nums")
    assert spark.newSession().sql(f"SELECT count(*) AS n FROM {name}").collect()[0].n == 2


def test_reuse_modes(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    base = rows_of(df.groupBy("k").count())
    for mode in RE.REUSE_MODES:
        assert same_rows(rows_of(RE.reuse(df, mode).groupBy("k").count()), base)
    prof = RE.partition_profile(df.repartition(4)).collect()
    assert sum(r.rows for r in prof) == 100


def test_command_line_runs_a_job(spark, sf001):
    import tempfile

    from tableworks.cli import BATCH_JOBS, main

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rankings"
    assert main(["state_rankings", sf001, out]) == 0
    assert spark.read.parquet(out).count() == BATCH_JOBS["state_rankings"](spark, sf001).count()


def test_rank_several_columns_of_mixed_types(spark):
    rows = [(i, (i * 7) % 11 if i % 5 else None, float((i * 3) % 4) if i % 6 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, a long, b double")
    got = RK.rank_columns(df, [("a", "a_up", False), ("b", "b_down", True), ("a", "a_down", True)], buckets=5)
    brute = df.select(
        "id", "a", "b",
        F.rank().over(Window.orderBy(F.col("a").asc_nulls_last())).alias("a_up"),
        F.rank().over(Window.orderBy(F.col("b").desc_nulls_last())).alias("b_down"),
        F.rank().over(Window.orderBy(F.col("a").desc_nulls_last())).alias("a_down"),
    )
    assert same_rows(rows_of(got.select("id", "a", "b", "a_up", "b_down", "a_down")), rows_of(brute))


def test_ranks_of_values_that_differ_between_evaluations(spark):
    """A value that changes in its last bit each time it is computed still gets one rank per row."""
    noisy = F.col("id") / 7 * (1 + F.rand() * 1e-15)
    df = spark.range(400).repartition(5).withColumn("v", noisy)
    got = RK.rank_columns(df, [("v", "up", False), ("v", "down", True)]).collect()
    assert sorted(r.up for r in got) == list(range(1, 401)) and all(r.up + r.down == 401 for r in got)


def test_records_keep_large_integers_and_nulls(spark):
    from tableworks.operators.extend import map_records

    df = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    assert [r.n for r in map_records(df, lambda r: {"n": r["n"]}, "n long").collect()] == [9007199254740993, None]
