"""Small hand-made cases with known answers: cumulation, type-2 history,
bitmaps, monthly arrays, fact parsing and graph pairs.  All names and
numbers are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.bits import active_within, bits_text, datelist_int
from dimfold.functions.text import clock_minutes
from dimfold.operators import activity, reduced, scd
from dimfold.plans import games, players

SEASON_SCHEMA = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in players.ATTRS]
    + [T.StructField("gp", T.IntegerType()), T.StructField("pts", T.FloatType()),
       T.StructField("reb", T.FloatType()), T.StructField("ast", T.FloatType()),
       T.StructField("season", T.IntegerType())])


def seasons(spark, rows):
    full = [(name, "6-9", None, "X", "2000", "1", "1", 10, pts, 1.0, 1.0, season)
            for name, season, pts in rows]
    return spark.createDataFrame(full, SEASON_SCHEMA)


GOLDEN = [("A", 2000, 10.0), ("A", 2001, 20.0), ("A", 2003, 25.0),
          ("B", 2000, 0.0), ("B", 2001, 5.0), ("C", 2003, None)]


def test_cumulative_backfill_tiers_recency_and_ratio(spark):
    snaps = players.players_backfill(seasons(spark, GOLDEN), 2000, 2003)
    got = {(r.player_name, r.current_season): (r.scoring_class, r.is_active,
                                               r.years_since_last_active)
           for r in snaps.collect()}
    assert got[("A", 2000)] == ("bad", True, 0)
    assert got[("A", 2001)] == ("good", True, 0)
    assert got[("A", 2002)] == ("good", False, 1)
    assert got[("A", 2003)] == ("star", True, 0)
    assert got[("B", 2003)] == ("bad", False, 2)
    assert got[("C", 2003)] == ("bad", True, 0)
    assert ("C", 2002) not in got
    last = snaps.where("current_season = 2003")
    hist = {r.player_name: [s.season for s in r.season_stats] for r in last.collect()}
    assert hist == {"A": [2000, 2001, 2003], "B": [2000, 2001], "C": [2003]}


def test_step_chain_equals_backfill(spark):
    src = seasons(spark, GOLDEN)
    prev = spark.createDataFrame([], players.schemas.PLAYERS)
    for season in range(2000, 2004):
        prev = players.players_step(prev, src, season)
    cols = ["player_name", "season_stats", "scoring_class", "years_since_last_active",
            "is_active", "current_season"]
    back = players.players_backfill(src, 2000, 2003).where("current_season = 2003")
    assert sorted(prev.select(cols).collect()) == sorted(back.select(cols).collect())


def test_scd_backfill_and_step(spark):
    snaps = players.players_backfill(seasons(spark, GOLDEN), 2000, 2003)
    hist = players.scd_backfill(snaps, 2003)
    rows = sorted((r.player_name, r.scoring_class, r.is_active, r.start_season, r.end_season)
                  for r in hist.collect())
    assert rows == [("A", "bad", True, 2000, 2000), ("A", "good", False, 2002, 2002),
                    ("A", "good", True, 2001, 2001), ("A", "star", True, 2003, 2003),
                    ("B", "bad", False, 2002, 2003), ("B", "bad", True, 2000, 2001),
                    ("C", "bad", True, 2003, 2003)]
    step = players.scd_step(players.scd_backfill(snaps, 2002),
                            snaps.where("current_season = 2003"), 2003)
    assert sorted(step.collect()) == sorted(hist.collect())
    classes = scd.scd2_changes(players.scd_backfill(snaps, 2002),
                               snaps.where("current_season = 2003"), ["player_name"],
                               players.TRACKED, 2003, end="end_season")
    assert {(r.player_name, r.change_class) for r in classes.collect()} == {
        ("A", "changed"), ("B", "unchanged"), ("C", "new")}


def test_scd_nulls_and_gaps(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 2, None), ("k", 3, "x"),
                                ("g", 1, "x"), ("g", 3, "x")], "key string, p int, v string")
    out = scd.scd2_backfill(df, ["key"], "p", ["v"], 3)
    assert sorted((r.key, r.start, r.end) for r in out.collect()) == [
        ("g", 1, 1), ("g", 3, 3), ("k", 1, 1), ("k", 2, 2), ("k", 3, 3)]


def test_bitmaps(spark):
    cases = [(["2023-01-30", "2023-01-28", "2023-01-01"], 671088641, True, True, True),
             (["2023-01-24"], 8388608, True, True, False),
             (["2023-01-23"], 4194304, True, False, False),
             (["2022-12-31"], 0, False, False, False)]
    df = spark.createDataFrame([(i, [dt.date.fromisoformat(d) for d in c[0]])
                                for i, c in enumerate(cases)], "i int, dates array<date>")
    as_of = F.lit(dt.date(2023, 1, 30))
    bits = datelist_int(F.col("dates"), as_of)
    out = df.select("i", bits.alias("n"), active_within(bits, 30).alias("m"),
                    active_within(bits, 7).alias("w"), active_within(bits, 1).alias("d"),
                    bits_text(bits).alias("t")).orderBy("i").collect()
    for row, case in zip(out, cases):
        assert (row.n, row.m, row.w, row.d) == case[1:]
        assert len(row.t) == 30 and int(row.t, 2) == row.n


def test_datelist_step_keeps_everyone(spark):
    prev = spark.createDataFrame([("u", [dt.date(2023, 1, 1)], dt.date(2023, 1, 1)),
                                  ("v", [dt.date(2023, 1, 1)], dt.date(2023, 1, 1))],
                                 "user_id string, dates_active array<date>, date date")
    today = spark.createDataFrame([("u",), ("w",)], "user_id string")
    out = activity.datelist_step(prev, today, ["user_id"], "dates_active", "date",
                                 dt.date(2023, 1, 2))
    got = {r.user_id: [d.day for d in r.dates_active] for r in out.collect()}
    assert got == {"u": [2, 1], "v": [1], "w": [2]}


def test_slot_write_cases(spark):
    cases = [([2, 0], 3, 1, [2, 0, 1]), ([2, 0], 3, None, [2, 0, 0]),
             (None, 3, 4, [0, 0, 4]), ([2, 0, 1], 3, 1, [2, 0, 1]),
             ([2], 3, 1, [2, 0, 1]), ([2, 0, 1], 2, 9, [2, 9, 1])]
    for prev, day, value, expected in cases:
        df = spark.createDataFrame([(prev, value)], "a array<bigint>, v bigint")
        got = df.select(reduced.slot_write(F.col("a"), day, F.col("v"), "bigint")).first()[0]
        assert got == expected, (prev, day, value)


def test_month_arrays_and_rollup(spark):
    daily = spark.createDataFrame(
        [("u", dt.date(2023, 2, 1), 2), ("u", dt.date(2023, 2, 3), 1),
         ("v", dt.date(2023, 2, 3), 4)], "user_id string, date date, n bigint")
    months = reduced.month_arrays(daily, ["user_id"], "date", {"a": "n"}, "bigint", "m")
    got = {r.user_id: r.a for r in months.collect()}
    assert got["u"][:3] == [2, 0, 1] and len(got["u"]) == 28
    summed = reduced.sum_metric_arrays(months, ["m"], "a", "s")
    days = reduced.expand_arrays(summed, [], "m", ["s"]).collect()
    assert [r.s for r in days][:3] == [2, 0, 5] and len(days) == 28
    assert days[2].date == dt.date(2023, 2, 3)


def test_clock_minutes(spark):
    df = spark.createDataFrame([("30:30",), ("12",), (None,), ("bad",), ("34:43:00",),
                                ("5:",)], "m string")
    got = [r[0] for r in df.select(clock_minutes(F.col("m"))).collect()]
    assert got[:4] == [30.5, 12.0, None, None]
    assert abs(got[4] - (34 + 43 / 60)) < 1e-12 and got[5] is None


DETAIL_COLS = ("game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, "
               "player_name string, pts int, min string, comment string")


def golden_details(spark):
    rows = [(1, 100, "X", 9, "p9", 10, "30:30", None), (1, 100, "X", 9, "p9", 10, "30:30", None),
            (1, 100, "X", 10, "p10", 4, "12", None),
            (1, 200, "Y", 11, "p11", None, None, "NWT - away"),
            (2, 100, "X", 9, "p9", 6, "20:15", None), (2, 200, "Y", 10, "p10", 8, "bad", "dnp")]
    return spark.createDataFrame(rows, DETAIL_COLS)


def test_pair_edges(spark):
    edges = games.player_pair_edges(golden_details(spark))
    props = F.from_json("properties", games.PAIR_PROPS)
    got = sorted((int(r.s), int(r.o), r.t, r.p.num_games, r.p.subject_points, r.p.object_points)
                 for r in edges.select(F.col("subject_identifier").alias("s"),
                                       F.col("object_identifier").alias("o"),
                                       F.col("edge_type").alias("t"), props.alias("p")).collect())
    assert got == [(10, 9, "plays_against", 1, 8, 6), (10, 9, "shares_team", 1, 4, 10),
                   (11, 9, "plays_against", 1, None, 10), (11, 10, "plays_against", 1, None, 4)]


def test_player_vertices_count_repeats(spark):
    v = games.player_vertices(golden_details(spark))
    props = F.from_json("properties", games.PLAYER_PROPS)
    got = {r.identifier: r.p for r in v.select("identifier", props.alias("p")).collect()}
    assert got["9"].number_of_games == 3 and got["9"].total_points == 26
    assert got["10"].teams == [100, 200] and got["11"].total_points is None


def test_upsert_and_conform(spark):
    from dimfold.operators.tables import conform, upsert
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    updates = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v int")
    got = sorted(tuple(r) for r in upsert(target, updates, ["k"], ["v"]).collect())
    assert got == [("a", 1, "x"), ("b", 5, "y"), ("c", 7, None)]
    out = conform(spark.createDataFrame([(1, "2")], "b int, a string"),
                  T.StructType([T.StructField("a", T.IntegerType()),
                                T.StructField("b", T.LongType())]))
    assert out.dtypes == [("a", "int"), ("b", "bigint")] and tuple(out.first()) == (2, 1)
