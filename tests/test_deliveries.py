"""Tables that grow in place: bucketed snapshots, monthly arrays loaded in any
order, recorded histories, visitor bitmaps and streamed visits."""

import datetime as dt

from pyspark.sql import functions as F

from dimfold.operators import activity, intervals
from dimfold.plans import actors, attribution, players, web
from dimfold.sources import storage
from dimfold.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from dimfold.sources.warehouse import Warehouse
from dimfold.streaming import activity_streams


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_daily_step_reads_the_snapshot_as_it_lies(spark, tmp_path):
    before = spark.range(50).select(F.col("id").cast("string").alias("user_id"),
                                    F.array(F.lit(dt.date(2023, 1, 1))).alias("dates_active"))
    write_bucketed(before.repartition(4, "user_id"), str(tmp_path / "day"), ["user_id"], 4)
    stored = read_bucketed(spark, str(tmp_path / "day"), before.schema, ["user_id"], 4)
    today = spark.range(40, 60).select(F.col("id").cast("string").alias("user_id"))
    step = activity.datelist_step(stored, today, ["user_id"], "dates_active", "date", dt.date(2023, 1, 2), 4)
    plan = step._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "Bucketed: true" in line]
    assert len(scan) == 1
    assert "Exchange" not in plan[:plan.index(scan[0])]
    assert step.count() == 60 and step.where(F.size("dates_active") == 2).count() == 10


def test_a_table_has_enough_buckets_for_all_cores(spark):
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert bucket_count(spark, 64 << 20) == min(most, 8)


def test_tables_of_few_hosts_lie_in_few_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dimfold.sources.bucketed.BUCKET_BYTES", 1 << 10)
    # hits made up for the test: 1,000 users on two hosts, on the first two days of the year
    spark.range(2000).selectExpr(
        "'/' url", "string(null) referrer", "cast(id % 1000 as decimal(38,0)) user_id", "cast(id as decimal(38,0)) device_id",
        "concat('host', id % 2) host", "concat('2023-01-0', 1 + id div 1000, ' 10:00:00') event_time").write.parquet(
        f"{tmp_path}/raw/web_events.parquet")
    wh, day = Warehouse(spark, f"{tmp_path}/raw", f"{tmp_path}/tables", reads=("web_events",)), dt.date(2023, 1, 2)
    months = {(r.host, *r.hit_array, *r.unique_visitors) for r in web.host_reduced_chain(wh, day).collect()}
    assert months == {("host0", 500, 500, 500, 500), ("host1", 500, 500, 500, 500)}
    lists = web.hosts_chain(wh, day).where(F.col("date") == F.lit(day)).collect()
    assert {(r.host, len(r.host_activity_datelist)) for r in lists} == {("host0", 2), ("host1", 2)}
    assert wh.buckets(f"{web.HOST_REDUCED_TABLE}/2023-01-01") == wh.buckets(web.HOSTS_TABLE) == 1
    assert wh.buckets(web.USERS_TABLE) > 1


def test_late_hits_are_compared_without_dealing_the_snapshots(spark, odd_dir):
    plan = web.delivery_run_query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    joins = plan.split("LeftSemi")[1:]
    assert joins
    for below in joins:
        assert "Exchange" not in below[:below.index("Bucketed: true")]


def test_month_rows_hold_days_in_any_order(spark, odd_dir, tmp_path):
    days = [dt.date(2023, 1, d) for d in (4, 2, 3, 1)]
    wh = Warehouse(spark, odd_dir, str(tmp_path / "a"), reads=("web_events",))
    for day in days:
        rows, loaded = web.load_month(wh, web.HOST_MONTHS, day, day)
    assert loaded == set(days)
    ordered, _ = web.load_month(Warehouse(spark, odd_dir, str(tmp_path / "b"), reads=("web_events",)),
                                web.HOST_MONTHS, days[3], days[0])
    assert same_rows(rows, ordered)
    again, _ = web.load_month(wh, web.HOST_MONTHS, days[0], days[0], again={days[1]})
    assert same_rows(again, ordered)


def test_late_season_corrects_only_its_players(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, odd_dir, str(tmp_path), reads=("player_seasons",))
    rows = wh.raw("player_seasons")
    late = rows.where(F.col("season") == 2010)
    first = players.take_in_seasons(wh, [rows.where(F.col("season") != 2010)])
    both = players.take_in_seasons(wh, [rows.where(F.col("season") != 2010), late])
    columns = players.HISTORY_COLUMNS

    def fresh(of):
        return players.scd_backfill(players.players_backfill(of), players.END).select(*columns)

    assert same_rows(both.where("replaced_version IS NULL").select(*columns), fresh(rows))
    assert same_rows(both.where("recorded_version = 1").select(*columns), first.select(*columns))
    assert same_rows(first.select(*columns), fresh(rows.where(F.col("season") != 2010)))
    changed = both.where("recorded_version = 2 OR replaced_version = 2").select("player_name").distinct()
    assert changed.join(late, "player_name", "left_anti").isEmpty() and not changed.isEmpty()
    third = players.take_in_seasons(wh, [rows.where(F.col("season") != 2010), late, late])
    assert same_rows(third, both)


def test_credits_carry_the_class_of_the_year_before(spark, odd_dir):
    credits = actors.film_credits_query(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/actor_films.parquet")
    snaps = actors.backfill_table(Warehouse(spark, odd_dir, reads=("actor_films",))).select(
        "actorid", (F.col("current_year") + 1).alias("year"), "quality_class", "is_active")
    assert credits.count() == source.select("actorid", "filmid").distinct().count()
    differs = ~(F.col("quality_class").eqNullSafe(F.col("prior_quality_class"))
                & F.col("is_active").eqNullSafe(F.col("prior_is_active")))
    assert credits.join(snaps, ["actorid", "year"], "left").where(differs).isEmpty()


def test_facts_meet_the_row_valid_at_their_time(spark):
    day = dt.date
    history = spark.createDataFrame([("a", day(1950, 1, 1), day(1999, 12, 31), 1), ("a", day(2000, 1, 1), None, 2),
                                     ("b", day(2001, 5, 5), day(2001, 5, 5), 3)], "k string, start date, end date, v int")
    facts = spark.createDataFrame([("a", day(1949, 12, 31)), ("a", day(1950, 1, 1)), ("a", day(1999, 12, 31)),
                                   ("a", day(2024, 1, 1)), ("b", day(2001, 5, 5)), ("b", day(2001, 5, 6)), ("c", None),
                                   (None, day(2000, 1, 1))], "k string, day date")
    got = intervals.valid_at(facts, history, ["k"], F.col("day"), "start", "end", {"v": "v"}).collect()
    assert sorted((str(r.k), str(r.day), r.v) for r in got) == sorted(
        [("a", "1949-12-31", None), ("a", "1950-01-01", 1), ("a", "1999-12-31", 1), ("a", "2024-01-01", 2),
         ("b", "2001-05-05", 3), ("b", "2001-05-06", None), ("c", "None", None), ("None", "2000-01-01", None)])


def test_late_hits_join_streamed_visits(spark, odd_dir, tmp_path):
    """The stream is stopped after the first file; the second is full of late hits."""
    hits = spark.read.parquet(f"{odd_dir}/web_events.parquet")
    source = str(tmp_path / "source")
    late = F.pmod(F.xxhash64("event_time"), F.lit(3)) == 0
    for part in (hits.where(~late), hits.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{source}/web_events.parquet")
        wh = Warehouse(spark, source, str(tmp_path / "wh"), reads=("web_events",))
        visits = activity_streams.user_sessions(wh)
    assert same_rows(visits, web.sessions(web.hits(wh)).select(*visits.columns))


def test_top_pages_hold_every_notable_page(spark, odd_dir):
    hits = web.hits(Warehouse(spark, odd_dir, reads=("web_events", "devices")))
    keys = [F.trunc("event_date", "month").alias("month"), "host"]
    exact = (hits.groupBy(*keys, attribution.page().alias("page")).agg(F.count("*").alias("approx_hits"))
             .join(hits.groupBy(*keys).agg(F.count("*").alias("host_hits")), ["month", "host"])
             .where(F.col("approx_hits") >= 0.01 * F.col("host_hits")))
    assert same_rows(attribution.top_pages(hits), exact)


def test_visits_join_across_batches(spark):
    """A long visit holds a shorter one of another batch; the next starts within reach of the long one's end."""
    at = lambda minute: dt.datetime(2023, 1, 1, 10) + dt.timedelta(minutes=minute)
    visits = spark.createDataFrame([(1, at(0), at(90), 5), (1, at(20), at(25), 2), (1, at(120), at(130), 3),
                                    (1, at(161), at(161), 1), (2, at(95), at(95), 1)],
                                   "user_id int, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint")
    assert sorted(map(tuple, web.join_visits(visits, ["user_id"]).collect())) == [
        (1, at(0), at(130), 10), (1, at(161), at(161), 1), (2, at(95), at(95), 1)]


def test_typed_hits_are_written_where_they_are_read(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, odd_dir, str(tmp_path), reads=("web_events",))
    written = []
    keep = wh.write_partitioned
    wh.write_partitioned = lambda df, *where: written.append(df) or keep(df, *where)
    before = spark.conf.get(storage.WRITERS_CONF)
    web.hits(wh)
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(storage.WRITERS_CONF) == before


def test_devices_stay_in_place_when_a_day_meets_them(spark, odd_dir, tmp_path):
    types, buckets = web.device_browsers(Warehouse(spark, odd_dir, str(tmp_path), reads=("web_events", "devices")))
    pairs = spark.sql("SELECT string(id) AS user_id, CAST(nullif(id, 1) AS decimal(38,0)) AS device_id FROM range(1, 3)")
    joined = web.with_browser(pairs, types.hint("merge"), buckets)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert {r.browser_type for r in joined.collect()} == {web.UNKNOWN_BROWSER}


def test_browsers_of_a_user_come_in_order(spark, odd_dir):
    browsers = web.user_devices_map_query(spark, odd_dir).select(F.map_keys("device_activity_datelist").alias("names"))
    assert not browsers.where(F.size("names") > 1).isEmpty()
    assert browsers.where(F.col("names") != F.sort_array("names")).isEmpty()
