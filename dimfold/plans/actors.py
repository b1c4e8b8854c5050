"""Actors dimension: yearly cumulative snapshots of ``actor_films`` and the
dated type-2 history of ``quality_class`` and ``is_active``.

An actor can have several films a year, so each year is first reduced to
one row per actor (films sorted by year then filmid, mean rating, name);
the snapshots then cumulate those yearly rows like the players dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.arrays import last_item, or_empty
from dimfold.functions.tiers import quality_class
from dimfold.operators import checks, cumulative, intervals, scd
from dimfold.operators.tables import conform
from dimfold.sources import schemas
from dimfold.sources.warehouse import Warehouse, empty

START, END = 1970, 2021
KEYS = ["actorid"]
TRACKED = ["quality_class", "is_active"]
FILM_DDL = "STRUCT<year: INT, film: STRING, votes: INT, rating: FLOAT, filmid: STRING>"
FILM_FIELDS = ["year", "film", "votes", "rating", "filmid"]

BACKFILL_TABLE = "actors"
STEP_TABLE = "actors_by_steps"
SCD_TABLE = "actors_history_scd"


def credits(actor_films: DataFrame) -> DataFrame:
    """One row per (actorid, filmid); repeated credits are copies."""
    return actor_films.dropDuplicates(["actorid", "filmid"])


def yearly(actor_films: DataFrame) -> DataFrame:
    """One row per actor and year: films (by filmid), mean rating, name."""
    sort_key = F.struct("year", "filmid", *[c for c in FILM_FIELDS if c not in ("year", "filmid")])
    films = F.transform(F.sort_array(F.collect_list(sort_key)),
                        lambda f: F.struct(*[f[c].alias(c) for c in FILM_FIELDS]))
    return (credits(actor_films).groupBy("actorid", "year")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.max("actor").alias("actor"),
                 films.alias("film_items")))


def yearly_stats(actor_films: DataFrame) -> DataFrame:
    """Films, mean rating and quality class per actor and year."""
    return yearly(actor_films).select(
        "actorid", "year", "films", "avg_rating",
        quality_class(F.col("avg_rating")).alias("quality_class"))


def actors_backfill(actor_films: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """Every snapshot ``start..end`` in one pass: one shuffle by actor, then
    each snapshot is cut from the actor's sorted years with array filters."""
    years = yearly(actor_films)
    per_actor = (years.groupBy("actorid")
                 .agg(F.min("year").alias("_first"),
                      F.sort_array(F.collect_list(F.when(
                          F.col("year").between(start, end),
                          F.struct("year", "avg_rating", "actor", "film_items")))).alias("_years"))
                 .where(F.col("_first") <= end))
    cur = F.col("current_year")
    spine = per_actor.withColumn(
        "current_year", F.explode(F.sequence(F.greatest("_first", F.lit(start)), F.lit(end))))
    with_upto = (spine.withColumn("_upto", F.filter("_years", lambda y: y["year"] <= cur))
                 .withColumn("_last", last_item(F.col("_upto"))))
    return with_upto.select(
        "actorid",
        F.col("_last.actor").alias("actor"),
        F.flatten(F.transform("_upto", lambda y: y["film_items"])).alias("films"),
        quality_class(F.col("_last.avg_rating")).alias("quality_class"),
        (F.col("_last.year") == cur).alias("is_active"),
        "current_year")


def actors_step(prev: DataFrame, actor_films: DataFrame, year: int) -> DataFrame:
    """Fold the films of ``year`` into snapshot ``year - 1``."""
    new = yearly(actor_films.where(F.col("year") == year)).withColumn("_present", F.lit(True))
    p, n = prev.alias("p"), new.alias("n")
    joined = p.join(n, F.col("p.actorid") == F.col("n.actorid"), "full")
    present = F.col("n._present").isNotNull()
    return joined.select(
        F.coalesce("n.actorid", "p.actorid").alias("actorid"),
        F.coalesce("n.actor", "p.actor").alias("actor"),
        F.when(present, F.concat(or_empty(F.col("p.films"), FILM_DDL), F.col("n.film_items")))
         .otherwise(F.col("p.films")).alias("films"),
        F.when(present, quality_class(F.col("n.avg_rating")))
         .otherwise(F.col("p.quality_class")).alias("quality_class"),
        present.alias("is_active"),
        F.lit(year).alias("current_year"))


def history_backfill(snapshots: DataFrame, as_of: int) -> DataFrame:
    """Dated runs of unchanged (quality_class, is_active) up to ``as_of``."""
    runs = scd.scd2_backfill(snapshots.where(F.col("current_year") <= as_of), KEYS,
                             "current_year", TRACKED, as_of, "_start", "_end", "current_year")
    return scd.to_dated(runs, "_start", "_end").select(
        "actorid", *TRACKED, "start_date", "end_date", "current_year")


def history_step(history: DataFrame, snapshot: DataFrame, year: int) -> DataFrame:
    """Advance a dated history as of ``year - 1`` by snapshot ``year``."""
    yearly_bounds = scd.from_dated(history, "_start", "_end")
    out = scd.scd2_step(yearly_bounds, snapshot, KEYS, TRACKED, year, "_start", "_end",
                        "current_year")
    return scd.to_dated(out, "_start", "_end").select(
        "actorid", *TRACKED, "start_date", "end_date", "current_year")


def quality_transitions(history: DataFrame) -> DataFrame:
    """Counts of (from_class, to_class) over consecutive history rows."""
    w = Window.partitionBy(*KEYS).orderBy("start_date")
    return (history.withColumn("from_class", F.lag("quality_class").over(w))
            .withColumn("_prev_start", F.lag("start_date").over(w))
            .where(F.col("_prev_start").isNotNull())
            .groupBy("from_class", F.col("quality_class").alias("to_class"))
            .agg(F.count(F.lit(1)).alias("transitions")))


# -- tables and queries ------------------------------------------------------

def _wh(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir, reads=("actor_films",))


def write_backfill(wh: Warehouse) -> DataFrame:
    """All snapshots, written partitioned by ``current_year`` (once per input)."""
    return wh.build(BACKFILL_TABLE,
                    lambda: conform(actors_backfill(wh.raw("actor_films")), schemas.ACTORS),
                    "current_year", schemas.ACTORS)


def backfill_table(wh: Warehouse) -> DataFrame:
    """The one-pass snapshots, built once per input and then read back."""
    return write_backfill(wh)


def cumulative_backfill_query(spark, data_dir: str) -> DataFrame:
    """All actors snapshots in one pass, written by year."""
    return write_backfill(_wh(spark, data_dir))


def cumulative_step_query(spark, data_dir: str, year: int = END) -> DataFrame:
    """Actors snapshot ``year`` after one yearly step per year from 1970."""
    wh = _wh(spark, data_dir)
    src = wh.build("actor_films_by_year", lambda: wh.raw("actor_films")
                   .withColumn("of_year", F.col("year")), "of_year")

    def step(prev, y):
        return actors_step(prev if prev is not None else empty(spark, schemas.ACTORS),
                           src.where(F.col("of_year") == y), y)

    chain = wh.run_chain(STEP_TABLE, "current_year", range(START, year + 1), step,
                         schemas.ACTORS, KEYS)
    return chain.where(F.col("current_year") == year)


def history_versions(wh: Warehouse, table: str, years) -> DataFrame:
    """Versions of the history as of each of ``years``: the first collapsed
    from all snapshots up to it, each later one a step from the one before."""
    snaps = backfill_table(wh)

    def step(version, year):
        if version is None:
            return history_backfill(snaps, year)
        return history_step(version, snaps.where(F.col("current_year") == year), year)

    return wh.run_chain(table, "current_year", years, step, schemas.ACTORS_HISTORY_SCD)


def history_backfill_query(spark, data_dir: str, as_of: int = END) -> DataFrame:
    """Dated type-2 history of the actors as of ``as_of``, in one pass."""
    return history_versions(_wh(spark, data_dir), SCD_TABLE + "_backfill", [as_of])


def history_incremental_query(spark, data_dir: str, year: int = END) -> DataFrame:
    """Actors history as of ``year``: version ``year - 1`` advanced by one step."""
    return history_versions(_wh(spark, data_dir), SCD_TABLE, [year - 1, year]).where(
        F.col("current_year") == year)


def history_by_steps_query(spark, data_dir: str) -> DataFrame:
    """Actors history as of 2021 by a 1970 backfill and one step per year."""
    return history_versions(_wh(spark, data_dir), SCD_TABLE + "_versions", range(START, END + 1)).where(
        F.col("current_year") == END)


def snapshot_unnest_query(spark, data_dir: str, year: int = END) -> DataFrame:
    """The latest actors snapshot turned back into one row per film."""
    snap = backfill_table(_wh(spark, data_dir)).where(F.col("current_year") == year)
    return cumulative.unnest_history(snap, KEYS, "films").select(
        "actorid", "filmid", "year", "film", "votes", "rating")


def rating_ratio_query(spark, data_dir: str, year: int = END) -> DataFrame:
    """Latest against first film rating per actor."""
    snap = backfill_table(_wh(spark, data_dir)).where(F.col("current_year") == year)
    return cumulative.first_last_ratio(snap, KEYS, "films", "rating", "first_rating",
                                       "latest_rating", "ratio")


def quality_transitions_query(spark, data_dir: str, as_of: int = END) -> DataFrame:
    """Counts of class changes between consecutive history rows."""
    return quality_transitions(history_backfill(backfill_table(_wh(spark, data_dir)), as_of))


def yearly_stats_query(spark, data_dir: str) -> DataFrame:
    """Films, mean rating and quality class per actor and year."""
    return yearly_stats(_wh(spark, data_dir).raw("actor_films"))


def grain_check_query(spark, data_dir: str) -> DataFrame:
    """Credits that repeat an (actorid, filmid) pair."""
    return checks.grain_violations(_wh(spark, data_dir).raw("actor_films"),
                                   ["actorid", "filmid"])


def film_credits(actor_films: DataFrame, history: DataFrame) -> DataFrame:
    """One row per credit with the class that the actor's history had on the
    last day before the film's year, NULL for an actor new that year."""
    facts = credits(actor_films).select("actorid", "filmid", "actor", "film", "year", "votes", "rating")
    return intervals.valid_at(
        facts, history, KEYS, scd.year_end(F.col("year") - 1), "start_date", "end_date",
        {"quality_class": "prior_quality_class", "is_active": "prior_is_active", "start_date": "prior_start_date"})


def film_credits_query(spark, data_dir: str) -> DataFrame:
    """The fact table of film credits, written."""
    wh = _wh(spark, data_dir)
    return wh.build("film_credits", lambda: film_credits(
        wh.raw("actor_films"), history_backfill_query(spark, data_dir)))
