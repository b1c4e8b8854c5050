"""Players dimension: yearly cumulative snapshots of ``player_seasons`` and
the type-2 history of ``scoring_class`` and ``is_active``.

The snapshots come two ways that agree on history and derived columns:
``players_backfill`` builds all seasons in one pass (text attributes are
the all-season maximum), while the seasonal step folds one season into the
previous snapshot (attributes follow the latest non-NULL value) and is
what a yearly load runs.  The type-2 history is collapsed from snapshots
by a window over each player, or advanced one season at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.arrays import last_item
from dimfold.functions.tiers import CLASS_DOMAIN, scoring_class
from dimfold.operators import checks, cumulative, scd
from dimfold.operators.tables import conform
from dimfold.sources import schemas, storage
from dimfold.sources.bucketed import write_bucketed
from dimfold.sources.warehouse import Warehouse, empty

START, END = 1996, 2022
SCD_AS_OF = 2021
KEYS = ["player_name"]
ATTRS = schemas.PLAYER_TEXT_ATTRIBUTES
STATS = ["gp", "pts", "reb", "ast"]
TRACKED = ["scoring_class", "is_active"]
SEASON_STATS_DDL = "STRUCT<season: INT, gp: INT, pts: FLOAT, reb: FLOAT, ast: FLOAT>"

BACKFILL_TABLE = "players_backfill"
STEP_TABLE = "players"
LATEST_TABLE = "players_latest"
SCD_TABLE = "players_scd"
SCD_STEP_TABLE = "players_scd_versions"
RECORDED_TABLE = "players_scd_recorded"
HISTORY_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season"]


def _derive(history: Column, current: Column) -> dict[str, Column]:
    """Tier, recency and activity, all read from the last history item."""
    last = last_item(history)
    idle = (current - last["season"]).cast("int")
    return {"scoring_class": scoring_class(last["pts"]),
            "years_since_last_active": idle,
            "is_active": idle == F.lit(0)}


def players_backfill(player_seasons: DataFrame, start: int = START,
                     end: int = END) -> DataFrame:
    """Every snapshot ``start..end`` in one pass (one shuffle by player)."""
    return cumulative.cumulate_backfill(
        player_seasons, KEYS, "season", ATTRS, STATS, start, end, _derive,
        history="season_stats", out_period="current_season", policy="max")


def players_step(prev: DataFrame, season_rows: DataFrame, season: int) -> DataFrame:
    """Fold the ``player_seasons`` rows of ``season`` into snapshot ``season - 1``."""
    new = season_rows.where(F.col("season") == F.lit(season)).select(
        *KEYS, *ATTRS, "season", *STATS)
    item = F.struct(*[F.col(f"n.{c}") for c in ["season", *STATS]]).cast(SEASON_STATS_DDL)
    return cumulative.cumulate_step(
        prev, new, KEYS, ATTRS, "season_stats", item, SEASON_STATS_DDL, season,
        "current_season",
        on_new={"scoring_class": scoring_class(F.col("n.pts")),
                "years_since_last_active": F.lit(0),
                "is_active": F.lit(True)},
        on_carry={"scoring_class": F.col("p.scoring_class"),
                  "years_since_last_active": F.col("p.years_since_last_active") + 1,
                  "is_active": F.lit(False)})


# -- tables ------------------------------------------------------------------

def write_backfill(wh: Warehouse, start: int = START, end: int = END) -> DataFrame:
    """All snapshots, written partitioned by ``current_season`` (once per input)."""
    return wh.build(BACKFILL_TABLE,
                    lambda: conform(players_backfill(wh.raw("player_seasons"), start, end),
                                    schemas.PLAYERS),
                    "current_season", schemas.PLAYERS)


def backfill_table(wh: Warehouse) -> DataFrame:
    """The one-pass snapshots, built once per input and then read back."""
    return write_backfill(wh)


def snapshots_by_steps(wh: Warehouse, until: int = END, start: int = START,
                       table: str = STEP_TABLE) -> DataFrame:
    """Snapshots ``start..until``, each step reading the one written before."""
    src = wh.build("player_seasons_by_season", lambda: wh.raw("player_seasons")
                   .withColumn("of_season", F.col("season")), "of_season")

    def step(prev, season):
        return players_step(prev if prev is not None else empty(wh.spark, schemas.PLAYERS),
                            src.where(F.col("of_season") == season), season)

    return wh.run_chain(table, "current_season", range(start, until + 1), step,
                        schemas.PLAYERS, KEYS)


def scd_backfill(snapshots: DataFrame, as_of: int) -> DataFrame:
    """Type-2 history of scoring_class and is_active up to ``as_of``."""
    return scd.scd2_backfill(snapshots, KEYS, "current_season", TRACKED, as_of,
                             "start_season", "end_season", "current_season")


def scd_step(history: DataFrame, snapshot: DataFrame, season: int) -> DataFrame:
    """Advance a players history as of ``season - 1`` by snapshot ``season``."""
    return scd.scd2_step(history, snapshot, KEYS, TRACKED, season,
                         "start_season", "end_season", "current_season")


def scd_versions(wh: Warehouse, until: int = END, first: int = START) -> DataFrame:
    """History versions ``first..until``: a backfill as of ``first``, then one
    incremental step per season, each reading the version written before."""
    snaps = backfill_table(wh)

    def step(prev, season):
        if prev is None:
            return scd_backfill(snaps, season)
        return scd_step(prev, snaps.where(F.col("current_season") == season), season)

    return wh.run_chain(SCD_STEP_TABLE, "current_season", range(first, until + 1), step,
                        schemas.PLAYERS_SCD)


# -- queries over (spark, data folder) ---------------------------------------

def _wh(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir, reads=("player_seasons",))


def cumulative_backfill_query(spark, data_dir: str) -> DataFrame:
    """All players snapshots 1996..2022 in one pass, written by season."""
    return write_backfill(_wh(spark, data_dir))


def cumulative_step_query(spark, data_dir: str, season: int = END) -> DataFrame:
    """Players snapshot ``season`` after one seasonal step per season from 1996."""
    wh = _wh(spark, data_dir)
    return snapshots_by_steps(wh, season).where(F.col("current_season") == season)


def snapshots_by_steps_query(spark, data_dir: str) -> DataFrame:
    """Every players snapshot 1996..2022, each written by its seasonal step."""
    return snapshots_by_steps(_wh(spark, data_dir), END)


def backfill_latest_query(spark, data_dir: str) -> DataFrame:
    """Every players snapshot in one pass with the attributes known at the
    time, in a table of its own that seasonal steps can go on from."""
    wh = _wh(spark, data_dir)
    root = wh.path(LATEST_TABLE)
    if not wh.exists(LATEST_TABLE):
        buckets = wh.buckets(LATEST_TABLE, END - START + 1)
        # dealt before a player's rows become one for each season
        src = wh.raw("player_seasons").where(F.col("season").between(START, END)).repartition(buckets, *KEYS)
        snaps = conform(cumulative.cumulate_backfill(
            src, KEYS, "season", ATTRS, STATS, START, END, _derive, history="season_stats",
            out_period="current_season", policy="latest"), schemas.PLAYERS)
        write_bucketed(snaps, root, KEYS, buckets, "current_season")
        storage.noted(spark, root, "buckets", buckets)  # replacing a whole table takes the note with it
        for season in range(START, END + 1):
            storage.mark_complete(spark, storage.partition_path(root, "current_season", season))
        storage.mark_complete(spark, root)
    return snapshots_by_steps(wh, table=LATEST_TABLE)


def scd_backfill_query(spark, data_dir: str, as_of: int = SCD_AS_OF) -> DataFrame:
    """Players type-2 history as of ``as_of``, collapsed from the snapshots and written."""
    wh = _wh(spark, data_dir)
    return wh.run_chain(SCD_TABLE, "current_season", [as_of],
                        lambda _, season: _scd_as_of(wh, season), schemas.PLAYERS_SCD)


def _scd_as_of(wh: Warehouse, as_of: int) -> DataFrame:
    return scd_backfill(backfill_table(wh).where(F.col("current_season") <= as_of), as_of)


def scd_incremental_query(spark, data_dir: str, season: int = END) -> DataFrame:
    """Players history as of ``season``: version ``season - 1`` advanced by one step."""
    wh = _wh(spark, data_dir)
    snap = backfill_table(wh).where(F.col("current_season") == season)

    def step(version, as_of):
        return _scd_as_of(wh, as_of) if version is None else scd_step(version, snap, as_of)

    return wh.run_chain(SCD_TABLE, "current_season", [season - 1, season], step,
                        schemas.PLAYERS_SCD).where(F.col("current_season") == season)


def recorded_history(wh: Warehouse, version: int) -> DataFrame:
    """The history as known after ``version`` deliveries, with all rows that
    earlier versions had: ``recorded_version`` is the first version that has a
    row, ``replaced_version`` the first that no longer has it, else NULL."""
    changes = wh.read_partitions(RECORDED_TABLE, "version", range(1, version + 1), schemas.PLAYERS_SCD_RECORDED)
    return scd.scd2_recorded(changes, HISTORY_COLUMNS)


def take_in_seasons(wh: Warehouse, deliveries: Sequence[DataFrame], as_of: int = END) -> DataFrame:
    """The recorded type-2 history after deliveries of ``player_seasons`` rows
    that may come late and concern any season.

    Each delivery is stored as the changes it makes: only its players are
    collapsed anew, runs in the middle of their history are split or merged,
    and what was recorded before stays readable.  Deliveries taken in before
    are skipped, and rows that come again change nothing.
    """
    def step(prev, version):
        rows = deliveries[version - 1]
        if version > 1:
            so_far = reduce(DataFrame.unionByName, deliveries[:version]).distinct()
            rows = so_far.join(rows.select(*KEYS).distinct(), KEYS, "left_semi")
        fresh = scd_backfill(players_backfill(rows, START, as_of), as_of)
        if version == 1:
            return fresh.select(*HISTORY_COLUMNS, F.lit(1).alias("recorded_version"),
                                F.lit(None).cast("int").alias("replaced_version"))
        current = recorded_history(wh, version - 1).where(F.col("replaced_version").isNull())
        return scd.scd2_corrections(current, fresh, KEYS, HISTORY_COLUMNS, version)

    wh.run_chain(RECORDED_TABLE, "version", range(1, len(deliveries) + 1), step, schemas.PLAYERS_SCD_RECORDED)
    return recorded_history(wh, len(deliveries))


def scd_by_steps_query(spark, data_dir: str) -> DataFrame:
    """Players history as of 2022 by a 1996 backfill and one step per season."""
    return scd_versions(_wh(spark, data_dir), END).where(F.col("current_season") == END)


def scd_change_classes_query(spark, data_dir: str, season: int = END) -> DataFrame:
    """Unchanged / changed / new / missing players between history and snapshot."""
    wh = _wh(spark, data_dir)
    snap = backfill_table(wh).where(F.col("current_season") == season)
    return scd.scd2_changes(_scd_as_of(wh, season - 1), snap, KEYS, TRACKED, season,
                            end="end_season")


def scd_expand_query(spark, data_dir: str) -> DataFrame:
    """The 2022 history expanded back to one row per player and season."""
    hist = _scd_as_of(_wh(spark, data_dir), END)
    return scd.scd2_expand(hist, KEYS, TRACKED, "start_season", "end_season", "season")


def scd_as_of_lookup_query(spark, data_dir: str, season: int = 2005) -> DataFrame:
    """Each player's tracked values in ``season`` as recorded by the history."""
    hist = _scd_as_of(_wh(spark, data_dir), END)
    return scd.scd2_as_of(hist, KEYS, TRACKED, "start_season", "end_season", season)


def change_flags_query(spark, data_dir: str) -> DataFrame:
    """Snapshot rows whose tracked values differ from the previous season's."""
    snaps = backfill_table(_wh(spark, data_dir)).select(*KEYS, "current_season", *TRACKED)
    return scd.change_flags(snaps, KEYS, "current_season", TRACKED)


def streaks_query(spark, data_dir: str) -> DataFrame:
    """Run number of each snapshot row within its player's history."""
    snaps = backfill_table(_wh(spark, data_dir)).select(*KEYS, "current_season", *TRACKED)
    return scd.streak_ids(snaps, KEYS, "current_season", TRACKED).select(
        *KEYS, "current_season", "streak_id")


def snapshot_counts_query(spark, data_dir: str) -> DataFrame:
    """Rows per snapshot season: every player seen so far."""
    return checks.snapshot_counts(backfill_table(_wh(spark, data_dir)), "current_season")


def constraint_violations_query(spark, data_dir: str) -> DataFrame:
    """Key and domain findings on the players snapshots and history."""
    wh = _wh(spark, data_dir)
    dim = checks.constraint_violations(backfill_table(wh), "players",
                                       [*KEYS, "current_season"],
                                       {"scoring_class": CLASS_DOMAIN})
    hist = checks.constraint_violations(_scd_as_of(wh, END), "players_scd",
                                        [*KEYS, "start_season"],
                                        {"scoring_class": CLASS_DOMAIN})
    return dim.unionByName(hist)


# Names looked up when none are given: a repeat and an unknown name included.
DEFAULT_LOOKUP_NAMES = ("Corin Bababa", "Garrick Bababa", "Hollis Bababa", "Jório Bababa",
                        "Corin Bababa", "corin bababa", "Nobody Known")


def snapshot_lookup(snapshots: DataFrame, season: int, names: Sequence[str]) -> DataFrame:
    """Snapshot rows of ``season`` for ``names`` (exact match; repeats once)."""
    return snapshots.where((F.col("current_season") == season)
                           & F.col("player_name").isin(sorted(set(names))))


def snapshot_lookup_query(spark, data_dir: str, season: int = 2001,
                          names: Sequence[str] = DEFAULT_LOOKUP_NAMES) -> DataFrame:
    """Snapshot rows of ``season`` for the given player names."""
    return snapshot_lookup(backfill_table(_wh(spark, data_dir)), season, names)


def history_unnest_query(spark, data_dir: str, season: int = END) -> DataFrame:
    """The latest snapshot turned back into one row per player and season."""
    snap = backfill_table(_wh(spark, data_dir)).where(F.col("current_season") == season)
    return cumulative.unnest_history(snap, KEYS, "season_stats")


def improvement_ratio_query(spark, data_dir: str, season: int = END) -> DataFrame:
    """Latest against first points per game, best first (NULLs first)."""
    snap = backfill_table(_wh(spark, data_dir)).where(F.col("current_season") == season)
    return (cumulative.first_last_ratio(snap, KEYS, "season_stats", "pts", "first_pts",
                                        "latest_pts", "improvement")
            .orderBy(F.desc_nulls_first("improvement"), *KEYS))


def scoring_tiers_query(spark, data_dir: str) -> DataFrame:
    """Scoring class of every player_seasons row."""
    src = _wh(spark, data_dir).raw("player_seasons")
    return src.select("player_name", "season", "pts",
                      scoring_class(F.col("pts")).alias("scoring_class"))


def static_attributes_query(spark, data_dir: str) -> DataFrame:
    """Each fixed attribute's latest non-NULL value per player."""
    src = _wh(spark, data_dir).raw("player_seasons")
    return cumulative.static_attributes(src, KEYS, ATTRS, "season", policy="latest")


def season_spine_query(spark, data_dir: str, start: int = START, end: int = END) -> DataFrame:
    """One row per player and season from the first season on, with played."""
    src = _wh(spark, data_dir).raw("player_seasons")
    return cumulative.period_spine(src, KEYS, "season", start, end)


def points_trend_query(spark, data_dir: str) -> DataFrame:
    """Least-squares slope of pts on season per player, from one aggregation."""
    src = _wh(spark, data_dir).raw("player_seasons").where(F.col("pts").isNotNull())
    x, y = F.col("season").cast("double"), F.col("pts").cast("double")
    agg = src.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.regr_slope(y, x).alias("_slope"),
        F.avg(y).alias("mean_pts"),
        F.min("season").alias("_lo"), F.max("season").alias("_hi"))
    return agg.select(*KEYS, "n_seasons",
                      F.when(F.col("_lo") < F.col("_hi"), F.col("_slope")).alias("slope"),
                      "mean_pts")


def season_dimension_run(spark, data_dir: str, season: int = END) -> DataFrame:
    """Advance the players snapshot and its type-2 history to ``season``.

    Writes snapshot ``season`` (resuming the seasonal chain) and the history
    version as of ``season`` (built from version ``season - 1``, which is
    collapsed from the snapshots when it is not yet written).  Returns the
    row count each target holds for the season.
    """
    wh = _wh(spark, data_dir)
    snap = snapshots_by_steps(wh, season).where(F.col("current_season") == season)
    root = wh.path(SCD_STEP_TABLE)
    done = set(storage.written_values(spark, root, "current_season"))
    if str(season - 1) in done:
        prev = wh.read_partitions(SCD_STEP_TABLE, "current_season", [season - 1],
                                  schemas.PLAYERS_SCD)
    else:
        step_snaps = wh.read_partitions(STEP_TABLE, "current_season",
                                        list(range(START, season)), schemas.PLAYERS)
        prev = scd_backfill(step_snaps, season - 1)
    storage.write_partition(scd_step(prev, snap, season), root, "current_season", season)
    hist = wh.read_partitions(SCD_STEP_TABLE, "current_season", [season], schemas.PLAYERS_SCD)
    return (snap.select(F.lit("players").alias("target"))
            .unionByName(hist.select(F.lit("players_scd").alias("target")))
            .groupBy("target").agg(F.count(F.lit(1)).alias("row_count")))


LEADERS_PER_SEASON = 10


def season_leaders(player_seasons: DataFrame, top: int = LEADERS_PER_SEASON) -> DataFrame:
    """The ``top`` scorers of each season by points per game (ties share a
    rank, so a season can list more than ``top`` players; NULL points never
    rank).  Spark keeps only the leading rows of each season on both sides
    of the shuffle, so a crowded season never moves whole."""
    w = Window.partitionBy("season").orderBy(F.desc("pts"))
    ranked = (player_seasons.where(F.col("pts").isNotNull())
              .select("season", "player_name", "pts", F.rank().over(w).alias("rank")))
    return ranked.where(F.col("rank") <= top).select(
        "season", F.col("rank").cast("int").alias("rank"), "player_name", "pts")


def season_leaders_query(spark, data_dir: str) -> DataFrame:
    """Top scorers of each season."""
    return season_leaders(_wh(spark, data_dir).raw("player_seasons"))
