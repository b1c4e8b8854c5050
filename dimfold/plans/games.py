"""Basketball games: the deduplicated game fact table, its analyses, and
the property graph of players, teams and games.

Box-score rows repeat (identical copies and second deliveries), so every
load first keeps one whole row per grain with
:func:`dimfold.operators.facts.deduplicate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.text import COMMENT_MARKERS, clock_minutes, has_marker
from dimfold.operators import checks, facts, graph
from dimfold.session import checkpoint_dir
from dimfold.sources.warehouse import Warehouse

GRAIN = ["game_id", "team_id", "player_id"]
MEASURES = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
            "stl", "blk", "TO", "pf", "pts", "plus_minus"]
VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]

FACT_TABLE = "fact_game_details"
GRAIN_REPORT_TABLE = "game_details_grain_violations"
VERTICES_TABLE = "vertices"
EDGES_TABLE = "edges"


def _wh(spark, data_dir) -> Warehouse:
    return Warehouse(spark, data_dir, reads=("games", "game_details", "teams"))


# -- fact table ----------------------------------------------------------------

def dedup_details(details: DataFrame) -> DataFrame:
    """One whole box-score row per (game, team, player)."""
    return facts.deduplicate(details, GRAIN)


def build_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score rows joined to their game (rows without one are dropped),
    one per (game, team, player), with venue, comment flags, parsed minutes
    and measures."""
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    rows = dedup_details(details).join(g, "game_id", "inner")
    measures = [F.col(c).alias("m_turnovers" if c == "TO" else f"m_{c}") for c in MEASURES]
    return rows.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("game_id").alias("dim_game_id"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *[has_marker(F.col("comment"), COMMENT_MARKERS[k]).alias(f"dim_{k}")
          for k in ("did_not_play", "did_not_dress", "not_with_team")],
        clock_minutes(F.col("min")).cast("float").alias("m_minutes"),
        *measures)


def fact_table(wh: Warehouse) -> DataFrame:
    """The fact table, built once per input and then read back."""
    return load_fact(wh)


def load_fact(wh: Warehouse) -> DataFrame:
    """Report repeated box-score keys, then write the fact table by season
    (once per input)."""
    def make():
        details = wh.raw("game_details")
        wh.write(checks.grain_violations(details, GRAIN), GRAIN_REPORT_TABLE)
        return build_fact(details, wh.raw("games"))

    return wh.build(FACT_TABLE, make, "dim_season")


FACT_COLUMNS = ["dim_game_date", "dim_season", "dim_game_id", "dim_team_id", "dim_player_id",
                "dim_player_name", "dim_start_position", "dim_is_playing_at_home",
                "dim_did_not_play", "dim_did_not_dress", "dim_not_with_team", "m_minutes",
                *["m_turnovers" if c == "TO" else f"m_{c}" for c in MEASURES]]


def fact_load_query(spark, data_dir: str) -> DataFrame:
    """The fact table in its declared column order (the season partition
    column comes back last from storage)."""
    return load_fact(_wh(spark, data_dir)).select(*FACT_COLUMNS)


def grain_check_query(spark, data_dir: str) -> DataFrame:
    """Box-score keys found on more than one row."""
    return checks.grain_violations(_wh(spark, data_dir).raw("game_details"), GRAIN)


def dedup_query(spark, data_dir: str) -> DataFrame:
    """The box score with one whole row per (game, team, player)."""
    return dedup_details(_wh(spark, data_dir).raw("game_details"))


def home_summary_query(spark, data_dir: str) -> DataFrame:
    """Games, points and not-with-team games per player name and venue."""
    return facts.fact_summary(fact_table(_wh(spark, data_dir)),
                              ["dim_player_name", "dim_is_playing_at_home"], "m_pts",
                              "dim_not_with_team", "num_games", "total_points", "bailed",
                              "bailed_per")


def career_totals_query(spark, data_dir: str) -> DataFrame:
    """Career totals per player from the fact table."""
    fact = fact_table(_wh(spark, data_dir))
    played = F.col("m_pts").isNotNull()
    return fact.groupBy(F.col("dim_player_id").alias("player_id")).agg(
        F.max("dim_player_name").alias("player_name"),
        F.count_if(played).alias("games_played"),
        F.sum("m_pts").alias("total_pts"),
        F.sum("m_reb").alias("total_reb"),
        F.sum("m_ast").alias("total_ast"),
        F.min("dim_season").alias("first_season"),
        F.max("dim_season").alias("last_season"),
        F.count_distinct(F.when(played, F.col("dim_season"))).alias("seasons"))


def season_averages_query(spark, data_dir: str) -> DataFrame:
    """Per-game averages per player and season over played rows."""
    fact = fact_table(_wh(spark, data_dir)).where(F.col("m_pts").isNotNull())
    return fact.groupBy(F.col("dim_player_id").alias("player_id"),
                        F.col("dim_season").alias("season")).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.avg(F.col("m_pts").cast("double")).alias("pts_per_game"),
        F.avg(F.col("m_reb").cast("double")).alias("reb_per_game"),
        F.avg(F.col("m_ast").cast("double")).alias("ast_per_game"),
        F.avg(F.col("m_minutes").cast("double")).alias("minutes_per_game"))


def points_quantiles_query(spark, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per season (rank error far
    below 1%), computed with mergeable per-partition summaries."""
    fact = fact_table(_wh(spark, data_dir)).where(F.col("m_pts").isNotNull())
    q = F.percentile_approx("m_pts", [0.5, 0.9], 10000)
    return (fact.groupBy(F.col("dim_season").alias("season"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("season", "n_rows", F.col("_q")[0].cast("int").alias("p50_pts"),
                    F.col("_q")[1].cast("int").alias("p90_pts")))


def team_records(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins and losses per team and season from decided games."""
    decided = games.where(F.col("home_team_wins").isNotNull())
    sides = decided.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 (F.col("home_team_wins") == 1).alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"),
                 (F.col("home_team_wins") == 0).alias("won")))))
    rec = sides.groupBy("team_id", "season").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
    abbrev = teams.select("team_id", "abbreviation").dropDuplicates(["team_id"])
    return (rec.join(abbrev, "team_id", "left")
            .select("team_id", "season", "abbreviation", "wins", "losses",
                    (F.col("wins") / (F.col("wins") + F.col("losses"))).cast("double")
                    .alias("win_pct")))


def team_records_query(spark, data_dir: str) -> DataFrame:
    """Wins, losses and win share per team and season."""
    wh = _wh(spark, data_dir)
    return team_records(wh.raw("games"), wh.raw("teams"))


def score_reconciliation_query(spark, data_dir: str) -> DataFrame:
    """Games whose published score differs from the deduplicated box score.

    Points are summed per (game, team) before the join, so the join moves
    one row per team and game instead of one per box-score line.
    """
    wh = _wh(spark, data_dir)
    team_pts = (dedup_details(wh.raw("game_details"))
                .groupBy("game_id", "team_id")
                .agg(F.sum(F.coalesce(F.col("pts"), F.lit(0))).alias("pts")))
    games = wh.raw("games").where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    j = games.join(team_pts, "game_id", "left")
    out = j.groupBy("game_id", "pts_home", "pts_away").agg(
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("pts"))),
                   F.lit(0)).cast("bigint").alias("box_home_pts"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("visitor_team_id"), F.col("pts"))),
                   F.lit(0)).cast("bigint").alias("box_away_pts"))
    return (out.where((F.col("box_home_pts") != F.col("pts_home"))
                      | (F.col("box_away_pts") != F.col("pts_away")))
            .select("game_id", "pts_home", "box_home_pts", "pts_away", "box_away_pts"))


def comment_flags_query(spark, data_dir: str) -> DataFrame:
    """Did-not-play, did-not-dress and not-with-team flags of every box-score row."""
    details = _wh(spark, data_dir).raw("game_details").select(*GRAIN, "comment")
    return facts.marker_flags(details, "comment", COMMENT_MARKERS)


def clock_minutes_query(spark, data_dir: str) -> DataFrame:
    """Every distinct minutes text with its value in minutes."""
    texts = (_wh(spark, data_dir).raw("game_details").select("min")
             .where(F.col("min").isNotNull()).distinct())
    return texts.select("min", clock_minutes(F.col("min")).alias("minutes"))


# -- property graph ------------------------------------------------------------

PLAYS_IN_PROPS = ("STRUCT<start_position: STRING, pts: INT, team_id: BIGINT,"
                  " team_abbreviation: STRING>")
PAIR_PROPS = "STRUCT<num_games: BIGINT, subject_points: BIGINT, object_points: BIGINT>"
GAME_PROPS = "STRUCT<pts_home: INT, pts_away: INT, winning_team: BIGINT>"
PLAYER_PROPS = ("STRUCT<player_name: STRING, number_of_games: BIGINT, total_points: BIGINT,"
                " teams: ARRAY<BIGINT>>")


def game_vertices(games: DataFrame) -> DataFrame:
    """One game vertex per game: scores and winning team."""
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id"))
    return graph.vertices(games, F.col("game_id"), "game",
                          {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"),
                           "winning_team": winner})


def player_vertices(details: DataFrame) -> DataFrame:
    """Aggregated over the raw rows, repeats included."""
    agg = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"))
    return graph.vertices(agg, F.col("player_id"), "player",
                          {c: F.col(c) for c in ["player_name", "number_of_games",
                                                 "total_points", "teams"]})


def team_vertices(teams: DataFrame) -> DataFrame:
    """One team vertex per team_id."""
    one = facts.deduplicate(teams, ["team_id"])
    return graph.vertices(one, F.col("team_id"), "team",
                          {"abbreviation": F.col("abbreviation"),
                           "nickname": F.col("nickname"), "city": F.col("city"),
                           "arena": F.col("arena"), "year_founded": F.col("yearfounded")})


def player_game_rows(details: DataFrame) -> DataFrame:
    """One whole box-score row per (player, game)."""
    return facts.deduplicate(details, ["player_id", "game_id"])


def plays_in_edges(details: DataFrame) -> DataFrame:
    """One plays_in edge per (player, game)."""
    rows = player_game_rows(details)
    return graph.edges(rows, F.col("player_id"), "player", F.col("game_id"), "game",
                       "plays_in",
                       {c: F.col(c) for c in ["start_position", "pts", "team_id",
                                              "team_abbreviation"]})


def player_pair_edges(details: DataFrame) -> DataFrame:
    """shares_team / plays_against edges between two players of a game."""
    rows = player_game_rows(details).select("game_id", "player_id", "player_name",
                                            "team_abbreviation", "pts")
    pairs = graph.cooccurrence_pairs(rows, "game_id", "player_id",
                                     F.col("a.player_name") != F.col("b.player_name"))
    edge_type = F.when(F.col("a.team_abbreviation") == F.col("b.team_abbreviation"),
                       F.lit("shares_team")).otherwise(F.lit("plays_against"))
    agg = (pairs.groupBy(F.col("a.player_id").alias("subject"),
                         F.col("b.player_id").alias("object"), edge_type.alias("edge_type"))
           .agg(F.count(F.lit(1)).alias("num_games"),
                F.sum("a.pts").alias("subject_points"),
                F.sum("b.pts").alias("object_points")))
    return graph.edges(agg, F.col("subject"), "player", F.col("object"), "player",
                       F.col("edge_type"),
                       {c: F.col(c) for c in ["num_games", "subject_points", "object_points"]})


def plays_on_edges(details: DataFrame, games: DataFrame) -> DataFrame:
    """One plays_on edge per (player, team): seasons and games together."""
    rows = details.select("player_id", "team_id", "game_id").join(
        games.select("game_id", "season"), "game_id", "inner")
    agg = rows.groupBy("player_id", "team_id").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("game_id").alias("num_games"))
    return graph.edges(agg, F.col("player_id"), "player", F.col("team_id"), "team",
                       "plays_on",
                       {c: F.col(c) for c in ["first_season", "last_season", "num_games"]})


def all_vertices(wh: Warehouse) -> DataFrame:
    """Game, player and team vertices in one table."""
    return graph.union_all([game_vertices(wh.raw("games")),
                            player_vertices(wh.raw("game_details")),
                            team_vertices(wh.raw("teams"))])


def all_edges(wh: Warehouse) -> DataFrame:
    """plays_in, player-pair and plays_on edges in one table."""
    details = wh.raw("game_details")
    return graph.union_all([plays_in_edges(details), player_pair_edges(details),
                            plays_on_edges(details, wh.raw("games"))])


def vertex_violations(v: DataFrame) -> DataFrame:
    """What the vertex key and type domain reject."""
    return checks.constraint_violations(v, "vertices", ["identifier", "type"],
                                        {"type": VERTEX_TYPES})


def edge_violations(e: DataFrame, v: DataFrame) -> DataFrame:
    """What the edge key, type domain and vertex references reject."""
    keyed = checks.constraint_violations(e, "edges", graph.EDGE_KEY,
                                         {"edge_type": EDGE_TYPES})
    dangling = checks.dangling_references(
        e, "edges", graph.EDGE_KEY,
        [(["subject_identifier", "subject_type"], v, ["identifier", "type"]),
         (["object_identifier", "object_type"], v, ["identifier", "type"])])
    return keyed.unionByName(dangling)


def vertices_table(wh: Warehouse) -> DataFrame:
    """The vertex table, built once per input and then read back."""
    return write_vertices(wh)


def edges_table(wh: Warehouse) -> DataFrame:
    """The edge table, built once per input and then read back."""
    return write_edges(wh)


def write_vertices(wh: Warehouse) -> DataFrame:
    """Write the vertex table and record what its key and domain reject."""
    v = wh.build(VERTICES_TABLE, lambda: all_vertices(wh))
    if not wh.exists("vertices_violations"):
        wh.write(vertex_violations(v), "vertices_violations")
    return v


def write_edges(wh: Warehouse) -> DataFrame:
    """Write the edge table (partitioned by edge type) and record what its
    key, domain and vertex references reject."""
    e = wh.build(EDGES_TABLE, lambda: all_edges(wh), "edge_type")
    if not wh.exists("edges_violations"):
        wh.write(edge_violations(e, vertices_table(wh)), "edges_violations")
    return e


def vertices_assemble_query(spark, data_dir: str) -> DataFrame:
    """The vertex table, checked and written."""
    return write_vertices(_wh(spark, data_dir))


def edges_assemble_query(spark, data_dir: str) -> DataFrame:
    """The edge table, checked and written."""
    return write_edges(_wh(spark, data_dir)).select(*graph.EDGE_COLUMNS)


def graph_violations_query(spark, data_dir: str) -> DataFrame:
    """Key, domain and dangling-end findings on the graph tables."""
    wh = _wh(spark, data_dir)
    v, e = vertices_table(wh), edges_table(wh)
    return vertex_violations(v).unionByName(edge_violations(e, v))


def game_vertices_query(spark, data_dir: str) -> DataFrame:
    """Game vertices."""
    return game_vertices(_wh(spark, data_dir).raw("games"))


def player_vertices_query(spark, data_dir: str) -> DataFrame:
    """Player vertices."""
    return player_vertices(_wh(spark, data_dir).raw("game_details"))


def team_vertices_query(spark, data_dir: str) -> DataFrame:
    """Team vertices."""
    return team_vertices(_wh(spark, data_dir).raw("teams"))


def plays_in_edges_query(spark, data_dir: str) -> DataFrame:
    """plays_in edges."""
    return plays_in_edges(_wh(spark, data_dir).raw("game_details"))


def player_pair_edges_query(spark, data_dir: str) -> DataFrame:
    """shares_team and plays_against edges."""
    return player_pair_edges(_wh(spark, data_dir).raw("game_details"))


def plays_on_edges_query(spark, data_dir: str) -> DataFrame:
    """plays_on edges."""
    wh = _wh(spark, data_dir)
    return plays_on_edges(wh.raw("game_details"), wh.raw("games"))


def _edges_of(wh: Warehouse, edge_type: str) -> DataFrame:
    return edges_table(wh).where(F.col("edge_type") == edge_type)


def _vertices_of(wh: Warehouse, vertex_type: str) -> DataFrame:
    return vertices_table(wh).where(F.col("type") == vertex_type)


def game_performance_query(spark, data_dir: str) -> DataFrame:
    """player vertex -[plays_in]-> game vertex, with the edge's box score."""
    wh = _wh(spark, data_dir)
    e = (_edges_of(wh, "plays_in")
         .where((F.col("subject_type") == "player") & (F.col("object_type") == "game"))
         .select("subject_identifier", "object_identifier",
                 graph.parse_properties("properties", PLAYS_IN_PROPS).alias("p")))
    players = _vertices_of(wh, "player").select(
        F.col("identifier").alias("subject_identifier"),
        graph.parse_properties("properties", PLAYER_PROPS)["player_name"].alias("player_name"))
    games = _vertices_of(wh, "game").select(
        F.col("identifier").alias("object_identifier"),
        graph.parse_properties("properties", GAME_PROPS)["winning_team"].alias("winning_team"))
    j = e.join(players, "subject_identifier").join(games, "object_identifier")
    return j.select(F.col("subject_identifier").cast("bigint").alias("player_id"),
                    F.col("object_identifier").cast("bigint").alias("game_id"),
                    "player_name", F.col("p.team_id").alias("team_id"),
                    F.col("p.pts").alias("pts"),
                    (F.col("p.team_id") == F.col("winning_team")).alias("won"))


def head_to_head_query(spark, data_dir: str) -> DataFrame:
    """Each plays_against edge seen from both ends, with both names."""
    wh = _wh(spark, data_dir)
    e = _edges_of(wh, "plays_against").select(
        F.col("subject_identifier").cast("bigint").alias("s"),
        F.col("object_identifier").cast("bigint").alias("o"),
        graph.parse_properties("properties", PAIR_PROPS).alias("p"))
    both = e.select(F.inline(F.array(
        F.struct(F.col("s").alias("player_id"), F.col("o").alias("opponent_id"),
                 F.col("p.num_games").alias("num_games"),
                 F.col("p.subject_points").alias("player_points"),
                 F.col("p.object_points").alias("opponent_points")),
        F.struct(F.col("o").alias("player_id"), F.col("s").alias("opponent_id"),
                 F.col("p.num_games").alias("num_games"),
                 F.col("p.object_points").alias("player_points"),
                 F.col("p.subject_points").alias("opponent_points")))))
    names = _vertices_of(wh, "player").select(
        F.col("identifier").cast("bigint").alias("id"),
        graph.parse_properties("properties", PLAYER_PROPS)["player_name"].alias("name"))
    out = (both.join(names.withColumnRenamed("id", "player_id")
                     .withColumnRenamed("name", "player_name"), "player_id", "left")
           .join(names.withColumnRenamed("id", "opponent_id")
                 .withColumnRenamed("name", "opponent_name"), "opponent_id", "left"))
    return out.select("player_id", "opponent_id", "player_name", "opponent_name",
                      "num_games", "player_points", "opponent_points")


def teammate_counts_query(spark, data_dir: str) -> DataFrame:
    """Distinct teammates and opponents per player.  Each unordered pair has
    at most one edge of each type, so counting edge ends is exact."""
    e = player_pair_edges(_wh(spark, data_dir).raw("game_details"))
    ends = e.select(F.inline(F.array(
        F.struct(F.col("subject_identifier").alias("id"), F.col("edge_type").alias("t")),
        F.struct(F.col("object_identifier").alias("id"), F.col("edge_type").alias("t")))))
    return ends.groupBy(F.col("id").cast("bigint").alias("player_id")).agg(
        F.count_if(F.col("t") == "shares_team").alias("teammates"),
        F.count_if(F.col("t") == "plays_against").alias("opponents"))


def teammate_links(details: DataFrame) -> DataFrame:
    """One link from each player of a team in a game to one of its players.

    They connect whom the pairs of teammates connect.  Namesakes are no pair,
    so a team known by a single name in a game links nobody; with a second
    name, all its players hang together.
    """
    rows = player_game_rows(details).where(F.col("team_abbreviation").isNotNull())
    hubs = (rows.groupBy("game_id", "team_abbreviation")
            .agg(F.min("player_id").alias("dst"), F.min("player_name").alias("_a"),
                 F.max("player_name").alias("_b"))
            .where(F.col("_a") != F.col("_b")).drop("_a", "_b"))
    return (rows.where(F.col("player_name").isNotNull()).join(hubs, ["game_id", "team_abbreviation"])
            .where(F.col("player_id") != F.col("dst"))
            .select(F.col("player_id").alias("src"), "dst").distinct())


def player_team_history(details: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Runs of consecutive seasons in which a player belonged to a team."""
    seasons = (details.select("player_id", "team_id", "game_id").distinct()
               .join(games.select("game_id", "season").distinct(), "game_id")
               .groupBy("player_id", "team_id", "season").agg(F.count_distinct("game_id").alias("games")))
    place = F.row_number().over(Window.partitionBy("player_id", "team_id").orderBy("season"))
    runs = (seasons.withColumn("run", F.col("season") - place).groupBy("player_id", "team_id", "run")
            .agg(F.min("season").alias("start_season"), F.max("season").alias("end_season"),
                 F.sum("games").alias("num_games")))
    names = details.groupBy("player_id").agg(F.max("player_name").alias("player_name"))
    teams = teams.groupBy("team_id").agg(F.max("abbreviation").alias("team_abbreviation"))
    return (runs.join(names, "player_id").join(teams, "team_id", "left")
            .select("player_id", "player_name", "team_id", "team_abbreviation",
                    F.col("start_season").cast("int"), F.col("end_season").cast("int"), "num_games"))


def player_team_history_query(spark, data_dir: str) -> DataFrame:
    """Which players belonged to which team, from season to season."""
    wh = _wh(spark, data_dir)
    return player_team_history(wh.raw("game_details"), wh.raw("games"), wh.raw("teams"))


def teammate_components_query(spark, data_dir: str) -> DataFrame:
    """Smallest player id reachable over shares_team edges, per player."""
    wh = _wh(spark, data_dir)
    checkpoint_dir(spark)
    details = wh.raw("game_details")
    ids = player_vertices(details).select(F.col("identifier").cast("bigint").alias("id"))
    labels = graph.connected_components(ids, teammate_links(details), lambda df: df.checkpoint(eager=True))
    return labels.select(F.col("id").alias("player_id"), F.col("label").alias("component_id"))
