"""Declared schemas of the raw tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.DecimalType(38, 0)

WEB_EVENTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_id", ID),
    T.StructField("device_id", ID),
    T.StructField("host", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

WEB_HITS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_id", ID),
    T.StructField("device_id", ID),
    T.StructField("host", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", ID),
    T.StructField("browser_type", T.StringType()),
    T.StructField("browser_version_major", T.IntegerType()),
    T.StructField("browser_version_minor", T.IntegerType()),
    T.StructField("browser_version_patch", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("os_type", T.StringType()),
    T.StructField("os_version_major", T.IntegerType()),
])

SEASON_STATS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("gp", T.IntegerType()),
    T.StructField("pts", T.FloatType()),
    T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType()),
])

FILM = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("filmid", T.StringType()),
])

PLAYER_TEXT_ATTRIBUTES = ["height", "college", "country", "draft_year",
                          "draft_round", "draft_number"]

PLAYERS = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PLAYER_TEXT_ATTRIBUTES]
    + [T.StructField("season_stats", T.ArrayType(SEASON_STATS)),
       T.StructField("scoring_class", T.StringType()),
       T.StructField("years_since_last_active", T.IntegerType()),
       T.StructField("is_active", T.BooleanType()),
       T.StructField("current_season", T.IntegerType())])

PLAYERS_SCD = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("scoring_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_season", T.IntegerType()),
    T.StructField("end_season", T.IntegerType()),
    T.StructField("current_season", T.IntegerType()),
])

PLAYERS_SCD_RECORDED = T.StructType([
    *PLAYERS_SCD.fields[:-1],
    T.StructField("recorded_version", T.IntegerType()),
    T.StructField("replaced_version", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
])

ACTORS = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("films", T.ArrayType(FILM)),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("current_year", T.IntegerType()),
])

ACTORS_HISTORY_SCD = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("current_year", T.IntegerType()),
])

USERS_CUMULATED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("dates_active", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])

USER_DEVICES_CUMULATED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("browser_type", T.StringType()),
    T.StructField("device_activity_datelist", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])

HOSTS_CUMULATED = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("host_activity_datelist", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])

ARRAY_METRICS = T.StructType([
    T.StructField("user_id", ID),
    T.StructField("month_start", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_array", T.ArrayType(T.FloatType())),
])

HOST_ACTIVITY_REDUCED = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("host", T.StringType()),
    T.StructField("hit_array", T.ArrayType(T.LongType())),
    T.StructField("unique_visitors", T.ArrayType(T.LongType())),
])

VERTICES = T.StructType([
    T.StructField("identifier", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StringType()),
])

EDGES = T.StructType([
    T.StructField("subject_identifier", T.StringType()),
    T.StructField("subject_type", T.StringType()),
    T.StructField("object_identifier", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("edge_type", T.StringType()),
    T.StructField("properties", T.StringType()),
])

# Month rows as left by the load of one day, kept per loaded day so that a
# stopped run of daily loads resumes at the next day.
ARRAY_METRICS_LOAD = T.StructType(ARRAY_METRICS.fields + [
    T.StructField("loaded_day", T.DateType())])

HOST_ACTIVITY_REDUCED_LOAD = T.StructType(HOST_ACTIVITY_REDUCED.fields + [
    T.StructField("loaded_day", T.DateType())])
