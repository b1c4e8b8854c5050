"""Predictive jobs: an actor's next-year quality class, and the home win of
a game from both teams' records before it.

Features are built with DataFrame expressions and windows; the models are
Spark ML logistic regressions, trained by distributed aggregation.  Each
job scores held-out rows it did not train on and reports the held-out
accuracy next to the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.tiers import CLASS_DOMAIN
from dimfold.plans import actors
from dimfold.sources.warehouse import Warehouse

HOLDOUT_BUCKETS = 5  # one game in five (by id hash) is held out


def _attach(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (a broadcast of
    exactly one row)."""
    return rows.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _class_rank(col: str):
    """star 3, good 2, average 1, bad 0."""
    expr = F.lit(None).cast("double")
    for rank, label in enumerate(reversed(CLASS_DOMAIN)):
        expr = F.when(F.col(col) == label, F.lit(float(rank))).otherwise(expr)
    return expr


def _rated(films: Column) -> Column:
    return F.size(F.filter(films, lambda f: f["rating"].isNotNull()))


def _mean_rating(films: Column) -> Column:
    """Mean over the films that have a rating; 0 if none has."""
    total = F.aggregate(films, F.lit(0.0),
                        lambda acc, f: acc + F.coalesce(f["rating"].cast("double"), F.lit(0.0)))
    return total / F.greatest(_rated(films), F.lit(1))


def actor_features(snapshots: DataFrame) -> DataFrame:
    """Per actor and year: history size and spread, recent and overall mean
    rating, activity and the current class, all read from the snapshot."""
    films = F.col("films")
    n = F.size(films)
    mean_all = _mean_rating(films)
    last_year = F.array_max(F.transform(films, lambda f: f["year"]))
    last_films = F.filter(films, lambda f: f["year"] == last_year)
    mean_last = F.when(_rated(last_films) > 0, _mean_rating(last_films)).otherwise(mean_all)
    return snapshots.select(
        "actorid", "current_year", "quality_class",
        n.cast("double").alias("n_films"),
        F.size(F.array_distinct(F.transform(films, lambda f: f["year"]))).cast("double")
        .alias("n_years"),
        mean_all.alias("mean_rating"),
        mean_last.alias("last_year_rating"),
        (F.col("current_year") - last_year).cast("double").alias("years_idle"),
        F.col("is_active").cast("double").alias("active"),
        _class_rank("quality_class").alias("class_rank"))


ACTOR_FEATURES = ["n_films", "n_years", "mean_rating", "last_year_rating", "years_idle",
                  "active", "class_rank"]


def _classifier(features, label_col: str, max_iter: int = 50) -> Pipeline:
    """Label indexing, feature vector and multinomial logistic regression."""
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    return Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter,
                           regParam=0.01, family="multinomial"),
    ])


def actor_next_year_class(wh: Warehouse, last_year: int = actors.END) -> DataFrame:
    """Train on years before ``last_year - 1``, measure accuracy on the
    year ``last_year - 1`` (labelled by ``last_year``), and predict the
    class after ``last_year`` for every actor of that snapshot.

    ``unchanged_class_accuracy`` is what repeating the last class scores."""
    snaps = actors.backfill_table(wh)
    feats = actor_features(snaps)
    nxt = snaps.select("actorid", (F.col("current_year") - 1).alias("current_year"),
                       F.col("quality_class").alias("next_class"))
    labelled = feats.join(nxt, ["actorid", "current_year"], "inner")
    train = labelled.where(F.col("current_year") < last_year - 1)
    test = labelled.where(F.col("current_year") == last_year - 1)
    model = _classifier(ACTOR_FEATURES, "next_class").fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_next_class",
                            labels=labels)
    scored_test = to_text.transform(model.transform(test))
    accuracy = scored_test.agg(F.avg((F.col("predicted_next_class") == F.col("next_class"))
                                     .cast("double")).alias("heldout_accuracy"),
                               F.avg(F.col("quality_class").eqNullSafe(F.col("next_class"))
                                     .cast("double")).alias("unchanged_class_accuracy"))
    latest = to_text.transform(model.transform(feats.where(F.col("current_year") == last_year)))
    return (_attach(latest, accuracy)
            .select("actorid", "current_year", "quality_class", "predicted_next_class",
                    F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
                    "heldout_accuracy", "unchanged_class_accuracy"))


def actor_next_year_class_query(spark, data_dir: str) -> DataFrame:
    """Predicted next-year class of every actor of the latest snapshot."""
    return actor_next_year_class(Warehouse(spark, data_dir, reads=("actor_films",)))


def team_form(games: DataFrame) -> DataFrame:
    """Each decided game with both teams' wins and games earlier that season."""
    decided = games.where(F.col("home_team_wins").isNotNull())
    sides = decided.select("game_id", "season", "game_date_est", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 (F.col("home_team_wins") == 1).cast("int").alias("won")),
        F.struct(F.lit("visitor").alias("side"), F.col("visitor_team_id").alias("team_id"),
                 (F.col("home_team_wins") == 0).cast("int").alias("won")))))
    before = (Window.partitionBy("team_id", "season").orderBy("game_date_est", "game_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    form = sides.select("game_id", "side",
                        F.coalesce(F.sum("won").over(before), F.lit(0))
                        .cast("double").alias("wins"),
                        F.count(F.lit(1)).over(before).cast("double").alias("played"))
    pct = F.when(F.col("played") > 0, F.col("wins") / F.col("played")).otherwise(F.lit(0.5))
    form = form.withColumn("pct", pct)
    h = form.where(F.col("side") == "home").select(
        "game_id", F.col("wins").alias("home_prior_wins"),
        F.col("played").alias("home_prior_games"),
        F.col("pct").alias("home_prior_pct"))
    v = form.where(F.col("side") == "visitor").select(
        "game_id", F.col("wins").alias("visitor_prior_wins"),
        F.col("played").alias("visitor_prior_games"), F.col("pct").alias("visitor_prior_pct"))
    return (decided.select("game_id", "season", "home_team_id", "visitor_team_id",
                           "home_team_wins")
            .join(h, "game_id").join(v, "game_id")
            .withColumn("pct_diff", F.col("home_prior_pct") - F.col("visitor_prior_pct")))


GAME_FEATURES = ["home_prior_pct", "visitor_prior_pct", "pct_diff", "home_prior_games",
                 "visitor_prior_games"]


def game_outcome(wh: Warehouse) -> DataFrame:
    """Fit on four games in five (by id hash) and score the fifth.
    ``home_always_accuracy`` is what always naming the home team scores."""
    data = team_form(wh.raw("games")).withColumn(
        "label", F.col("home_team_wins").cast("string"))
    held = F.pmod(F.xxhash64("game_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    model = _classifier(GAME_FEATURES, "label").fit(data.where(~held))
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="_pred", labels=labels)
    scored = to_text.transform(model.transform(data.where(held)))
    win_idx = labels.index("1") if "1" in labels else 0
    out = scored.select(
        "game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins",
        *GAME_FEATURES,
        F.col("_pred").cast("int").alias("predicted_home_team_wins"),
        vector_to_array(F.col("probability"))[win_idx].alias("probability_home_win"))
    accuracy = out.agg(F.avg((F.col("predicted_home_team_wins") == F.col("home_team_wins"))
                             .cast("double")).alias("heldout_accuracy"),
                       F.avg(F.col("home_team_wins").cast("double")).alias("home_always_accuracy"))
    return _attach(out, accuracy)


def game_outcome_query(spark, data_dir: str) -> DataFrame:
    """Held-out games with the predicted home win and its probability."""
    return game_outcome(Warehouse(spark, data_dir, reads=("games",)))
