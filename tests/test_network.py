"""Measures of the teammate network and player strengths against dense numpy
versions, on the small tables with repeated rows and missing values."""

import collections

import numpy as np
import pyarrow.parquet as pq
import pytest

from dimfold.operators import network


class Games:
    """Dense matrices over all players: games shared, meetings and wins."""

    def __init__(self, data_dir):
        rows = pq.read_table(f"{data_dir}/game_details.parquet").to_pylist()
        self.ids = sorted({r["player_id"] for r in rows})
        at = {p: i for i, p in enumerate(self.ids)}
        n = len(self.ids)
        teams, results, shared = collections.defaultdict(set), collections.defaultdict(dict), collections.defaultdict(set)
        for r in rows:
            teams[r["game_id"], r["team_abbreviation"]].add((r["player_id"], r["player_name"]))
            if r["pts"] is not None:
                of = results[r["game_id"]]
                key = r["team_id"], r["player_id"]
                of[key] = max(r["pts"], of.get(key, r["pts"]))
        for (game, _), members in teams.items():
            for a, one in members:
                for b, other in members:
                    if a != b and one != other:
                        shared[at[a], at[b]].add(game)
        self.weight = np.zeros((n, n))
        for cell, games in shared.items():
            self.weight[cell] = len(games)
        self.met, self.won = np.zeros((n, n)), np.zeros((n, n))
        for of in results.values():
            for (team, a), points in of.items():
                for (other_team, b), others in of.items():
                    if a != b and team != other_team:
                        self.met[at[a], at[b]] += 1
                        self.won[at[a], at[b]] += (points > others) + (points == others) / 2


@pytest.fixture(scope="module")
def games(odd_dir):
    return Games(odd_dir)


def test_networks_without_links(spark):
    def stored(df):
        return df.checkpoint()

    ids = spark.range(4)
    none = spark.createDataFrame([], "src long, dst long, weight long")
    assert [r.score for r in network.importance(ids, none, stored).collect()] == [0.25] * 4
    assert network.importance(ids.limit(0), none, stored).count() == 0
    assert network.triangles(none).count() == 0
    assert {r.reached for r in network.reach(ids, none, 2, stored).collect()} == {0}
