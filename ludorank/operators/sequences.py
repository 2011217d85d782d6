"""The orders in which players commonly take up games.

Sequences grow by one game a round.  A player takes up a game once, so they follow a sequence
exactly if they follow it without its last game and without its first one.  A round
therefore joins each player's common sequences that overlap in all but those two games, and
counts the players of each longer one.  Sequences that few players follow are left out before
the next round, and so is everything that would contain them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace
from .outcomes import plays_with_time

LEAST_PLAYERS = 5
#: A sequence needs this percentage of all players.
LEAST_PERCENT = 1


def _numbered(found: DataFrame) -> DataFrame:
    """The table stored once with an ``id`` per row."""
    return workspace.materialize(found.withColumn("id", F.monotonically_increasing_id()), "sequences")


def play_sequences(activity: DataFrame, least_players: int = LEAST_PLAYERS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Sequences of two or more games that enough players took up in this order.

    Other games may lie between; games first played at the same time have no order.
    Columns: titles, n_players, share (of all players) and next_share (of those who follow
    the sequence without its last game).
    """
    taken_up = workspace.materialize(plays_with_time(activity).groupBy("user_id", "game").agg(F.min("logged_at").alias("at")), "taken-up")
    players = taken_up.agg(F.count_distinct("user_id")).first()[0]
    enough = F.col("n_players") >= max(least_players, -(-players * least_percent // 100))

    games = taken_up.groupBy("game").agg(F.count(F.lit(1)).alias("n_players")).where(enough)
    shorter = _numbered(games.select(F.array("game").alias("titles"), "n_players"))
    firsts = taken_up.join(shorter.select(F.col("titles")[0].alias("game"), F.col("id").alias("head")), "game").select("user_id", "head", "at")
    longer = firsts.join(firsts.select("user_id", F.col("head").alias("tail"), F.col("at").alias("then")), "user_id").where("at < then").select("user_id", "head", "tail")
    found = []
    while True:
        # ``head`` is a sequence without its last game, ``tail`` without its first.
        common = longer.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n_players")).where(enough)
        heads = shorter.select(F.col("id").alias("head"), "titles", F.col("n_players").alias("n_before"))
        tails = shorter.select(F.col("id").alias("tail"), F.element_at("titles", -1).alias("next"))
        shorter = _numbered(common.join(heads, "head").join(tails, "tail").select("head", "tail", F.array_append("titles", F.col("next")).alias("titles"), "n_players", "n_before"))
        found.append(shorter.select("titles", "n_players", (F.col("n_players") / F.lit(players)).alias("share"), (F.col("n_players") / F.col("n_before")).alias("next_share")))
        if shorter.isEmpty():
            return reduce(DataFrame.union, found)
        followed = workspace.materialize(longer.join(shorter.select("head", "tail", "id"), ["head", "tail"]), "followed")
        starts = followed.select("user_id", F.col("tail").alias("shared"), F.col("id").alias("head"))
        longer = starts.join(followed.select("user_id", F.col("head").alias("shared"), F.col("id").alias("tail")), ["user_id", "shared"]).select("user_id", "head", "tail")
