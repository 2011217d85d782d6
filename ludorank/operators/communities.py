"""Communities of games that share players, by label propagation.

Every game starts as its own community.  In each round all games join the community that most
of the games linked to them are in, until no game moves.  The graph has a few links per game, so a
round is one join and two small aggregations, whatever the size of the log.  Rounds handle numbers in order
of the titles instead of the titles themselves, as every round shuffles all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import workspace
from .indexing import dense_ids

MOST_ROUNDS = 20


def title_communities(similar: DataFrame, rounds: int = MOST_ROUNDS) -> DataFrame:
    """The community of every game in a list of similar games (``game``, ``other_game``).

    A link weighs 2 if both games list each other, else 1; a game's own community gets 1 more.
    On a tie a game stays where it is if it can, else the first name in code-point order wins.
    Columns: game, community, n_titles.  A community keeps its name when the game it is
    named after leaves it.
    """
    similar = workspace.materialize(similar.select("game", "other_game"), "similar")
    titles = similar.select("game").union(similar.select("other_game")).distinct()
    numbers = workspace.materialize(dense_ids(titles.withColumn("same", F.lit(0)), "game", "same", "number").select("game", "number"), "titles")
    number_of = lambda title: numbers.select(F.col("game").alias(title), F.col("number").alias(f"{title}_number"))
    listed = similar.join(number_of("game"), "game").join(number_of("other_game"), "other_game").select(F.col("game_number").alias("game"), F.col("other_game_number").alias("other_game"))
    both_ways = listed.union(listed.select("other_game", "game"))
    links = workspace.materialize(both_ways.groupBy("game", "other_game").agg(F.count(F.lit(1)).alias("weight")), "links")
    labels = links.select("game", F.col("game").alias("community")).distinct()
    for _ in range(rounds):
        others = links.join(labels.select(F.col("game").alias("other_game"), "community"), "other_game").select("game", "community", "weight", F.lit(True).alias("moves"))
        own = labels.select("game", "community", F.lit(1).cast("long").alias("weight"), F.lit(False).alias("moves"))
        votes = others.union(own).groupBy("game", "community").agg(F.sum("weight").alias("weight"), F.min("moves").alias("moves"))
        best = votes.groupBy("game").agg(F.min(F.struct((-F.col("weight")).alias("weight"), "moves", "community")).alias("best"))
        labels = workspace.materialize(best.select("game", "best.community", "best.moves"), "communities")
        if labels.where("moves").isEmpty():
            break
    sized = labels.select("game", "community", F.count(F.lit(1)).over(Window.partitionBy("community")).alias("n_titles"))
    named = sized.withColumnsRenamed({"game": "number", "community": "label"}).join(numbers, "number")
    return named.join(numbers.select(F.col("game").alias("community"), F.col("number").alias("label")), "label").select("game", "community", "n_titles")
