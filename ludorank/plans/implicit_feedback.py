"""A model in which users are also described by which games they played (SVD++).

Biases, game factors ``q`` and user factors ``p`` are those of :mod:`ludorank.plans.training`.  Every
game has a second vector ``y`` besides; a user's vector is ``z = p + share`` with
``share = sum(y) / sqrt(n)`` over the ``n`` games of the user's training ratings (Koren,
*Factorization Meets the Neighborhood*, KDD 2008).  So even a user with few ratings gets a sensible vector.

Changing the second vectors of all of a user's games after every rating would tie all users together.
Updates are grouped by user instead:

* During an epoch a user's share learns after each rating as ``p`` does, with the same rate and
  penalty.  It is a second part of the user's vector and stays in the user's task.
* After the epoch, a share's change is handed back to the second vectors of the user's games, evenly.
  A game takes the mean of what its users hand back, so that a game with millions of
  users learns as steadily as one with few.  Both directions are plain aggregations over the ratings.

Parameters stored after an epoch hold ``z`` as the user's factors, so everything that reads a
model works unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators.factors import USER
from ..sources import storage
from ..sources.tables import read_activity
from .preparation import run_preparation
from .training import STATE_SCHEMA, FitResult, RunPaths, TrainingSettings, fit, run_epoch

_SHARES = "u int, share array<double>"
_SECOND = "i int, second array<double>"


def _by_entry(total, vector: str, size: int) -> Column:
    """``total`` of each entry of a vector over the rows of a group."""
    return F.array(*(total(F.col(vector)[k]) for k in range(size)))


def _combined(left: str | Column, right: str | Column, sign: int = 1) -> Column:
    return F.zip_with(left, right, lambda a, b: a + sign * b)


def _shares_path(paths: RunPaths, epoch: int) -> str:
    return f"{paths.root}/shares/epoch={epoch}"


def _second_path(paths: RunPaths, epoch: int) -> str:
    return f"{paths.root}/second-vectors/epoch={epoch}"


def user_shares(played: DataFrame, second: DataFrame, size: int) -> DataFrame:
    """Each user's ``share``: the sum of its games' second vectors over the root of their number."""
    sums = played.join(second, "i").groupBy("u").agg(_by_entry(F.sum, "second", size).alias("total"), F.sqrt(F.count("*")).alias("root"))
    return sums.select("u", F.transform("total", lambda x: x / F.col("root")).alias("share"))


def handed_back(played: DataFrame, second: DataFrame, changes: DataFrame, size: int) -> DataFrame:
    """Second vectors after the shares changed by ``change`` (one row per user, with ``n`` games)."""
    per_game = changes.select("u", F.transform("change", lambda x: x / F.sqrt("n")).alias("change"))
    means = played.join(per_game, "u").groupBy("i").agg(_by_entry(F.avg, "change", size).alias("change"))
    return second.join(means, "i", "left").select("i", F.coalesce(_combined("second", "change"), "second").alias("second"))


def shared_epoch(spark: SparkSession, state: DataFrame, paths: RunPaths, epoch: int, mean: float, lr: float, settings: TrainingSettings) -> None:
    """Visit every training rating once, then let games learn from their users' shares."""
    size, nothing = settings.n_factors, F.array_repeat(F.lit(0.0), settings.n_factors)
    played = spark.read.parquet(paths.blocked).select("u", "i")
    if epoch:
        shares, second = spark.read.schema(_SHARES).parquet(_shares_path(paths, epoch - 1)), spark.read.schema(_SECOND).parquet(_second_path(paths, epoch - 1))
    else:
        shares, second = spark.createDataFrame([], _SHARES), spark.read.parquet(paths.games).select(F.col("game_index").alias("i"), nothing.alias("second"))
    is_user = F.col("side") == USER
    known = shares.select(F.lit(USER).alias("side"), F.col("u").alias("idx"), "share")
    share = F.coalesce("share", nothing)
    parted = state.join(known, ["side", "idx"], "left").withColumn("factors", F.when(is_user, F.concat(_combined("factors", share, -1), share)).otherwise(F.col("factors")))
    inner = RunPaths(f"{paths.root}/parted", paths.inputs)
    run_epoch(spark, parted.select(*STATE_SCHEMA.names), inner, epoch, mean, lr, settings)

    after = spark.read.schema(STATE_SCHEMA).parquet(inner.state(epoch)).join(known, ["side", "idx"], "left")
    changes = after.where(is_user & (F.col("n") > 0)).select(F.col("idx").alias("u"), "n", _combined(F.slice("factors", size + 1, size), share, -1).alias("change"))
    handed_back(played, second, changes, size).write.mode("overwrite").parquet(_second_path(paths, epoch))
    user_shares(played, spark.read.schema(_SECOND).parquet(_second_path(paths, epoch)), size).write.mode("overwrite").parquet(_shares_path(paths, epoch))
    renewed = spark.read.schema(_SHARES).parquet(_shares_path(paths, epoch)).select(F.lit(USER).alias("side"), F.col("u").alias("idx"), "share")
    whole = after.drop("share").join(renewed, ["side", "idx"], "left")
    whole = whole.withColumn("factors", F.when(is_user, _combined(F.slice("factors", 1, size), share)).otherwise(F.col("factors")))
    whole.select(*STATE_SCHEMA.names).write.mode("overwrite").parquet(paths.state(epoch))


def fit_implicit(spark: SparkSession, interactions: DataFrame, stats: DataFrame, root: str, settings: TrainingSettings = TrainingSettings(), resume: bool = False) -> FitResult:
    """Train and store the model as :func:`~ludorank.plans.training.fit` does, and each game's
    second vector (game, second) as ``second`` beside the model's other tables."""
    result = fit(spark, interactions, stats, root, settings, resume=resume, one_epoch=shared_epoch)
    best = result.best_epoch if settings.keep == "best" else None
    stored = result.history.agg(F.max("epoch")).first()[0] if best is None else best
    paths = RunPaths(root)
    names = spark.read.parquet(paths.games).withColumnRenamed("game_index", "i")
    spark.read.schema(_SECOND).parquet(_second_path(paths, stored)).join(names, "i").select("game", "second").write.mode("overwrite").parquet(f"{paths.model}/second")
    return result


def run_implicit_feedback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the log, train the model that also learns from what was played, and return its epochs."""
    root = workspace.job_path(spark, "implicit-feedback-model")
    prepared = run_preparation(spark, read_activity(spark, data_dir), f"{root}/prepared")
    return fit_implicit(spark, storage.read_interactions(spark, prepared.interactions), storage.read_stats(spark, prepared.stats), f"{root}/run").history
