"""Releasing a new model only if it beats the one in use.

Models are stored apart from each other and never changed.  Which one is current is the last
entry of a small list of releases that is only ever added to, so readers see one whole model at
any time, and a run that fails before its end changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.expressions import is_finite
from ..operators.scoring import model_info_scalars, with_prediction
from ..sources import storage
from ..sources.tables import read_activity, read_table
from .preparation import run_preparation
from .training import TrainingSettings, fit

Model = tuple[DataFrame, DataFrame, DataFrame]

_RELEASES = "number long, model_root string"


def _last_release(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        last = spark.read.schema(_RELEASES).parquet(f"{root}/releases").agg(F.max(F.struct("number", "model_root"))).first()[0]
    except AnalysisException:
        last = None
    return tuple(last) if last else (0, None)


def release(spark: SparkSession, model_root: str, root: str) -> None:
    """Make the model stored at ``model_root`` the current one of ``root``."""
    number, _ = _last_release(spark, root)
    spark.createDataFrame([(number + 1, model_root)], _RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def current_model(spark: SparkSession, root: str) -> Model:
    """Users, games and metadata of the model released last."""
    _, model_root = _last_release(spark, root)
    if model_root is None:
        raise LookupError(f"no model was released in {root}")
    return storage.read_model(spark, model_root)


def compare_models(ratings: DataFrame, saved: Model, new: Model) -> tuple[int, float | None, float | None]:
    """Number of ``ratings`` that the saved model can predict, and both models' root mean
    squared errors over them; None where it is not finite or there are none."""
    scored = ratings.select("user_id", "game", "rating")
    for name, (users, games, info) in (("saved", saved), ("new", new)):
        predicted = with_prediction(scored, users, games, model_info_scalars(info).mean_rating, name)
        scored = predicted.where("_known").select(*scored.columns, name)
    errors = {name: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(name), F.lit(2.0)))) for name in ("saved", "new")}
    return tuple(scored.agg(F.count(F.lit(1)), *(F.when(is_finite(e), e) for e in errors.values())).first())


def promote(spark: SparkSession, interactions: DataFrame, stats: DataFrame, saved: Model, root: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Train a model on ``interactions`` and release it in ``root`` if it predicts the
    validation ratings better than ``saved``, which is current until then.

    ``root`` is a new folder.  Only ratings whose user and game the saved model has are compared.
    The comparison is stored, too.  Columns: model, n_ratings, rmse, is_current.
    """
    storage.write_model(*saved, f"{root}/saved")
    release(spark, f"{root}/saved", root)
    saved = storage.read_model(spark, f"{root}/saved")
    trained = fit(spark, interactions, stats, f"{root}/run", settings).model_root
    n, before, after = compare_models(interactions.where("dataset = 'val'"), saved, storage.read_model(spark, trained))
    better = after is not None and (before is None or after < before)
    rows = [("saved", n, before, not better), ("new", n, after, better)]
    table = spark.createDataFrame(rows, "model string, n_ratings long, rmse double, is_current boolean")
    table.coalesce(1).write.parquet(f"{root}/comparison")
    if better:
        release(spark, trained, root)
    return spark.read.parquet(f"{root}/comparison")


def run_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the log, train on it and release the model if it beats the saved one."""
    root = workspace.job_path(spark, "promote-model")
    prepared = run_preparation(spark, read_activity(spark, data_dir), f"{root}/prepared")
    saved = tuple(read_table(spark, data_dir, name) for name in ("user_params", "game_params", "model_info"))
    return promote(spark, storage.read_interactions(spark, prepared.interactions), storage.read_stats(spark, prepared.stats), saved, f"{root}/models")
