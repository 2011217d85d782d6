"""The nightly refresh: prepare the log, train a model, score pending requests.

Each stage starts only after the previous one has written its outputs; a
failing stage raises and leaves the later stages unrun.  The scores use the
model this run stored, read back from storage, so they are exactly what a
later scoring job would produce from the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import workspace
from ..operators.scoring import model_info_scalars, score_requests
from ..sources import storage
from ..sources.tables import read_activity, read_requests
from .preparation import PreparationSettings, run_preparation
from .training import TrainingSettings, fit


def nightly_refresh(
    spark: SparkSession,
    activity: DataFrame,
    requests: DataFrame,
    output_root: str,
    preparation: PreparationSettings = PreparationSettings(),
    settings: TrainingSettings = TrainingSettings(),
) -> str:
    """Run the three stages into ``output_root`` and return the scores' path."""
    root = output_root.rstrip("/")
    prepared = run_preparation(spark, activity, f"{root}/prepared", preparation)
    interactions = storage.read_interactions(spark, prepared.interactions)
    stats = storage.read_stats(spark, prepared.stats)
    result = fit(spark, interactions, stats, f"{root}/training", settings)
    users, games, info = storage.read_model(spark, result.model_root)
    mean = model_info_scalars(info).mean_rating
    scores_path = f"{root}/scores"
    score_requests(requests, users, games, mean).write.mode("overwrite").parquet(scores_path)
    return scores_path


def run_nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly refresh over ``data_dir``'s log and requests; returns the scores."""
    path = nightly_refresh(
        spark, read_activity(spark, data_dir), read_requests(spark, data_dir), workspace.job_path(spark, "nightly")
    )
    return spark.read.parquet(path)
