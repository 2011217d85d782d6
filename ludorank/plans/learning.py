"""Does a trained model beat the simplest baseline on held-out ratings?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scoring import model_info_scalars, residuals
from ..sources import storage


def holdout_comparison(spark: SparkSession, interactions: DataFrame, model_root: str) -> DataFrame:
    """One row: n_train, n_val, baseline_rmse (predicting the mean training
    rating for every validation rating) and model_rmse (the stored model's
    validation RMSE).  The training mean is read as a scalar first; the rest
    is one aggregate over the scored interactions."""
    users, games, info = storage.read_model(spark, model_root)
    mean = model_info_scalars(info).mean_rating
    is_train = F.col("dataset") == "train"
    is_val = F.col("dataset") == "val"
    train_mean = interactions.where(is_train).agg(F.avg("rating")).collect()[0][0]
    scored = residuals(interactions, users, games, mean, keep=("dataset",))
    base_err = F.col("rating") - F.lit(train_mean)
    return scored.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_val).alias("n_val"),
        F.sqrt(F.avg(F.when(is_val, base_err * base_err))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.when(is_val, F.col("error") * F.col("error")))).alias("model_rmse"),
    )
