"""Per-user train/validation split of the ratings.

For a user with ``n`` ratings exactly ``ceil(fraction * n)`` rows are labelled
``val`` and the rest ``train`` (the product is taken in double precision).
Which rows is decided by ranking the user's rows by the MD5 of
``seed|user|game`` (the game breaks ties), so the choice depends only on the
seed and the keys: it repeats on every rerun and every partitioning, and one
user's choice never depends on another user's rows.  Spark's ``randomSplit``
and ``sampleBy`` are not used because their counts are not exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
VAL = "val"
# Share of each user's ratings held out for validation.
VALIDATION_FRACTION = 0.2
# Seed of the split order.
SPLIT_SEED = 42


def split_order_key(seed: int, user: str = "user_id", item: str = "game"):
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(user), F.col(item)))


def holdout_split(
    ratings: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SPLIT_SEED,
    user: str = "user_id",
    item: str = "game",
) -> DataFrame:
    """Add a ``dataset`` column with ``train`` or ``val`` to every rating.

    The windows are partitioned by user, which the rating windows upstream
    already require, so the split adds no shuffle.
    """
    by_user = Window.partitionBy(user)
    ordered = by_user.orderBy(split_order_key(seed, user, item), F.col(item))
    rank = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(by_user)
    n_val = F.ceil(F.lit(float(fraction)) * n.cast("double"))
    dataset = F.when(rank <= n - n_val, F.lit(TRAIN)).otherwise(F.lit(VAL))
    return ratings.withColumn("dataset", dataset)


def split_ranks(ratings: DataFrame, seed: int = SPLIT_SEED, user: str = "user_id", item: str = "game") -> DataFrame:
    """Each rating's 1-based position in its user's seeded order, with the
    user's rating count.  Columns: user, item, split_rank, n_ratings."""
    by_user = Window.partitionBy(user)
    ordered = by_user.orderBy(split_order_key(seed, user, item), F.col(item))
    return ratings.select(
        user,
        item,
        F.row_number().over(ordered).alias("split_rank"),
        F.count(F.lit(1)).over(by_user).alias("n_ratings"),
    )


def checked_split_label(c: str = "dataset"):
    """The split label, or a query failure for anything but ``train``/``val``.

    Used in a projection that downstream steps consume, so Catalyst cannot
    prune the check away.
    """
    label = F.col(c)
    return F.when(label.isin(TRAIN, VAL), label).otherwise(
        F.raise_error(F.concat(F.lit("invalid split label: "), F.coalesce(label, F.lit("NULL"))))
    )


def split_partition(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate training from validation rows as (user_index, game_index, rating).

    Labels are validated before filtering, so a bad label fails the job instead
    of silently vanishing.
    """
    checked = interactions.select("user_index", "game_index", "rating", checked_split_label().alias("dataset"))
    train = checked.where(F.col("dataset") == TRAIN).drop("dataset")
    val = checked.where(F.col("dataset") == VAL).drop("dataset")
    return train, val
