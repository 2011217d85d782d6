"""Title normalisation and matching of misspelt scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clean_text


def clean_titles(activity: DataFrame) -> DataFrame:
    """Each distinct non-null title with its cleaned form: game, clean_game."""
    return (
        activity.where(F.col("game").isNotNull())
        .select("game")
        .distinct()
        .select("game", clean_text("game").alias("clean_game"))
    )


def unmatched_request_titles(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Requests whose title is not a model title but whose cleaned form is.

    The model titles are grouped by cleaned form once (catalog-sized, never
    per request); requests without an exact match are then joined to that
    table on their own cleaned form.  Columns: request_id, game, candidates
    (distinct model titles, ascending).
    """
    titles = games.select("game").where(F.col("game").isNotNull())
    by_clean = titles.groupBy(clean_text("game").alias("clean_game")).agg(
        F.array_sort(F.collect_set("game")).alias("candidates")
    )
    unmatched = requests.where(F.col("game").isNotNull()).select("request_id", "game").join(titles, "game", "left_anti")
    return unmatched.join(by_clean, clean_text(unmatched["game"]) == by_clean["clean_game"]).select(
        "request_id", "game", "candidates"
    )
