"""Jobs that use a stored model: scoring, evaluation, checks and storage.

Each ``run_*`` function takes a session and the folder holding the tables
(``user_params``, ``game_params``, ``model_info`` and, where needed,
``game_activity`` and ``score_requests``) and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB over views named after
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators import scoring, sgd
from ..operators.coverage import model_coverage
from ..operators.extension import fit_new_entities
from ..operators.factors import GAME, USER, initial_model
from ..operators.model_checks import validate_model_tables
from ..operators.outcomes import score_outcomes
from ..operators.ratings import active_ratings, pair_totals
from ..operators.titles import unmatched_request_titles
from ..sources import storage
from ..sources.tables import read_activity, read_requests, read_table
from .preparation import PREPARED_INTERACTIONS_SQL, split_ratings
from .reports import DEDUPLICATED_ACTIVITY_SQL

_PREPARED = f"WITH prepared AS ({PREPARED_INTERACTIONS_SQL})"

_PREDICTION = "(SELECT mean_rating FROM model_info) + u.bias + g.bias + list_dot_product(u.factors, g.factors)"

SCORED_REQUESTS_SQL = f"""
SELECT r.request_id, r.user_id, r.game,
       CASE WHEN u.user_id IS NOT NULL AND g.game IS NOT NULL THEN {_PREDICTION} ELSE -1.0 END AS score,
       (u.user_id IS NOT NULL AND g.game IS NOT NULL) AS known
FROM score_requests r
LEFT JOIN user_params u ON r.user_id = u.user_id
LEFT JOIN game_params g ON r.game = g.game
"""

_RESIDUALS = f"""
  SELECT p.user_id, p.game, p.rating, p.dataset,
         CASE WHEN u.user_id IS NOT NULL AND g.game IS NOT NULL THEN {_PREDICTION} END AS predicted
  FROM prepared p LEFT JOIN user_params u ON p.user_id = u.user_id LEFT JOIN game_params g ON p.game = g.game
"""

RESIDUALS_SQL = f"""{_PREPARED}, scored AS ({_RESIDUALS})
SELECT user_id, game, rating, predicted, rating - predicted AS error FROM scored
"""

ALL_RATINGS_ACCURACY_SQL = f"""{_PREPARED}, scored AS ({_RESIDUALS})
SELECT count(*) AS n_ratings, count(predicted) AS n_scored,
       avg((rating - predicted) * (rating - predicted)) AS mse,
       sqrt(avg((rating - predicted) * (rating - predicted))) AS rmse
FROM scored
"""

HOLDOUT_ACCURACY_SQL = f"""{_PREPARED}, scored AS ({_RESIDUALS})
SELECT dataset, count(*) AS n_ratings, count(predicted) AS n_scored,
       avg((rating - predicted) * (rating - predicted)) AS mse,
       sqrt(avg((rating - predicted) * (rating - predicted))) AS rmse
FROM scored GROUP BY dataset
"""

STORED_MODEL_SQL = """
SELECT 'user' AS side, user_id AS key, bias, factors,
       (SELECT mean_rating FROM model_info) AS mean_rating, (SELECT n_factors FROM model_info) AS n_factors
FROM user_params
UNION ALL
SELECT 'game', game, bias, factors, (SELECT mean_rating FROM model_info), (SELECT n_factors FROM model_info)
FROM game_params
"""

MODEL_PROBLEMS_SQL = """
WITH k AS (SELECT CASE WHEN count(DISTINCT n_factors) = 1 THEN min(n_factors) END AS n FROM model_info),
p AS (SELECT 'user' AS side, user_id AS key, bias, factors FROM user_params
      UNION ALL SELECT 'game', game, bias, factors FROM game_params),
problems AS (
  SELECT side, key, 'null_key' AS problem FROM p WHERE key IS NULL
  UNION ALL SELECT side, key, 'null_bias' FROM p WHERE bias IS NULL
  UNION ALL SELECT side, key, 'non_finite_bias' FROM p WHERE bias IS NOT NULL AND NOT isfinite(bias)
  UNION ALL SELECT side, key, 'wrong_length' FROM p, k
            WHERE factors IS NULL OR len(factors) IS DISTINCT FROM k.n
  UNION ALL SELECT side, key, 'non_finite_factor' FROM p
            WHERE list_bool_or(list_transform(factors, lambda x: x IS NULL OR NOT isfinite(x)))
  UNION ALL SELECT side, key, 'duplicate_key' FROM p WHERE key IS NOT NULL GROUP BY side, key HAVING count(*) > 1
  UNION ALL SELECT 'info', NULL, 'info_rows' FROM (SELECT count(*) AS c FROM model_info) WHERE c <> 1
  UNION ALL SELECT 'info', NULL, 'bad_mean' FROM model_info WHERE mean_rating IS NULL OR NOT isfinite(mean_rating))
SELECT DISTINCT side, key, problem FROM problems
"""

MODEL_COVERAGE_SQL = f"""
WITH u AS (SELECT DISTINCT user_id AS known_user FROM user_params WHERE user_id IS NOT NULL),
g AS (SELECT DISTINCT game AS known_game FROM game_params WHERE game IS NOT NULL),
active AS (
  SELECT CAST(received_at AS DATE) AS day,
         count(DISTINCT known_user) / nullif(count(DISTINCT user_id), 0) AS active_user_share,
         count(DISTINCT known_game) / nullif(count(DISTINCT game), 0) AS active_game_share
  FROM ({DEDUPLICATED_ACTIVITY_SQL}) LEFT JOIN u ON user_id = known_user LEFT JOIN g ON game = known_game
  GROUP BY 1),
asked AS (
  SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests,
         count(*) FILTER (WHERE known_user IS NOT NULL AND known_game IS NOT NULL) / count(*) AS request_share,
         count(DISTINCT known_user) / nullif(count(DISTINCT user_id), 0) AS requested_user_share,
         count(DISTINCT known_game) / nullif(count(DISTINCT game), 0) AS requested_game_share
  FROM score_requests LEFT JOIN u ON user_id = known_user LEFT JOIN g ON game = known_game
  WHERE requested_at IS NOT NULL GROUP BY 1)
SELECT asked.*, active_user_share, active_game_share FROM asked LEFT JOIN active USING (day)
"""

SCORE_OUTCOMES_SQL = f"""
WITH plays AS (
  SELECT user_id, game, logged_at FROM ({DEDUPLICATED_ACTIVITY_SQL})
  WHERE behavior = 'play' AND hours > 0 AND isfinite(hours) AND logged_at IS NOT NULL)
SELECT s.request_id, s.score, s.known,
       max(p.logged_at) FILTER (WHERE p.logged_at < r.requested_at) AS last_played_at,
       min(p.logged_at) FILTER (WHERE p.logged_at >= r.requested_at) AS next_played_at
FROM ({SCORED_REQUESTS_SQL}) s JOIN score_requests r USING (request_id)
LEFT JOIN plays p ON p.user_id = r.user_id AND p.game = r.game
GROUP BY s.request_id, s.score, s.known
"""

_BATCH = f"""{_PREPARED},
known AS (
  SELECT p.user_id, p.game, p.rating FROM prepared p
  WHERE p.user_id IN (SELECT user_id FROM user_params) AND p.game IN (SELECT game FROM game_params)),
first_game AS (SELECT user_id, min(game) AS game FROM known GROUP BY user_id),
first_user AS (SELECT min(user_id) AS user_id, game FROM first_game GROUP BY game),
batch AS (
  SELECT k.user_id, k.game, k.rating, u.bias AS b_u, g.bias AS b_g, u.factors AS p, g.factors AS q,
         k.rating - ({_PREDICTION}) AS e
  FROM first_user f JOIN known k ON k.user_id = f.user_id AND k.game = f.game
  JOIN user_params u ON u.user_id = k.user_id JOIN game_params g ON g.game = k.game)
"""

BIAS_STEP_SQL = f"""{_BATCH}
SELECT user_id, game, e AS error,
       b_u + 0.005 * (e - 0.02 * b_u) AS user_bias,
       b_g + 0.005 * (e - 0.02 * b_g) AS game_bias
FROM batch
"""

FACTOR_STEP_SQL = f"""{_BATCH},
grads AS (
  SELECT user_id, game, p, q,
         list_transform(list_zip(p, q), lambda t: e * t[2] - 0.02 * t[1]) AS gp,
         list_transform(list_zip(p, q), lambda t: e * t[1] - 0.02 * t[2]) AS gq
  FROM batch)
SELECT user_id, game,
       list_transform(p, lambda x, i: x + 0.006 *
           list_sum(list_transform(gp[1:i], lambda y, j: y * pow(0.9, i - j)))) AS user_factors,
       list_transform(q, lambda x, i: x + 0.006 *
           list_sum(list_transform(gq[1:i], lambda y, j: y * pow(0.9, i - j)))) AS game_factors
FROM grads
"""


def _model(spark: SparkSession, data_dir: str):
    users = read_table(spark, data_dir, "user_params")
    games = read_table(spark, data_dir, "game_params")
    info = read_table(spark, data_dir, "model_info")
    return users, games, info


def run_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the stored model and write the scores table."""
    users, games, info = _model(spark, data_dir)
    mean = scoring.model_info_scalars(info).mean_rating
    path = workspace.job_path(spark, "scores")
    scoring.score_requests(read_requests(spark, data_dir), users, games, mean).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _prepared_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    users, games, info = _model(spark, data_dir)
    mean = scoring.model_info_scalars(info).mean_rating
    ratings = split_ratings(read_activity(spark, data_dir))
    return scoring.residuals(ratings, users, games, mean, keep=("dataset",))


def run_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared_residuals(spark, data_dir).drop("dataset")


def run_evaluate_model_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.accuracy(_prepared_residuals(spark, data_dir))


def run_evaluate_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.accuracy(_prepared_residuals(spark, data_dir), "dataset")


def run_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model's three tables and load them back as one keyed table."""
    users, games, info = _model(spark, data_dir)
    root = workspace.data_set_path(spark, "model-store", data_dir)
    storage.write_model(users, games, info, root)
    users2, games2, info2 = storage.read_model(spark, root)
    meta = scoring.model_info_scalars(info2)
    both = users2.select(F.lit("user").alias("side"), F.col("user_id").alias("key"), "bias", "factors").unionByName(
        games2.select(F.lit("game").alias("side"), F.col("game").alias("key"), "bias", "factors")
    )
    return both.select(
        "*", F.lit(meta.mean_rating).alias("mean_rating"), F.lit(meta.n_factors).cast("int").alias("n_factors")
    )


def run_validate_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_model_tables(*_model(spark, data_dir))


def run_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    users, games, _ = _model(spark, data_dir)
    return model_coverage(read_activity(spark, data_dir), read_requests(spark, data_dir), users, games)


def run_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each requested user had played before, and went on to play."""
    users, games, info = _model(spark, data_dir)
    mean = scoring.model_info_scalars(info).mean_rating
    return score_outcomes(read_requests(spark, data_dir), read_activity(spark, data_dir), users, games, mean)


def extend_model(ratings: DataFrame, users: DataFrame, games: DataFrame, info: DataFrame, root: str) -> DataFrame:
    """Fit the users and games of ``ratings`` that the model lacks, store the saved and the new
    parameters as one model at ``root``, and return the new ones."""
    meta = scoring.model_info_scalars(info)
    added = workspace.materialize(fit_new_entities(ratings, users, games, meta.mean_rating, meta.n_factors), "new-parameters")
    new = lambda side, key: added.where(F.col("side") == side).select(F.col("key").alias(key), "bias", "factors")
    storage.write_model(users.unionByName(new(USER, "user_id")), games.unionByName(new(GAME, "game")), info, root)
    return added


def run_extend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = active_ratings(pair_totals(read_activity(spark, data_dir)))
    return extend_model(ratings, *_model(spark, data_dir), workspace.job_path(spark, "extend-model", "model"))


def run_unmatched_request_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_request_titles(read_requests(spark, data_dir), read_table(spark, data_dir, "game_params"))


def run_init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_model(split_ratings(read_activity(spark, data_dir)))


def _batch(spark: SparkSession, data_dir: str):
    users, games, info = _model(spark, data_dir)
    mean = scoring.model_info_scalars(info).mean_rating
    batch = sgd.conflict_free_batch(split_ratings(read_activity(spark, data_dir)), users, games)
    return batch, users, games, mean


def run_sgd_bias_step(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, users, games, mean = _batch(spark, data_dir)
    return sgd.bias_step(batch, users, games, mean)


def run_sgd_factor_step(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, users, games, mean = _batch(spark, data_dir)
    settings = sgd.SgdSettings()
    return sgd.factor_step(batch, users, games, mean, settings.learning_rate(0), settings)
