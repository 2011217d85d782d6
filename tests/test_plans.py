"""Physical-plan properties that matter at scale: pushdown, pruning, shuffles,
and no pairwise joins."""

import contextlib
import io
import os

import pytest

from ludorank import workspace
from ludorank.operators.engagement import game_engagement_summary
from ludorank.operators.ratings import pair_totals
from ludorank.plans import dataset, models, preparation, reports
from ludorank.sources.tables import read_activity


def plan_text(df):
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE_JOBS = [
    reports.run_valid_play_records,
    reports.run_deduplicate_activity,
    reports.run_pair_totals,
    reports.run_implicit_ratings,
    reports.run_user_activity_summary,
    reports.run_game_engagement_summary,
    reports.run_late_activity_share,
    reports.run_approx_distinct_players,
    reports.run_approx_hours_quantiles,
    reports.run_clean_titles,
    dataset.run_holdout_split,
    dataset.run_dataset_stats,
    dataset.run_rating_histogram,
    dataset.run_user_item_counts,
    dataset.run_split_ranks,
    models.run_residuals,
    models.run_evaluate_holdout_rmse,
    models.run_validate_model_tables,
    models.run_unmatched_request_titles,
    models.run_init_factors,
    models.run_sgd_bias_step,
    models.run_sgd_factor_step,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_pairwise_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(pair_totals(read_activity(spark, small_dir)))
    for pushed in ("EqualTo(behavior,play)", "GreaterThan(hours,0.0)", "LessThan(hours,Infinity)",
                   "IsNotNull(user_id)", "IsNotNull(game)"):
        assert pushed in plan
    assert "ReadSchema: struct<activity_id:bigint,user_id:string,game:string,behavior:string,hours:double>" in plan


def test_per_user_steps_share_one_shuffle(spark, small_dir):
    """Pair totals take two shuffles (record level, pair level); every per-user
    window of the rating and split steps reuses a single shuffle by user."""
    plan = plan_text(preparation.split_ratings(read_activity(spark, small_dir)))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 3
    assert any(line.startswith("Arguments: hashpartitioning(user_id#") and "game" not in line for line in exchanges)


def test_aggregations_are_partial_first(spark, small_dir):
    plan = plan_text(game_engagement_summary(read_activity(spark, small_dir)))
    assert plan.count("partial_") >= 3


def test_a_rerun_replaces_the_stored_output(spark, small_dir, medium_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(workspace, "shared_root", lambda _: scratch_dir)  # without what other tests stored
    first, other = models.run_model_store(spark, small_dir).collect(), models.run_model_store(spark, medium_dir)
    again = models.run_model_store(spark, small_dir)
    assert sorted(again.collect()) == sorted(first)
    assert other.count() != len(first)
    folders = {os.path.dirname(os.path.dirname(f)) for df in (again, other) for f in df.inputFiles()}
    assert len(folders) == 2
    everything = {os.path.basename(p) for p in os.listdir(os.path.dirname(next(iter(folders)).removeprefix("file://")))}
    assert everything == {os.path.basename(f) for f in folders}
