"""Plan shape: no Python in the hot path, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from ratingkit.plans import data, models, profiling, rankings, splits
from tests.conftest import data_dir

JOBS = [
    data.rating_view,
    data.ingest_rating_lines,
    splits.three_way_split,
    profiling.genre_rating_intervals_all,
    profiling.daily_mean_rating,
    models.predict_ratings,
    models.tune_lambda_full,
    models.final_validation,
    rankings.top_items_per_genre,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_split_filter_prunes_partitions(spark):
    df = splits.train_rows(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "train" in text


def test_scan_reads_only_needed_columns(spark):
    df = profiling.ratings_per_user(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint>" in text or "struct<user_id:bigint>" in text


PAIR_FREE_JOBS = [
    data.enriched_ratings,
    data.unmatched_ratings,
    data.catalog_upsert,
    data.latest_rating_per_pair,
    data.rating_log_append,
    data.rating_quarantine_report,
    splits.three_way_split,
    splits.cold_start_repair,
    splits.inner_cold_start_repair,
    splits.holdout_keys_in_train,
    profiling.filter_table_size,
    profiling.rating_trend_loess,
    models.mean_baseline,
    models.user_effect,
    models.predict_ratings,
    models.rmse_by_item_support,
    models.effects_by_penalty,
    models.final_validation,
    rankings.best_worst_items_counts,
    rankings.top_items_per_genre,
]


@pytest.mark.parametrize("job", PAIR_FREE_JOBS, ids=[j.__name__ for j in PAIR_FREE_JOBS])
def test_no_cartesian_or_nested_loop_join(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_current_ratings_are_shuffled_once(spark):
    root = data_dir("sf0.001")
    current = data.merge_latest_ratings(data.rating_view(spark, root), data.ingest_rating_lines(spark, root))
    assert _plan(current).count("Exchange hashpartitioning") == 1
