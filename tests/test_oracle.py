"""Every job with reference SQL against DuckDB, on the small and the odd data sets."""

from __future__ import annotations

import pytest

from ratingkit.plans import data, duplicates, models, profiling, rankings, splits
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    (data.rating_view, data.RATING_VIEW_SQL),
    (data.rating_times, data.RATING_TIMES_SQL),
    (data.enriched_ratings, data.ENRICHED_RATINGS_SQL),
    (data.unmatched_ratings, data.UNMATCHED_RATINGS_SQL),
    (data.repeated_ratings_report, data.REPEATED_RATINGS_REPORT_SQL),
    (data.rating_quarantine_report, data.RATING_QUARANTINE_REPORT_SQL),
    (data.ingest_rating_lines, data.INGEST_RATING_LINES_SQL),
    (data.rating_line_quarantine, data.RATING_LINE_QUARANTINE_SQL),
    (data.ingest_title_lines, data.INGEST_TITLE_LINES_SQL),
    (data.title_line_quarantine, data.TITLE_LINE_QUARANTINE_SQL),
    (data.catalog_upsert, data.CATALOG_UPSERT_SQL),
    (data.rating_log_append, data.RATING_LOG_APPEND_SQL),
    (data.latest_rating_per_pair, data.LATEST_RATING_PER_PAIR_SQL),
    (duplicates.merge_duplicate_items, duplicates.MERGE_DUPLICATE_ITEMS_SQL),
    (duplicates.canonical_ratings, duplicates.CANONICAL_RATINGS_SQL),
    (splits.three_way_split, splits.THREE_WAY_SPLIT_SQL),
    (splits.stratified_split, splits.STRATIFIED_SPLIT_SQL),
    (splits.stratified_split_by_time, splits.STRATIFIED_SPLIT_BY_TIME_SQL),
    (splits.cold_start_repair, splits.COLD_START_REPAIR_SQL),
    (splits.inner_cold_start_repair, splits.INNER_COLD_START_REPAIR_SQL),
    (splits.holdout_keys_in_train, splits.HOLDOUT_KEYS_IN_TRAIN_SQL),
    (splits.split_summary, splits.SPLIT_SUMMARY_SQL),
    (profiling.count_distinct_keys, profiling.COUNT_DISTINCT_KEYS_SQL),
    (profiling.ratings_per_item, profiling.RATINGS_PER_ITEM_SQL),
    (profiling.ratings_per_user, profiling.RATINGS_PER_USER_SQL),
    (profiling.item_rating_stats, profiling.ITEM_RATING_STATS_SQL),
    (profiling.distinct_item_titles, profiling.DISTINCT_ITEM_TITLES_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.item_popularity_histogram, profiling.ITEM_POPULARITY_HISTOGRAM_SQL),
    (profiling.user_activity_histogram, profiling.USER_ACTIVITY_HISTOGRAM_SQL),
    (profiling.item_effect_histogram, profiling.ITEM_EFFECT_HISTOGRAM_SQL),
    (profiling.user_mean_histogram, profiling.USER_MEAN_HISTOGRAM_SQL),
    (profiling.filter_table_size, profiling.FILTER_TABLE_SIZE_SQL),
    (profiling.genre_rating_intervals, profiling.GENRE_RATING_INTERVALS_SQL),
    (profiling.genre_rating_intervals_all, profiling.GENRE_RATING_INTERVALS_ALL_SQL),
    (profiling.rank_by_mean, profiling.RANK_BY_MEAN_SQL),
    (profiling.genre_count_by_year, profiling.GENRE_COUNT_BY_YEAR_SQL),
    (profiling.daily_mean_rating, profiling.DAILY_MEAN_RATING_SQL),
    (models.global_mean, models.GLOBAL_MEAN_SQL),
    (models.mean_baseline, models.MEAN_BASELINE_SQL),
    (models.item_effect, models.ITEM_EFFECT_SQL),
    (models.user_effect, models.USER_EFFECT_SQL),
    (models.regularized_item_effect, models.REGULARIZED_ITEM_EFFECT_SQL),
    (models.regularized_user_effect, models.REGULARIZED_USER_EFFECT_SQL),
    (models.day_effect, models.DAY_EFFECT_SQL),
    (models.day_effect_unshrunk, models.DAY_EFFECT_UNSHRUNK_SQL),
    (models.genre_effect_gated, models.GENRE_EFFECT_GATED_SQL),
    (models.genre_effect_unshrunk, models.GENRE_EFFECT_UNSHRUNK_SQL),
    (models.predict_ratings, models.PREDICT_RATINGS_SQL),
    (models.predict_item_user, models.PREDICT_ITEM_USER_SQL),
    (models.rmse_four_effects, models.RMSE_SQL),
    (models.rmse_by_genre, models.RMSE_BY_GENRE_SQL),
    (models.rmse_by_item_support, models.RMSE_BY_ITEM_SUPPORT_SQL),
    (models.rmse_by_user_support, models.RMSE_BY_USER_SUPPORT_SQL),
    (models.tune_lambda_item_user, models.TUNE_LAMBDA_ITEM_USER_SQL),
    (models.tune_se_cutoff, models.TUNE_SE_CUTOFF_SQL),
    (models.tune_lambda_full, models.TUNE_LAMBDA_FULL_SQL),
    (models.argmin_param, models.ARGMIN_PARAM_SQL),
    (models.effects_by_penalty, models.EFFECTS_BY_PENALTY_SQL),
    (models.model_leaderboard, models.MODEL_LEADERBOARD_SQL),
    (models.final_validation, models.FINAL_VALIDATION_SQL),
    (models.final_validation_dev_users, models.FINAL_VALIDATION_DEV_USERS_SQL),
    (rankings.best_worst_items, rankings.BEST_WORST_ITEMS_SQL),
    (rankings.best_worst_items_counts, rankings.BEST_WORST_ITEMS_COUNTS_SQL),
    (rankings.best_worst_items_regularized, rankings.BEST_WORST_ITEMS_REGULARIZED_SQL),
    (rankings.shrinkage_comparison, rankings.SHRINKAGE_COMPARISON_SQL),
    (rankings.top_items_per_genre, rankings.TOP_ITEMS_PER_GENRE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)
