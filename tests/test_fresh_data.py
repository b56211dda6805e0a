"""Jobs notice new data, rank on exact values and reject malformed text."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from ratingkit.operators.effects import shrunk_mean
from ratingkit.plans import data, models, profiling, rankings, splits
from ratingkit.sources.lines import read_rating_text, with_item_fields
from tests.conftest import data_dir


def test_jobs_see_a_later_delivery(spark, tmp_path):
    root = str(tmp_path / "tables")
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/rating_lines.parquet")
    before, train = data.ingest_rating_lines(spark, root).count(), splits.train_rows(spark, root).count()
    later = lines.withColumns({"source": F.concat(F.lit("later-"), "source"), "line_id": F.col("line_id") + 10_000_000})
    spark.read.parquet(f"{root}/rating_lines.parquet").unionByName(later).coalesce(1).write.parquet(f"{tmp_path}/new")
    new = next((tmp_path / "new").glob("part-*.parquet"))
    shutil.copyfile(new, f"{root}/rating_lines.parquet")
    assert data.ingest_rating_lines(spark, root).count() == 2 * before

    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    more = ratings.withColumn("user_id", F.col("user_id") + 10_000_000)
    ratings.unionByName(more).coalesce(1).write.parquet(f"{tmp_path}/ratings")
    shutil.copyfile(next((tmp_path / "ratings").glob("part-*.parquet")), f"{root}/ratings.parquet")
    assert splits.train_rows(spark, root).count() > 1.9 * train
    assert models.global_mean(spark, root).first()["n"] == splits.train_rows(spark, root).count()


def test_rankings_separate_values_a_billionth_apart(spark):
    effects = spark.createDataFrame([(1, 0.5), (2, 0.5 + 1e-10), (3, 0.5)], "item_id long, b double")
    titles = spark.createDataFrame([(i, str(i)) for i in (1, 2, 3)], "item_id long, title string")
    rows = rankings.best_and_worst(effects, titles, k=3).filter("side = 'best'").orderBy("rank").collect()
    assert [r.item_id for r in rows] == [2, 1, 3]


def test_the_smaller_error_is_best(spark):
    sweep = spark.createDataFrame([(0.0, 0.8000000004), (1.0, 0.8000000001), (2.0, None)], "lam double, rmse double")
    assert [r.lam for r in models._mark_best(sweep, "lam").filter("is_best").collect()] == [1.0]


def test_equal_ratings_have_equal_effects(spark):
    ratings = [0.5, 3.5, 4.0, 2.5, 5.0, 1.0, 4.5]
    rows = [(i, r) for i in range(5) for r in ratings[i:] + ratings[:i]]
    sums = spark.createDataFrame(rows, "item long, rating double").repartition(3).groupBy("item")
    sums = sums.agg(F.sum("rating").alias("s"), F.count("*").alias("n"))
    assert sums.select(shrunk_mean(F.col("s"), F.col("n"), 3.512345678, 3.0)).distinct().count() == 1


@pytest.mark.parametrize("text", ["12.0000001", "12\n", "1e3", "x", ""])
def test_item_ids_must_be_whole(spark, text):
    rows = spark.createDataFrame([(f"{text}::t::g",), ("12.000::t::g",)], "value string")
    assert [r.item_id for r in with_item_fields(rows).collect()] == [None, 12]


def test_rating_files_leave_out_malformed_lines(spark, tmp_path):
    (tmp_path / "r.dat").write_text("7::10::4.5::86400\nabc::10::4.5::86400\n7::10::4.5::86400::1\n7::11::4.5::-1\n")
    assert sorted(tuple(r) for r in read_rating_text(spark, str(tmp_path)).collect()) == [(7, 10, 4.5, 86400), (7, 11, 4.5, -1)]


def test_genre_intervals_keep_popular_genres_only(spark):
    root = data_dir("sf0.001")
    every = {r.genres: r.n for r in profiling.genre_rating_intervals_all(spark, root).collect()}
    least = sorted(every.values())[len(every) // 2]
    found = {r.genres: r.n for r in profiling.genre_rating_intervals(spark, root, min_n=least).collect()}
    assert found and len(found) < len(every)
    assert found.keys() <= every.keys() and min(found.values()) >= least
