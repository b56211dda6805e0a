"""Lasting tables: each delivered file is applied once, whatever the number of runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ratingkit.plans import data, deliveries
from ratingkit.sources.tables import read_table
from tests.conftest import data_dir


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _counts_one_by_one(spark, root):
    """Apply the files one after another in plain Python."""
    log = {tuple(r) for r in data.rating_view(spark, root).select(*data.RATING_COLUMNS).collect()}
    best = {}
    for user, item, rating, ts in log:
        best[user, item] = max(best.get((user, item), (-(10**18),)), (ts, False, 0.0, rating))
    lines = read_table(spark, root, "rating_lines").groupBy("source").agg(F.min("arrived_at").alias("a")).collect()
    kept = data.ingest_rating_lines(spark, root).collect()
    counts = {}
    for source in [r["source"] for r in sorted(lines, key=lambda r: (r["a"], r["source"]))]:
        before, size = dict(best), len(log)
        for r in (r for r in kept if r["source"] == source):
            log.add((r["user_id"], r["item_id"], r["rating"], r["ts"]))
            pair, new = (r["user_id"], r["item_id"]), (r["ts"], True, r["arrived_at"].timestamp(), r["rating"])
            best[pair] = max(best.get(pair, new), new)
        changed = sum(p not in before or (before[p][0], before[p][3]) != (b[0], b[3]) for p, b in best.items())
        counts[source] = (len(log) - size, changed)
    return counts


def test_files_are_applied_once_and_tables_match_a_full_rebuild(spark):
    full = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="ratingkit-deliveries-")
    first, tables = f"{base}/first", f"{base}/tables"
    firsts = read_table(spark, full, "rating_lines").groupBy("source").agg(F.min("arrived_at").alias("a"))
    early = [r["source"] for r in firsts.orderBy("a", "source").limit(4).collect()]
    for name in ("ratings", "titles", "title_lines", "rating_lines"):
        rows = read_table(spark, full, name)
        rows = rows.where(F.col("source").isin(early)) if name == "rating_lines" else rows
        rows.write.parquet(f"{first}/{name}.parquet")

    assert deliveries.apply_deliveries(spark, first, tables).count() == len(early)
    report = deliveries.apply_deliveries(spark, full, tables)
    assert {r["source"]: (r["n_added"], r["n_changed"]) for r in report.collect()} == _counts_one_by_one(spark, full)
    assert report.agg(F.sum("n_rejected")).first()[0] == data.rating_line_quarantine(spark, full).count()

    held = {n: deliveries._read(spark, tables, n).count() for n in deliveries.SCHEMAS}
    deliveries.apply_deliveries(spark, full, tables)
    assert {n: deliveries._read(spark, tables, n).count() for n in deliveries.SCHEMAS} == held
    assert _same(deliveries.current_log(spark, tables), data.rating_log_append(spark, full))
    assert _same(deliveries.current_ratings(spark, tables), data.latest_rating_per_pair(spark, full))
    assert _same(deliveries.current_catalog(spark, full, tables), data.catalog_upsert(spark, full))
