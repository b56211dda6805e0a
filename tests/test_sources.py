"""Parsing of delivered rating lines, catalog lines and '::' text files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ratingkit.plans.data import ingest_rating_lines_frame, upsert_catalog
from ratingkit.sources.lines import (
    parse_rating_lines,
    parse_title_lines,
    read_item_text,
    read_rating_text,
)

T0 = dt.datetime(2010, 11, 1, tzinfo=dt.UTC)

# Made-up delivery lines covering each way a line can be malformed.
RATING_LINES = [
    (1, "r-00.dat", 1, "7::10::4.5::86400"),
    (2, "r-00.dat", 2, " 8 :: 11 :: 3 :: 86401 "),
    (3, "r-00.dat", 3, "\ufeff9::12::2.5::86402"),
    (4, "r-00.dat", 4, "10::13::4::86403\r\r"),
    (5, "r-00.dat", 5, ""),
    (6, "r-00.dat", 6, "user::item::rating::timestamp"),
    (7, "r-00.dat", 7, "11,14,4,86404"),
    (8, "r-00.dat", 8, "12::15::4"),
    (9, "r-00.dat", 9, "12::15::4::86405::extra"),
    (10, "r-00.dat", 10, "13::16::3,5::86406"),
    (11, "r-00.dat", 11, "14::17::NaN::86407"),
    (12, "r-00.dat", 12, "15::18::7::86408"),
    (13, "r-00.dat", 13, "16::19::4.25::86409"),
    (14, "r-00.dat", 14, "-17::20::1::86410"),
    (15, "r-00.dat", 15, "18::21::0.5::99999999999999999999"),
    (16, "r-00.dat.retry", 1, "7::10::4.5::86400"),
]


def _lines(spark):
    rows = [(i, s, n, v, T0 + dt.timedelta(hours=i)) for i, s, n, v in RATING_LINES]
    return spark.createDataFrame(rows, "line_id bigint, source string, line_no bigint, value string, arrived_at timestamp")


def test_rating_line_acceptance(spark):
    parsed = {r["line_id"]: r for r in parse_rating_lines(_lines(spark)).collect()}
    accepted = {i for i, r in parsed.items() if r["reason"] is None}
    assert accepted == {1, 2, 3, 4, 14, 16}
    assert parsed[2]["user_id"] == 8 and parsed[2]["ts"] == 86401
    assert parsed[3]["user_id"] == 9
    assert parsed[4]["ts"] == 86403
    assert parsed[14]["user_id"] == -17
    assert parsed[5]["reason"] == "empty"
    assert parsed[8]["reason"] == "field_count" and parsed[9]["reason"] == "field_count"
    assert parsed[12]["reason"] == "rating_scale" and parsed[13]["reason"] == "rating_scale"
    assert parsed[15]["reason"] == "ts"


def test_redelivered_copy_keeps_earliest_arrival(spark):
    out = ingest_rating_lines_frame(_lines(spark))
    kept = {r["line_id"] for r in out.collect()}
    assert 1 in kept and 16 not in kept
    assert out.count() == 5


TITLE_LINES = [
    (1, "c-a.dat", 1, "2::Short"),
    (2, "c-a.dat", 2, "3::x::y::z"),
    (3, "c-a.dat", 3, "bad::t::g"),
    (4, "c-a.dat", 4, "12.0::Selken (2007)::Crime"),
    (5, "c-a.dat", 5, "\ufeff5::Bom (2008)::Western"),
    (6, "c-a.dat", 6, " 6 ::Lo (2009)::Horror\r"),
    (7, "c-a.dat", 7, ""),
    (8, "c-a.dat", 8, "7::::"),
    (9, "c-b.dat", 1, "2::Short, The::Drama"),
]


def _titles(spark):
    return spark.createDataFrame(TITLE_LINES, "line_id bigint, source string, line_no bigint, value string")


def test_title_line_three_field_rule(spark):
    got = {r["line_id"]: (r["item_id"], r["title"], r["genres"]) for r in parse_title_lines(_titles(spark)).collect()}
    assert got[1] == (2, "Short", "")
    assert got[2] == (3, "x", "y::z")
    assert got[3] == (None, "t", "g")
    assert got[4] == (12, "Selken (2007)", "Crime")
    assert got[5][0] is None
    assert got[6] == (6, "Lo (2009)", "Horror\r")
    assert got[7] == (None, "", "")
    assert got[8] == (7, "", "")


def test_catalog_upsert_last_line_wins(spark):
    titles = spark.createDataFrame(
        [(2, "Old", "Comedy"), (99, "Kept", None)], "item_id bigint, title string, genres string"
    )
    merged = {r["item_id"]: (r["title"], r["genres"]) for r in upsert_catalog(titles, parse_title_lines(_titles(spark))).collect()}
    assert merged[2] == ("Short, The", "Drama")
    assert merged[99] == ("Kept", None)
    assert merged[3] == ("x", "y::z")
    assert None not in merged


def test_text_readers(spark):
    folder = tempfile.mkdtemp(prefix="ratingkit-text-")
    ratings = os.path.join(folder, "ratings.dat")
    items = os.path.join(folder, "movies.dat")
    with open(ratings, "w") as f:
        f.write("1::10::4.5::86400\n2::10::3::86399\n")
    with open(items, "w") as f:
        f.write('1::"Quoted" Title, The (1995)::A|B\n2::Short\n3::x::y::z\nbad::t::g\n')
    got = sorted(tuple(r) for r in read_rating_text(spark, ratings).collect())
    assert got == [(1, 10, 4.5, 86400), (2, 10, 3.0, 86399)]
    its = {r["title"]: (r["item_id"], r["genres"]) for r in read_item_text(spark, items).collect()}
    assert its['"Quoted" Title, The (1995)'] == (1, "A|B")
    assert its["Short"] == (2, "")
    assert its["x"] == (3, "y::z")
    assert its["t"] == (None, "g")


def test_utc_day_ignores_session_time_zone(spark):
    from ratingkit.functions.columns import utc_day

    df = spark.createDataFrame([(86399,), (86400,), (-1,), (0,)], "ts bigint")
    days = [r[0] for r in df.select(utc_day("ts")).collect()]
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31), dt.date(1970, 1, 1)]
    assert df.select(F.year(utc_day("ts"))).first()[0] == 1970
