"""Column functions on edge cases (inputs made up for the tests)."""

import colorsys
import os
import random

import pytest
from pyspark.sql import functions as F

from reelframe.functions import columns as fc


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("date,year", [("1995-10-30", 1995), ("22", 22), ("1", 1),
                                       ("abcd", None), ("", None), (None, None), ("19x5", None)])
def test_release_year(spark, date, year):
    assert one(spark, fc.release_year, date) == year


@pytest.mark.parametrize("path", ["/abc.jpg", "/a.b.png", "/noext", "/.hid", "/d.x/f", "abc.jpg",
                                  "/x..png", "/a.v2.png", "/", "/.a.png"])
def test_image_id_matches_splitext(spark, path):
    want = os.path.splitext(path)[0][1:]
    assert one(spark, fc.image_id, path) == want


def test_file_image_id_percent_decodes(spark):
    assert one(spark, fc.file_image_id, "file:/data/posters/w92/a%20b.v2.png") == "a b.v2"
    assert one(spark, fc.file_image_id, "file:/data/posters/w92/a+b.png") == "a+b"


@pytest.mark.parametrize("text,names", [
    ("[{'id': 7, 'name': 'Drama'}]", ["Drama"]),
    ("[{'id': 3, 'name': \"Children's\"}]", ["Children's"]),
    ("[]", []), ("oops", []), ("", []), (None, []), ("{'name': 'X'}", []),
    ("[{'id': 7, 'name': 'Drama'}, {'id': 12, 'na", []),
    ("[{'id': 7}]", [None]),
])
def test_genre_rows(spark, text, names):
    from reelframe.operators.genres import genre_table
    df = spark.createDataFrame([("1", text)], "id string, genres string")
    assert [r.genre for r in genre_table(df).collect()] == names


def test_rgb_to_hsv_matches_colorsys(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.random(), rng.random()) for _ in range(300)]
    rows += [(0.0, 0.0, 0.0), (0.2, 0.2, 0.2), (1.0, 1.0, 0.0), (1.0, 0.0, 1.0), (0.5, 0.0, 0.5)]
    df = spark.createDataFrame(rows, "r double, g double, b double")
    h, s, v = fc.rgb_to_hsv(F.col("r"), F.col("g"), F.col("b"))
    for row in df.select("r", "g", "b", h.alias("h"), s.alias("s"), v.alias("v")).collect():
        want = colorsys.rgb_to_hsv(row.r, row.g, row.b)
        assert row.h == pytest.approx(want[0], abs=1e-12)
        assert row.s == pytest.approx(want[1], abs=1e-12)
        assert row.v == pytest.approx(want[2], abs=1e-12)


def test_hue_colour_stops(spark):
    df = spark.createDataFrame([(i / 6,) for i in range(7)], "h double")
    r, g, b = fc.hue_color("h")
    got = [(x.r, x.g, x.b) for x in df.select(r.alias("r"), g.alias("g"), b.alias("b")).collect()]
    assert got == [(1, 0, 0), (1, 1, 0), (0, 1, 0), (0, 1, 1), (0, 0, 1), (1, 0, 1), (1, 0, 0)]


@pytest.mark.parametrize("value,ok", [(0.5, True), (5.0, True), (3.5, True), (0.0, False),
                                      (5.5, False), (2.25, False), (None, False),
                                      (float("nan"), False), (-1.0, False)])
def test_valid_rating(spark, value, ok):
    assert one(spark, fc.valid_rating, value, "double") is ok


def test_split_side_matches_md5(spark):
    import hashlib
    keys = [str(i) for i in range(200)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.side for r in df.select("k", fc.split_side(F.col("k")).alias("side")).collect()}
    for k in keys:
        x = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16)
        assert got[k] == ("train" if x < 0.75 * 2 ** 32 else "test")
