"""Operators checked against brute-force versions on small tables built here.

All rows are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from pngmaker import png
from reelframe.operators import catalog as cat
from reelframe.operators import genres as gen
from reelframe.operators import posters as pos
from reelframe.operators import ratings as rat

MOVIES = [
    ("1", "First", "1995-10-30", "/a.png", "[{'name': 'Comedy'}]"),
    ("2", "Twin", "1948-05-04", "/b.png", "[{'name': 'Drama'}]"),
    ("3", "Twin", "1996-12-25", "/c.png", "[{'name': 'Drama'}, {'name': 'Romance'}]"),
    ("4", 'Say "Hi", Bob', "2001-01-01", "/d.v2.png",
     "[{'name': 'Drama'}, {'name': 'Comedy'}, {'name': 'Action'}]"),
    ("5", "Undated", None, "/e.png", "[{'name': 'Drama'}, {'name': 'Thriller'}]"),
    ("6", "No\nPoster", "2010-06-01", None,
     "[{'name': 'Drama'}, {'name': 'Comedy'}, {'name': 'Thriller'}, {'name': 'Romance'}]"),
    ("7", "Broken", "1999-03-31", "/bad.png",
     "[{'name': 'Drama'}, {'name': 'Comedy'}, {'name': 'Thriller'}, {'name': 'Action'}]"),
    ("8", "Rare", "1880-01-01", "/f.png", "[{'name': 'Western'}]"),
    ("9", "No Genre", "2005-05-05", "/g.png", "[]"),
    ("not-an-id", None, "abcd", None, "[]"),
]
PIXELS = {"a": (255, 0, 0), "b": (0, 255, 0), "c": (0, 0, 255), "e": (0, 0, 0),
          "f": (51, 51, 51), "g": (255, 255, 0)}


@pytest.fixture()
def golden(spark):
    movies = spark.createDataFrame(
        MOVIES, "id string, title string, release_date string, poster_path string, genres string")
    files = [(f"file:/cache/w92/{k}.png", None, 0, png([[v, v]])) for k, v in PIXELS.items()]
    files.append(("file:/cache/w92/d.v2.png", None, 0, png([[(255, 0, 0), (0, 0, 255)]])))
    files.append(("file:/cache/w92/bad.png", None, 4, b"nope"))
    files = [(p, t, n or len(c), c) for p, t, n, c in files]
    poster_files = spark.createDataFrame(
        files, "path string, modificationTime timestamp, length bigint, content binary")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1), (1, 2, 0.5, 2), (1, 3, 5.0, 3), (2, 1, 3.0, 4), (2, 4, 4.0, 5),
         (3, 2, 4.5, 6), (3, 999, 2.0, 7), (4, 6, 5.0, 8)],
        "userId bigint, movieId bigint, rating double, timestamp bigint")
    return movies, poster_files, ratings


def test_golden_tables(golden):
    movies, files, ratings = golden
    genres = gen.genre_table(movies)
    links = pos.poster_link_table(movies)
    stats = pos.poster_stats(movies, files)
    assert (links.count(), genres.count(), stats.count()) == (8, 18, 7)
    s = {r.img_id: r for r in stats.collect()}
    assert (s["d.v2"].avg_r, s["d.v2"].avg_b, s["d.v2"].avg_v) == (0.5, 0.5, 0.5)
    assert s["d.v2"].avg_h == pytest.approx(5 / 6)
    assert (s["e"].avg_h, s["e"].avg_s, s["e"].avg_v) == (0, 0, 0)
    assert s["f"].avg_v == pytest.approx(0.2) and s["f"].avg_h == 0
    assert s["g"].avg_h == pytest.approx(1 / 6)
    counts = {r.genre: r.n for r in gen.genre_counts(genres).collect()}
    assert counts == {"Drama": 6, "Comedy": 4, "Thriller": 3, "Action": 2, "Romance": 2,
                      "Western": 1}
    ranks = gen.top_genres(gen.genre_counts(genres))
    rarest = {r.id: r.genre for r in gen.primary_genre(genres, ranks).collect()}
    assert rarest == {"1": "Comedy", "2": "Drama", "3": "Romance", "4": "Action",
                      "5": "Thriller", "6": "Romance", "7": "Action"}
    common = {r.id: r.genre for r in gen.primary_genre(genres, ranks, "commonest").collect()}
    assert common == {"1": "Comedy", **{str(i): "Drama" for i in range(2, 8)}}
    catalog = cat.movie_catalog(movies, links, stats, genres)
    by_poster = cat.movie_catalog_by_poster(movies, stats, genres)
    assert (catalog.count(), by_poster.count()) == (13, 10)
    assert (cat.dated_catalog(catalog).count(), cat.dated_catalog(by_poster).count()) == (11, 8)
    row = cat.catalog_statistics(movies, catalog, genres).first()
    assert (row.n_movies, row.n_genres, row.n_drama, row.drama_share) == (10, 6, 6, 60.0)
    primary = gen.primary_genre(genres, ranks)
    assert cat.genre_training_set(primary, cat.dated_catalog(catalog)).count() == 6
    assert rat.rated_movies(movies, ratings).count() == 7
    hist = [r.n for r in rat.rating_histogram(movies, ratings).orderBy("bin").collect()]
    assert hist == [0, 1, 0, 0, 0, 0, 1, 0, 2, 1, 2]
    assert [r.userId for r in rat.recommendation_users(movies, ratings).collect()] == [1, 2, 3]


def test_histogram_edges(spark):
    movies = spark.createDataFrame([("1", "x")], "id string, title string")
    values = [-0.1, 0.0, 0.49, 0.5, 5.0, 5.49, 5.5, 5.6, float("nan"), None]
    ratings = spark.createDataFrame([(1, 1, v, i) for i, v in enumerate(values)],
                                    "userId bigint, movieId bigint, rating double, timestamp bigint")
    hist = [r.n for r in rat.rating_histogram(movies, ratings).orderBy("bin").collect()]
    assert hist == [2, 1, 0, 0, 0, 0, 0, 0, 0, 0, 3]


def test_heavy_movie_is_split_at_run_time(spark):
    # one movie holds half of the rows; broadcast joins are off so that the shuffle shows
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        ratings = spark.range(0, 400_000, 1, 8).selectExpr(
            "id as userId", "if(id % 2 = 0, 77, id % 5000) as movieId", "3.0D as rating", "id as timestamp")
        movies = spark.range(5000).selectExpr("cast(id as string) as id", "'t' as title")
        joined = rat.rated_movies(movies, ratings)
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_latest_rating_ignores_arrival_order_and_invalid(spark):
    rows = [(1, 5, 3.0, 100), (1, 5, 4.0, 300), (1, 5, 2.0, 200), (1, 5, 4.0, 300),
            (1, 5, None, 400), (1, 5, 0.0, 500), (2, 5, 1.5, 10)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, "
                                          "timestamp bigint")
    got = {(r.userId, r.movieId): (r.rating, r.n_events)
           for r in rat.latest_ratings(ratings).collect()}
    assert got == {(1, 5): (4.0, 3), (2, 5): (1.5, 1)}
    reasons = sorted(r.reason for r in rat.quarantined_events(ratings).collect())
    assert reasons == ["bad_rating", "bad_rating"]


def test_genre_cooccurrence_brute_force(spark, data_dir):
    from itertools import combinations
    from reelframe.sources.tables import read_metadata
    genres = gen.genre_table(read_metadata(spark, os.path.join(data_dir, "odd")))
    pairs = {}
    for r in genres.where(F.col("genre").isNotNull()).distinct().collect():
        pairs.setdefault(r.id, set()).add(r.genre)
    want = {}
    for names in pairs.values():
        for a, b in combinations(sorted(names), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r.genre_a, r.genre_b): r.n_movies for r in gen.genre_cooccurrence(genres).collect()}
    assert got == want


def test_tasks_follow_the_feed(spark, monkeypatch):
    feed = spark.range(4_000).selectExpr("id % 50 as userId", "id % 400 as movieId", "3.5D as rating", "id as timestamp")
    monkeypatch.setattr(rat, "TASK_ROWS", 100)
    latest = rat.latest_ratings(feed.union(feed))
    assert latest.rdd.getNumPartitions() == rat.clean_events(feed.union(feed)).rdd.getNumPartitions() == 80
    assert {(r.n_events, r.rating) for r in latest.collect()} == {(10, 3.5)} and latest.count() == 400


def test_copies_of_events_are_only_looked_for_when_counted(spark):
    feed = spark.createDataFrame([(1, 5, 3.0, 1), (1, 5, 4.0, 2), (1, 5, 4.0, 2), (1, 6, 2.0, 1), (2, 6, 1.0, 1), (2, 7, None, 1)],
                                 "userId long, movieId long, rating double, timestamp long")
    pairs = spark.createDataFrame([(5, "Drama"), (6, "Drama"), (6, None), (7, "War")], "movieId long, genre string")
    latest = rat.latest_ratings(feed)
    assert {tuple(r) for r in rat.genre_rating_summary(pairs, latest).collect()} == {
        ("Drama", 3, 2, 2, 7 / 3), (None, 2, 2, 1, 1.5)}
    plan = latest.select("userId", "movieId", "rating")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and "distinct" not in plan
