"""Approximate summaries stay within their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reelframe.operators import genres as gen
from reelframe.operators import sketches as sk
from reelframe.sources.tables import read_metadata, read_ratings


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return read_metadata(spark, root), read_ratings(spark, root)


def test_raters_per_movie(tables):
    _, ratings = tables
    rated = ratings.where(F.col("rating").isNotNull())
    exact = {r.movieId: r.n for r in rated.groupBy("movieId")
             .agg(F.count_distinct("userId").alias("n")).collect()}
    est = {r.movieId: r.est_users for r in sk.approx_raters_per_movie(ratings).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n and est[m] >= 1


def test_quantiles(tables):
    _, ratings = tables
    r = F.col("rating")
    values = {}
    for row in ratings.where(r.isNotNull() & (r >= 0.5) & (r <= 5.0)).collect():
        values.setdefault(row.movieId, []).append(row.rating)
    for row in sk.approx_rating_quantiles(ratings).collect():
        vals = sorted(values[row.movieId])
        assert row.n == len(vals) and row.median <= row.p90
        for q, got in [(0.5, row.median), (0.9, row.p90)]:
            target = math.ceil(q * len(vals))
            slack = max(1, 0.01 * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_movies_and_distinct(tables):
    _, ratings = tables
    heavy = {r.movieId for r in sk.approx_heavy_movies(ratings).collect()}
    assert 77 in heavy
    row = sk.approx_distinct_users(ratings).first()
    exact = ratings.agg(F.count_distinct("userId"), F.count_distinct("movieId")).first()
    assert abs(row.est_users - exact[0]) <= 0.02 * exact[0]
    assert abs(row.est_movies - exact[1]) <= 0.02 * exact[1]
    assert row.n_rows == ratings.count()


def test_genre_reach(tables):
    movies, ratings = tables
    pairs = gen.numeric_genre_pairs(gen.genre_table(movies))
    est = {r.genre: r.est_users for r in sk.approx_genre_reach(pairs, ratings).collect()}
    exact = {r.genre: r.n for r in ratings.where(F.col("rating").isNotNull())
             .join(pairs, "movieId").groupBy("genre")
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n
