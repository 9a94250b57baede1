"""Approximate summaries of the ratings feed.

Each estimate is a mergeable sketch (DataSketches HLL, Greenwald-Khanna
percentile summaries) aggregated map-side, so a movie that
holds a large share of the feed collapses to one small buffer per task
before anything is shuffled.  Accuracies are chosen so the stated error
bounds hold with a wide margin (five or more standard errors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL sketch size per movie and per genre (relative error about 0.8%).
#: Sketches start sparse, so the many small movies stay small.
LG_K_GROUP = 14
#: log2 of the HLL sketch size for whole-feed distinct counts (relative error about 0.4%).
LG_K_GLOBAL = 16
#: percentile_approx accuracy: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def approx_raters_per_movie(ratings: DataFrame, lg_k: int = LG_K_GROUP) -> DataFrame:
    """(movieId, est_users): estimated distinct raters per movie (non-NULL ratings)."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("est_users")))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(movieId, n, median, p90) over ratings in [0.5, 5.0]."""
    r = F.col("rating")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.where(r.isNotNull() & (r >= 0.5) & (r <= 5.0)).groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("movieId", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def approx_heavy_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """(movieId, est_rows): movies holding at least ``share`` of all rows.

    Counting per movie with partial aggregation is as cheap as a frequency
    sketch here (one row per movie per task) and exact.
    """
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_rows"))
    total = ratings.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def approx_distinct_users(ratings: DataFrame, lg_k: int = LG_K_GLOBAL) -> DataFrame:
    """One row: n_rows, est_users, est_movies."""
    return ratings.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("est_users"),
                       F.hll_sketch_estimate(F.hll_sketch_agg("movieId", lg_k)).alias("est_movies"))


def approx_genre_reach(pairs: DataFrame, ratings: DataFrame, lg_k: int = LG_K_GROUP) -> DataFrame:
    """(genre, est_users): estimated distinct users who rated a movie of each genre.

    One HLL sketch of users is built per movie, joined to the movie's genres
    (one row per movie and genre) and unioned per genre.
    """
    sketches = (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
                .agg(F.hll_sketch_agg("userId", lg_k).alias("sk")))
    return (sketches.join(pairs, "movieId").groupBy("genre")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("est_users")))
