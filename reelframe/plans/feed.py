"""Summaries and estimates over the ratings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import genres as gen
from ..operators import ratings as rat
from ..operators import sketches as sk
from . import common as c
from .explore import GENRE_ROWS_SQL
from .prepare import RATINGS_LATEST_SQL, VALID_EVENTS_SQL


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return rat.latest_ratings(c.ratings(spark, root))


def movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raters and mean current rating per movie, with its title."""
    return rat.movie_rating_summary(c.movies(spark, root), _latest(spark, root))


def user_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activity and mean current rating per user."""
    r = c.ratings(spark, root)
    return rat.user_rating_summary(rat.clean_events(r), rat.latest_ratings(r))


def top_rated_movies(spark: SparkSession, root: str, k: int = 10,
                     min_users: int = 50) -> DataFrame:
    """The k best-rated movies among those with at least ``min_users`` raters."""
    return rat.top_rated_movies(movie_rating_summary(spark, root), k, min_users)


def rating_id_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many rating rows and movies match a metadata id."""
    return rat.rating_id_coverage(c.movies(spark, root), c.ratings(spark, root))


def rating_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every raw rating value with its count and validity."""
    return rat.rating_value_profile(c.ratings(spark, root))


def rating_id_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether equal ids in ratings and metadata seem to name the same movies."""
    return rat.rating_id_agreement(c.movies(spark, root), rat.latest_ratings(c.ratings(spark, root)))


def movie_year_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean current rating of movies by release year."""
    return rat.movie_year_rating_summary(c.movies(spark, root), _latest(spark, root))


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rating volume, raters, movies and mean current rating per genre."""
    pairs = gen.numeric_genre_pairs(c.genres(spark, root))
    return rat.genre_rating_summary(pairs, _latest(spark, root))


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """How each user's current ratings spread over genres."""
    pairs = gen.numeric_genre_pairs(c.genres(spark, root))
    return rat.user_genre_affinity(pairs, _latest(spark, root))


def metadata_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Metadata ids delivered more than once and how many versions they have."""
    from pyspark.sql import functions as F
    m = c.movies(spark, root)
    versions = m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("k"))
    return (versions.groupBy("id")
            .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


def approx_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return sk.approx_raters_per_movie(c.ratings(spark, root))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile rating per movie."""
    return sk.approx_rating_quantiles(c.ratings(spark, root))


def approx_heavy_movies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rating rows."""
    return sk.approx_heavy_movies(c.ratings(spark, root), share)


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Row count and estimated distinct users and movies of the feed."""
    return sk.approx_distinct_users(c.ratings(spark, root))


def approx_genre_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users reaching each genre."""
    pairs = gen.numeric_genre_pairs(c.genres(spark, root))
    return sk.approx_genre_reach(pairs, c.ratings(spark, root))


# DuckDB statements of what the feed summaries return, over the raw tables.

_NUMERIC_GENRE_PAIRS_SQL = """, pairs AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS movieId, genre FROM genre_table
  WHERE regexp_full_match(id, '[0-9]+')
)"""

MOVIE_RATING_SUMMARY_SQL = f"""
WITH latest AS ({RATINGS_LATEST_SQL}),
titles AS (
  SELECT CAST(id AS INTEGER) AS movieId, min(title) AS title FROM movies_metadata
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL GROUP BY 1
)
SELECT l.movieId, t.title, CAST(count(*) AS BIGINT) AS n_users, avg(l.rating) AS mean_rating
FROM latest l LEFT JOIN titles t ON l.movieId = t.movieId GROUP BY l.movieId, t.title"""

USER_RATING_SUMMARY_SQL = f"""
WITH events AS ({VALID_EVENTS_SQL}), latest AS ({RATINGS_LATEST_SQL}),
a AS (SELECT CAST(userId AS INTEGER) AS userId, CAST(count(*) AS BIGINT) AS n_events,
             make_timestamp(CAST(min("timestamp") AS BIGINT) * 1000000) AS first_time,
             make_timestamp(CAST(max("timestamp") AS BIGINT) * 1000000) AS last_time
      FROM events GROUP BY userId),
o AS (SELECT userId, CAST(count(*) AS BIGINT) AS n_movies, avg(rating) AS mean_rating
      FROM latest GROUP BY userId)
SELECT a.userId, a.n_events, a.first_time, a.last_time, o.n_movies, o.mean_rating
FROM a JOIN o ON a.userId = o.userId"""

TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_users DESC, movieId) AS INTEGER) AS rank,
       movieId, title, n_users, mean_rating
FROM ({MOVIE_RATING_SUMMARY_SQL}) s WHERE n_users >= 50
ORDER BY mean_rating DESC, n_users DESC, movieId LIMIT 10"""

RATING_ID_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT CAST(id AS BIGINT) AS k FROM movies_metadata
             WHERE regexp_full_match(id, '[0-9]+'))
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.movieId IN (SELECT k FROM ids)) AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE r.movieId NOT IN (SELECT k FROM ids)) AS BIGINT) AS n_unmatched,
       CAST(count(DISTINCT r.movieId) FILTER (WHERE r.movieId NOT IN (SELECT k FROM ids))
            AS BIGINT) AS n_movies_unmatched,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM movies_metadata
        WHERE NOT regexp_full_match(id, '[0-9]+')) AS n_bad_ids
FROM ratings r"""

RATING_VALUE_PROFILE_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS n,
       coalesce(rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
                AND rating * 2 = floor(rating * 2), false) AS valid
FROM ratings GROUP BY rating"""

METADATA_DUPLICATE_IDS_SQL = """
WITH r AS (SELECT id, count(*) AS n_rows FROM movies_metadata GROUP BY id),
v AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM movies_metadata) d GROUP BY id)
SELECT r.id, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(v.n_versions AS BIGINT) AS n_versions
FROM r JOIN v ON r.id = v.id WHERE r.n_rows > 1"""

MOVIE_YEAR_RATING_SUMMARY_SQL = f"""
WITH latest AS ({RATINGS_LATEST_SQL}),
years AS (SELECT DISTINCT CAST(id AS BIGINT) AS movieId,
                 CAST(substr(release_date, 1, 4) AS INTEGER) AS year
          FROM movies_metadata
          WHERE regexp_full_match(id, '[0-9]+')
            AND regexp_full_match(substr(release_date, 1, 4), '[0-9]+'))
SELECT y.year, CAST(count(DISTINCT l.movieId) AS BIGINT) AS n_movies,
       CAST(count(*) AS BIGINT) AS n_ratings, avg(l.rating) AS mean_rating
FROM latest l JOIN years y ON l.movieId = y.movieId GROUP BY y.year"""

GENRE_RATING_SUMMARY_SQL = GENRE_ROWS_SQL + _NUMERIC_GENRE_PAIRS_SQL + f""",
latest AS ({RATINGS_LATEST_SQL})
SELECT p.genre, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT l.userId) AS BIGINT) AS n_users,
       CAST(count(DISTINCT l.movieId) AS BIGINT) AS n_movies, avg(l.rating) AS mean_rating
FROM latest l JOIN pairs p ON l.movieId = p.movieId GROUP BY p.genre"""

USER_GENRE_AFFINITY_SQL = GENRE_ROWS_SQL + _NUMERIC_GENRE_PAIRS_SQL + f""",
latest AS ({RATINGS_LATEST_SQL}),
totals AS (SELECT userId, count(*) AS total FROM latest
           WHERE movieId IN (SELECT movieId FROM pairs) GROUP BY userId)
SELECT l.userId, p.genre, CAST(count(*) AS BIGINT) AS n, avg(l.rating) AS mean_rating,
       CAST(count(*) AS DOUBLE) / any_value(t.total) AS share
FROM latest l JOIN pairs p ON l.movieId = p.movieId JOIN totals t ON l.userId = t.userId
GROUP BY l.userId, p.genre"""

APPROX_HEAVY_MOVIES_SQL = """
SELECT movieId, CAST(count(*) AS BIGINT) AS est_rows FROM ratings GROUP BY movieId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)"""
