"""Jobs that prepare tables from the raw deliveries.

Each job reads the raw tables under ``root``, writes its result (replacing
any earlier version) in the output folder for that root, and returns the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import digits_as_int, release_year
from ..operators import genres as gen
from ..operators import posters as pos
from ..operators import ratings as rat
from ..streaming.ratings_stream import stream_latest
from . import common as c

METADATA_COLUMNS = ["id", "imdb_id", "title", "original_language", "overview", "release_date",
                    "poster_path", "genres", "popularity", "vote_average", "vote_count", "runtime"]


def genre_table(spark: SparkSession, root: str) -> DataFrame:
    """Movie-genre bridge table: one row per listed genre of each metadata row."""
    return c.materialize(spark, root, "genre_table", gen.genre_table(c.movies(spark, root)))


def poster_link_table(spark: SparkSession, root: str) -> DataFrame:
    """Image id and title of every metadata row that lists a poster."""
    return c.materialize(spark, root, "poster_link_table",
                         pos.poster_link_table(c.movies(spark, root)))


def poster_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean RGB and HSV of every listed poster whose cached file decodes."""
    return c.materialize(spark, root, "poster_stats_table", c.stats(spark, root))


def metadata_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid, distinct metadata records; invalid ids go to a quarantine table.

    A record is valid when its id is all digits and fits a 32-bit integer.
    """
    m = c.movies(spark, root)
    movie_id = digits_as_int("id")
    quarantine = m.where(movie_id.isNull()).withColumn("reason", F.lit("bad_id"))
    c.materialize(spark, root, "metadata_quarantine", quarantine)
    valid = (m.where(movie_id.isNotNull()).distinct()
             .select(movie_id.alias("movie_id"), "title", "release_date", "poster_path",
                     "genres", release_year("release_date").alias("year")))
    return c.materialize(spark, root, "metadata_clean", valid)


def ratings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid rating events; invalid rows go to a quarantine table with a reason."""
    r = c.ratings(spark, root)
    c.materialize(spark, root, "ratings_quarantine", rat.quarantined_events(r))
    return c.materialize(spark, root, "ratings_clean", rat.clean_events(r))


def ratings_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's valid events into the current-rating table by (userId, movieId).

    The feed is processed incrementally: files already merged are skipped on
    a rerun, so applying the same input again leaves the table unchanged.
    """
    table = c.stream_path(spark, root, "ratings_latest", c.ratings_path(root))
    return stream_latest(spark, c.ratings_path(root), table)


# DuckDB statements of what the preparation jobs return, over the raw tables.
POSTER_LINK_TABLE_SQL = r"""
SELECT substr(regexp_replace(poster_path, '([^/.][^/]*)\.[^./]*$', '\1'), 2) AS img_id, title
FROM movies_metadata WHERE poster_path IS NOT NULL AND poster_path <> ''"""

METADATA_INGEST_SQL = """
SELECT CAST(id AS INTEGER) AS movie_id, title, release_date, poster_path, genres,
       CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]+')
            THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
FROM (SELECT DISTINCT * FROM movies_metadata
      WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL) d"""

#: Valid events: a half-star rating in [0.5, 5.0] and ids that fit 32 bits.
VALID_EVENTS_SQL = """
SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  AND rating * 2 = floor(rating * 2)
  AND userId BETWEEN -2147483648 AND 2147483647
  AND movieId BETWEEN -2147483648 AND 2147483647"""

RATINGS_INGEST_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId, rating,
       make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS event_time
FROM ({VALID_EVENTS_SQL}) e"""

RATINGS_LATEST_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       arg_max(rating, "timestamp") AS rating,
       make_timestamp(CAST(max("timestamp") AS BIGINT) * 1000000) AS last_time,
       CAST(count(*) AS BIGINT) AS n_events
FROM ({VALID_EVENTS_SQL}) e GROUP BY userId, movieId"""
