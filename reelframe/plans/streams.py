"""Streaming jobs over the ratings feed, each run until the available input is done.

Progress is checkpointed next to each job's table, so running a job again
processes only files that arrived since, and a stopped job resumes after
its last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import ratings_stream as rs
from . import common as c
from .prepare import VALID_EVENTS_SQL


def ratings_stream_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Half-star histogram of joined ratings, kept current as ratings stream in."""
    return rs.stream_histogram(spark, c.movies(spark, root), c.ratings_path(root),
                               c.stream_path(spark, root, "stream_histogram", c.ratings_path(root)))


def ratings_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and mean rating per UTC day, late rows in their own day."""
    return rs.stream_daily_counts(spark, c.ratings_path(root),
                                  c.stream_path(spark, root, "stream_daily_counts", c.ratings_path(root)))


def ratings_stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rating events per weekday and hour of day."""
    return rs.stream_hourly_activity(spark, c.ratings_path(root),
                                     c.stream_path(spark, root, "stream_hourly", c.ratings_path(root)))


def ratings_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current rating per movie, upserted from the stream."""
    return rs.stream_latest(spark, c.ratings_path(root),
                            c.stream_path(spark, root, "stream_latest", c.ratings_path(root)))


def ratings_stream_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running events, users and mean rating per movie."""
    return rs.stream_movie_counts(spark, c.ratings_path(root),
                                  c.stream_path(spark, root, "stream_movie_counts", c.ratings_path(root)))


def ratings_stream_sessions(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Rating sessions per user, split by more than ``gap`` seconds of inactivity."""
    return rs.stream_sessions(spark, c.ratings_path(root),
                              c.stream_path(spark, root, "stream_sessions", c.ratings_path(root)), gap)


# DuckDB statements of the streaming jobs' final tables, over the raw tables.

STREAM_DAILY_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT userId) AS BIGINT) AS n_users,
       avg(rating) AS mean_rating
FROM ({VALID_EVENTS_SQL}) e GROUP BY 1"""

STREAM_MOVIE_COUNTS_SQL = f"""
SELECT CAST(movieId AS INTEGER) AS movieId, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT userId) AS BIGINT) AS n_users, avg(rating) AS mean_rating
FROM ({VALID_EVENTS_SQL}) e GROUP BY movieId"""

STREAM_SESSIONS_SQL = f"""
WITH counted AS (SELECT userId, "timestamp" AS ts, count(*) AS k FROM ({VALID_EVENTS_SQL}) v
            GROUP BY userId, "timestamp"),
flagged AS (SELECT userId, ts, k,
                   CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800
                        THEN 0 ELSE 1 END AS new
            FROM counted),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
             FROM flagged)
SELECT CAST(userId AS INTEGER) AS userId,
       make_timestamp(CAST(min(ts) AS BIGINT) * 1000000) AS session_start,
       make_timestamp(CAST(max(ts) AS BIGINT) * 1000000) AS session_end,
       CAST(sum(k) AS BIGINT) AS n_events
FROM numbered GROUP BY userId, sid"""

STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_events
FROM (SELECT make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS t FROM ({VALID_EVENTS_SQL}) v) e GROUP BY 1, 2"""
