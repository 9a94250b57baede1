"""Streaming jobs over the ratings feed.

The feed is read with ``readStream`` as files arrive.  Each micro-batch's new
events are stored, and exact repeats are dropped by a join with the events of
earlier batches, so what was seen takes storage and not the executors' memory,
and a restart neither forgets nor recounts an event.  The new events are then
reduced to a small partial result, written to a
:mod:`~reelframe.streaming.sink` table, and readers merge the partials per
key.  Late rows need no watermark: their partial lands in their own day,
movie, pair or session whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.ratings import EVENT_KEY, binned_ratings, rating_reason
from ..sources.tables import RATINGS_SCHEMA
from .sink import count_batches, read_partials, run_batches, run_to_end, stream_files, write_current, write_partial


def ratings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The ratings feed under ``path`` as a stream of rows."""
    return stream_files(spark, RATINGS_SCHEMA, path, files_per_batch)


def new_events(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The batch's valid events whose key no earlier batch had, each once, as stored under ``table``."""
    events = f"{table.rstrip('/')}/events"
    new = batch.where(rating_reason(batch).isNull()).dropDuplicates(EVENT_KEY)
    if batch_id:
        seen = read_partials(spark, events, RATINGS_SCHEMA).where(F.col("batch") < batch_id)
        seen = seen.select(*[F.col(k).alias(f"seen_{k}") for k in EVENT_KEY])
        new = new.join(seen, [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in EVENT_KEY], "left_anti")
    write_partial(new, events, batch_id)
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{events}/batch={batch_id}")


def run_events(spark: SparkSession, ratings_path: str, table: str, partial: Callable[[DataFrame], DataFrame],
               files_per_batch: int | None = None) -> StreamingQuery:
    """Process the files available now into ``table``; ``partial`` sees each valid event once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partial(partial(new_events(spark, batch, table, batch_id)), table, batch_id)

    return run_batches(ratings_stream(spark, ratings_path, files_per_batch), table, handle)


# --------------------------------------------------------------- histogram

HISTOGRAM_PARTIAL = T.StructType([T.StructField("movieId", T.LongType()),
                                  T.StructField("rating", T.DoubleType()),
                                  T.StructField("k", T.LongType())])


def histogram_partial(batch: DataFrame) -> DataFrame:
    """Ratings counted per movie and value, so that later metadata still counts for them."""
    return batch.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("k"))


def read_histogram(spark: SparkSession, table: str, movies: DataFrame) -> DataFrame:
    return binned_ratings(movies, read_partials(spark, table, HISTOGRAM_PARTIAL))


def stream_histogram(spark: SparkSession, movies: DataFrame, ratings_path: str, table: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Keep the joined-rating histogram in ``table`` current after every batch; returns it."""
    def update() -> DataFrame:
        return write_current(read_histogram(spark, table, movies), table)

    run_to_end(ratings_stream(spark, ratings_path, files_per_batch), table, histogram_partial, update)
    return update()  # new metadata changes it without new ratings


# --------------------------------------------------------- weekday and hour

HOURLY_PARTIAL = T.StructType([T.StructField("weekday", T.IntegerType()),
                               T.StructField("hour", T.IntegerType()),
                               T.StructField("k", T.LongType())])


def hourly_partial(batch: DataFrame) -> DataFrame:
    # Day 0 was a Thursday; weekdays run from Monday, 1, to Sunday, 7.
    weekday = F.pmod(F.floor(F.col("timestamp") / 86400) + 3, F.lit(7)).cast("int") + 1
    hour = F.floor(F.pmod("timestamp", F.lit(86400)) / 3600).cast("int")
    return batch.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("k"))


def stream_hourly_activity(spark: SparkSession, ratings_path: str, table: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """(weekday, hour, n_events) over all distinct valid events, in UTC."""
    run_events(spark, ratings_path, table, hourly_partial, files_per_batch)
    merged = read_partials(spark, table, HOURLY_PARTIAL).groupBy("weekday", "hour").agg(F.sum("k").alias("n_events"))
    return write_current(merged, table)


# ------------------------------------------------------------ daily counts

DAILY_PARTIAL = T.StructType([T.StructField("day", T.DateType()),
                              T.StructField("userId", T.IntegerType()),
                              T.StructField("k", T.LongType()),
                              T.StructField("s", T.DoubleType())])


def daily_partial(batch: DataFrame) -> DataFrame:
    # UTC calendar day from epoch seconds, whatever the session time zone
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return (batch.groupBy(day.alias("day"), F.col("userId").cast("int").alias("userId"))
            .agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s")))


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return (read_partials(spark, table, DAILY_PARTIAL).groupBy("day")
            .agg(F.sum("k").alias("n_events"),
                 F.count_distinct("userId").alias("n_users"),
                 (F.sum("s") / F.sum("k")).alias("mean_rating")))


def stream_daily_counts(spark: SparkSession, ratings_path: str, table: str,
                        files_per_batch: int | None = None) -> DataFrame:
    run_events(spark, ratings_path, table, daily_partial, files_per_batch)
    return write_current(read_daily_counts(spark, table), table)


# ----------------------------------------------------------- movie counts

MOVIE_PARTIAL = T.StructType([T.StructField("movieId", T.IntegerType()),
                              T.StructField("userId", T.IntegerType()),
                              T.StructField("k", T.LongType()),
                              T.StructField("s", T.DoubleType())])


def movie_partial(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(F.col("movieId").cast("int").alias("movieId"),
                          F.col("userId").cast("int").alias("userId"))
            .agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s")))


def read_movie_counts(spark: SparkSession, table: str) -> DataFrame:
    return (read_partials(spark, table, MOVIE_PARTIAL).groupBy("movieId")
            .agg(F.sum("k").alias("n_events"),
                 F.count_distinct("userId").alias("n_users"),
                 (F.sum("s") / F.sum("k")).alias("mean_rating")))


def stream_movie_counts(spark: SparkSession, ratings_path: str, table: str,
                        files_per_batch: int | None = None) -> DataFrame:
    run_events(spark, ratings_path, table, movie_partial, files_per_batch)
    return write_current(read_movie_counts(spark, table), table)


# ------------------------------------------------------------ latest rating

LATEST_PARTIAL = T.StructType([T.StructField("userId", T.IntegerType()),
                               T.StructField("movieId", T.IntegerType()),
                               T.StructField("rating", T.DoubleType()),
                               T.StructField("ts", T.LongType()),
                               T.StructField("k", T.LongType())])


def latest_partial(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(F.col("userId").cast("int").alias("userId"),
                          F.col("movieId").cast("int").alias("movieId"))
            .agg(F.max_by("rating", "timestamp").alias("rating"),
                 F.max("timestamp").alias("ts"),
                 F.count(F.lit(1)).alias("k")))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current ratings; the partial of a single batch has a row per pair already and needs no merge."""
    partials = read_partials(spark, table, LATEST_PARTIAL)
    if count_batches(spark, table) == 1:
        return partials.select("userId", "movieId", "rating", F.timestamp_seconds("ts").alias("last_time"),
                               F.col("k").alias("n_events"))
    return (partials.groupBy("userId", "movieId")
            .agg(F.max_by("rating", "ts").alias("rating"),
                 F.timestamp_seconds(F.max("ts")).alias("last_time"),
                 F.sum("k").alias("n_events")))


def stream_latest(spark: SparkSession, ratings_path: str, table: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Upsert each user's current rating per movie into ``table``."""
    run_events(spark, ratings_path, table, latest_partial, files_per_batch)
    return write_current(read_latest(spark, table), table)


# ---------------------------------------------------------------- sessions

SESSION_PARTIAL = T.StructType([T.StructField("userId", T.IntegerType()),
                                T.StructField("start", T.LongType()),
                                T.StructField("end", T.LongType()),
                                T.StructField("k", T.LongType())])


def merge_sessions(fragments: DataFrame, gap: int = 1800) -> DataFrame:
    """Merge (userId, start, end, k) fragments into sessions.

    Fragments are ordered by start within a user; a new session begins when
    a fragment starts more than ``gap`` seconds after the latest end seen so
    far.  Single events are fragments with start = end and k = 1.
    """
    by_user = Window.partitionBy("userId").orderBy("start", "end")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end").over(before)
    flagged = fragments.withColumn(
        "new", F.when(reach.isNull() | (F.col("start") - reach > gap), 1).otherwise(0))
    numbered = flagged.withColumn("sid", F.sum("new").over(
        by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("userId", "sid")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("k").alias("k"))
            .drop("sid"))


def session_partial(gap: int = 1800):
    def partial(batch: DataFrame) -> DataFrame:
        events = batch.select(F.col("userId").cast("int").alias("userId"),
                              F.col("timestamp").alias("start"), F.col("timestamp").alias("end"),
                              F.lit(1).cast("bigint").alias("k"))
        return merge_sessions(events, gap)
    return partial


def sessions_view(fragments: DataFrame, gap: int = 1800) -> DataFrame:
    merged = merge_sessions(fragments.select("userId", "start", "end", "k"), gap)
    return merged.select("userId",
                         F.timestamp_seconds("start").alias("session_start"),
                         F.timestamp_seconds("end").alias("session_end"),
                         F.col("k").alias("n_events"))


def read_sessions(spark: SparkSession, table: str, gap: int = 1800) -> DataFrame:
    return sessions_view(read_partials(spark, table, SESSION_PARTIAL), gap)


def stream_sessions(spark: SparkSession, ratings_path: str, table: str, gap: int = 1800,
                    files_per_batch: int | None = None) -> DataFrame:
    """Sessionize each user's distinct valid events as they stream in."""
    run_events(spark, ratings_path, table, session_partial(gap), files_per_batch)
    return write_current(read_sessions(spark, table, gap), table)
