"""Streaming jobs: any batching, stops and restarts give the batch result."""

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle_compare import normalize
from reelframe.operators import posters as pos
from reelframe.operators import ratings as rat
from reelframe.plans import common, prepare, streams
from reelframe.session import path_exists
from reelframe.sources.tables import RATINGS_SCHEMA, read_metadata, read_poster_files, read_ratings
from reelframe.streaming import poster_stream as ps
from reelframe.streaming import ratings_stream as rs


def split_files(source, folder, parts, late_first=True):
    """Write the table in ``parts`` files; the newest rows first, so older rows arrive late."""
    table = pd.read_parquet(source)
    if late_first:
        table = table.sort_values("timestamp", ascending=False) if "timestamp" in table else table
    os.makedirs(folder)
    size = -(-len(table) // parts)
    for i in range(parts):
        table.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"))


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_ratings_streams_with_restart(spark, odd, scratch):
    feed = os.path.join(scratch, "feed")
    split_files(os.path.join(odd, "ratings.parquet"), feed, 6)
    # the first run sees only half of the files, the restart sees the rest
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    names = sorted(os.listdir(feed))
    for n in names[:3]:
        shutil.copy(os.path.join(feed, n), staged)
    movies = read_metadata(spark, odd)
    tables = {k: os.path.join(scratch, k) for k in ["hist", "daily", "movie", "latest", "sess"]}

    def run_all():
        return [rs.stream_histogram(spark, movies, staged, tables["hist"], files_per_batch=1),
                rs.stream_daily_counts(spark, staged, tables["daily"], files_per_batch=2),
                rs.stream_movie_counts(spark, staged, tables["movie"], files_per_batch=1),
                rs.stream_latest(spark, staged, tables["latest"], files_per_batch=1),
                rs.stream_sessions(spark, staged, tables["sess"], files_per_batch=1)]

    run_all()
    for n in names[3:]:
        shutil.copy(os.path.join(feed, n), staged)
    results = run_all()
    results_again = run_all()  # nothing new: the tables stay as they are
    ratings = read_ratings(spark, odd)
    expected = [
        rat.rating_histogram(movies, ratings),
        rs.read_daily_counts(spark, tables["daily"]),
        rs.read_movie_counts(spark, tables["movie"]),
        rat.latest_ratings(ratings),
        None,
    ]
    assert rows(results[0]) == rows(expected[0])
    assert rows(results[3]) == rows(expected[3])
    for a, b in zip(results, results_again):
        assert rows(a) == rows(b)
    # replaying a finished batch rewrites its own folder and changes nothing
    events = ratings.where(rat.rating_reason(ratings).isNull()).dropDuplicates(rat.EVENT_KEY)
    from reelframe.streaming.sink import write_partial
    replay = os.path.join(scratch, "replay")
    first, second = events.limit(500), events.subtract(events.limit(500))
    write_partial(rs.latest_partial(first), replay, 0)
    write_partial(rs.latest_partial(second), replay, 1)
    before = rows(rs.read_latest(spark, replay))
    write_partial(rs.latest_partial(second), replay, 1)
    assert rows(rs.read_latest(spark, replay)) == before
    by_day = (events.groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("day"))  # UTC session
              .agg(F.count(F.lit(1)).alias("n_events"),
                   F.count_distinct("userId").alias("n_users"),
                   F.avg("rating").alias("mean_rating")))
    assert rows(results[1]) == rows(by_day)
    by_movie = (events.groupBy(F.col("movieId").cast("int").alias("movieId"))
                .agg(F.count(F.lit(1)).alias("n_events"),
                     F.count_distinct("userId").alias("n_users"),
                     F.avg("rating").alias("mean_rating")))
    assert rows(results[2]) == rows(by_movie)
    one_batch = rs.sessions_view(
        events.select(F.col("userId").cast("int").alias("userId"),
                      F.col("timestamp").alias("start"), F.col("timestamp").alias("end"),
                      F.lit(1).cast("bigint").alias("k")))
    assert rows(results[4]) == rows(one_batch)


def test_sessions_gap_rule(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    # made-up events: 1800 s apart stays, 1801 s apart splits, equal times share
    pd.DataFrame({"userId": [1, 1, 1, 1, 1, 2], "movieId": [1, 2, 3, 4, 4, 1],
                  "rating": [3.0] * 6, "timestamp": [0, 1800, 3601, 3601, 3601, 50]}
                 ).to_parquet(os.path.join(feed, "a.parquet"))
    got = rs.stream_sessions(spark, feed, os.path.join(scratch, "s"))
    out = sorted((r.userId, r.n_events) for r in got.collect())
    assert out == [(1, 2), (1, 2), (2, 1)]


def test_repeats_of_earlier_batches_need_no_state(spark, scratch):
    feed, table = os.path.join(scratch, "feed"), os.path.join(scratch, "t")
    os.makedirs(feed)
    # made-up events: the second file repeats one of the first, and one without a time
    for name, users, times in (("a", [1, 2, 3], [0, 60, None]), ("b", [2, 3, 4], [60, None, 60])):
        pd.DataFrame({"userId": users, "movieId": 7, "rating": 3.0, "timestamp": pd.array(times, "Int64")}
                     ).to_parquet(os.path.join(feed, f"{name}.parquet"))
        got = rs.stream_movie_counts(spark, feed, table)
    assert [(r.movieId, r.n_events, r.n_users) for r in got.collect()] == [(7, 4, 4)]
    assert "state" not in os.listdir(os.path.join(table, "_checkpoint"))


def test_poster_stats_incremental_matches_batch(spark, odd, scratch):
    cache = os.path.join(scratch, "cache")
    table = pd.read_parquet(os.path.join(odd, "poster_files.parquet"))
    os.makedirs(cache)
    for i in range(4):
        table.iloc[i::4].to_parquet(os.path.join(cache, f"part-{i}.parquet"))
    movies = read_metadata(spark, odd)
    out = os.path.join(scratch, "stats")
    ps.stream_poster_stats(spark, movies, cache, out, files_per_batch=1)
    # a later version of one file: its new bytes replace the old result
    changed = table.iloc[[0]].copy()
    changed["modificationTime"] = changed["modificationTime"] + pd.Timedelta(days=1)
    changed.to_parquet(os.path.join(cache, "part-9.parquet"), coerce_timestamps="us",
                       allow_truncated_timestamps=True)
    got = ps.stream_poster_stats(spark, movies, cache, out, files_per_batch=1)
    want = pos.poster_stats(movies, read_poster_files(spark, odd))
    assert rows(got) == rows(want)
    assert got.count() == got.select("img_id").distinct().count()


def test_upsert_job_is_idempotent(spark, odd):
    first = rows(prepare.ratings_latest_upsert(spark, odd))
    again = rows(prepare.ratings_latest_upsert(spark, odd))
    assert first == again


def test_upsert_job_merges_later_deliveries(spark, scratch):
    feed = os.path.join(scratch, "tables", "ratings.parquet")
    os.makedirs(feed)
    # made-up events: the second delivery repeats an event and replaces the rating of user 1
    for name, users, ratings, times in (("a", [1, 2], [3.0, 4.0], [5, 6]), ("b", [1, 2], [1.5, 4.0], [9, 6])):
        pd.DataFrame({"userId": users, "movieId": 7, "rating": ratings, "timestamp": times}
                     ).to_parquet(os.path.join(feed, f"{name}.parquet"))
        got = prepare.ratings_latest_upsert(spark, os.path.join(scratch, "tables"))
    assert sorted((r.userId, r.rating, r.n_events) for r in got.collect()) == [(1, 1.5, 2), (2, 4.0, 1)]
    table = common.stream_path(spark, os.path.join(scratch, "tables"), "ratings_latest", feed)
    assert path_exists(spark, f"{table}/_checkpoint/offsets") and not path_exists(spark, f"{table}/_checkpoint/state")


def test_current_ratings_of_one_delivery_need_no_merge(spark, scratch):
    feed = spark.createDataFrame([(1, 2, 3.0, 10), (1, 2, 4.0, 20), (1, 2, 4.0, 20), (2, 2, 1.0, 5)], RATINGS_SCHEMA)
    source, table = os.path.join(scratch, "feed"), os.path.join(scratch, "latest")
    for mode, want in (("overwrite", {(1, 2, 4.0, 2), (2, 2, 1.0, 1)}), ("append", {(1, 2, 5.0, 3), (2, 2, 1.0, 1)})):
        feed.coalesce(1).write.mode(mode).parquet(source)
        found = rs.stream_latest(spark, source, table)
        assert {(r.userId, r.movieId, r.rating, r.n_events) for r in found.collect()} == want
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange" in plan) == (mode == "append")
        feed = spark.createDataFrame([(1, 2, 4.0, 20), (1, 2, 5.0, 30)], RATINGS_SCHEMA)
