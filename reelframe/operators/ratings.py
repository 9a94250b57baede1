"""Rating events: validation, current opinions, joins to the catalog and summaries.

The ratings feed is the large fact table, and one movie can hold a tenth of
it.  Summaries therefore aggregate per movie (with map-side partial
aggregation) before they meet the metadata, and the joins that must see
single rows are plain joins, whose heavy movies Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (all_digits, digits_as_int, digits_as_long, fits_int, release_year,
                                 split_side, valid_rating)

EVENT_KEY = ["userId", "movieId", "timestamp"]


# ---------------------------------------------------------------- validation

def rating_reason(ratings: DataFrame):
    """Column: NULL for a valid event, else 'bad_id' or 'bad_rating'."""
    return (F.when(~(fits_int("userId") & fits_int("movieId")), F.lit("bad_id"))
            .when(~valid_rating("rating"), F.lit("bad_rating")))


#: Rows of the feed that one task searches for repeated events at a time.
TASK_ROWS = 250_000


def _valid_events(ratings: DataFrame) -> DataFrame:
    """The feed's valid events, copies included, with those of a (userId, movieId) pair in one partition.

    The number of partitions follows the feed, so that what a task holds in memory does not.
    """
    valid = ratings.where(rating_reason(ratings).isNull())
    tasks = max(1, -(-ratings.count() // TASK_ROWS))
    return valid.repartition(tasks, "userId", "movieId")


def clean_events(ratings: DataFrame) -> DataFrame:
    """(userId, movieId, rating, event_time): distinct valid events.

    Rows equal in (userId, movieId, timestamp) are copies, so deduplicating
    on those three keeps one row per event.
    """
    return (_valid_events(ratings).dropDuplicates(EVENT_KEY)
            .select(F.col("userId").cast("int").alias("userId"),
                    F.col("movieId").cast("int").alias("movieId"),
                    "rating",
                    F.timestamp_seconds("timestamp").alias("event_time")))


def quarantined_events(ratings: DataFrame) -> DataFrame:
    """Invalid rows with their raw values and a reason."""
    reason = rating_reason(ratings)
    return ratings.where(reason.isNotNull()).withColumn("reason", reason)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """(userId, movieId, rating, last_time, n_events): each user's current rating per movie.

    The feed is hash-partitioned once by (userId, movieId), so the plan shuffles
    once.  The latest event wins whatever the arrival order.  Copies of an event
    only matter to ``n_events``; where that is not used, none are looked for.
    """
    events = F.count_distinct("timestamp") + F.max(F.col("timestamp").isNull().cast("int"))
    return (_valid_events(ratings).groupBy("userId", "movieId")
            .agg(F.max_by("rating", "timestamp").alias("rating"),
                 F.max("timestamp").alias("ts"),
                 events.alias("n_events"))
            .select(F.col("userId").cast("int").alias("userId"),
                    F.col("movieId").cast("int").alias("movieId"),
                    "rating",
                    F.timestamp_seconds("ts").alias("last_time"),
                    "n_events"))


def rating_value_profile(ratings: DataFrame) -> DataFrame:
    """(rating, n, valid): every raw rating value, NULL included."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("valid", valid_rating("rating")))


# --------------------------------------------------------- joins to metadata

def metadata_movie_ids(movies: DataFrame) -> DataFrame:
    """Metadata rows keyed by their id read as an integer: (movieKey, id, title)."""
    return (movies.select(digits_as_long("id").alias("movieKey"), "id", "title")
            .where(F.col("movieKey").isNotNull()))


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(id, title, userId, movieId, rating, timestamp): ratings joined to their metadata rows.

    Non-numeric ids match nothing; repeated metadata rows multiply.  Spark splits heavy
    movies over several tasks (adaptive skew joins).
    """
    joined = ratings.join(metadata_movie_ids(movies), F.col("movieId") == F.col("movieKey"))
    return joined.select("id", "title", "userId", "movieId", "rating", "timestamp")


def rated_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows whose movie is in the metadata (each once, whatever its metadata repeats)."""
    ids = metadata_movie_ids(movies).select("movieKey").distinct()
    return ratings.join(ids, F.col("movieId") == F.col("movieKey"), "left_semi")


def metadata_multiplicity(movies: DataFrame) -> DataFrame:
    """(movieKey, copies): how many metadata rows carry each numeric id."""
    return (metadata_movie_ids(movies).groupBy("movieKey")
            .agg(F.count(F.lit(1)).alias("copies")))


def rating_histogram(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(bin, lo, hi, n): histogram of joined rating values in eleven half-star bins."""
    return binned_ratings(movies, ratings.withColumn("k", F.lit(1)))


def binned_ratings(movies: DataFrame, counted: DataFrame, bins: int = 11, lo: float = 0.0,
                   hi: float = 5.5) -> DataFrame:
    """(bin, lo, hi, n): equal-width histogram of ``k`` ratings each of a movie, joined to the metadata.

    Bins are [lo, hi) except the last, which also holds ``hi``; NULL, NaN
    and out-of-range values are ignored.  Ratings are first counted per
    (movie, bin) so the join to the metadata sees one row per movie and bin
    instead of one per rating; each count is then weighted by the number of
    metadata rows of its movie, which is what joining every row would give.
    """
    width = (hi - lo) / bins
    v = F.col("rating")
    in_range = v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi)
    bucket = F.least(F.floor((v - lo) / width), F.lit(bins - 1)).cast("int")
    per_movie = (counted.where(in_range)
                 .groupBy("movieId", bucket.alias("bin"))
                 .agg(F.sum("k").alias("k")))
    weighted = (per_movie.join(metadata_multiplicity(movies),
                               F.col("movieId") == F.col("movieKey"))
                .groupBy("bin").agg(F.sum(F.col("k") * F.col("copies")).alias("n")))
    spark = counted.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(weighted), "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * width).cast("double").alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).cast("double").alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def distinct_rating_users(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(userId): users with a rating of a movie in the metadata."""
    return rated_ratings(movies, ratings).select("userId").distinct()


def recommendation_users(movies: DataFrame, ratings: DataFrame, n: int = 3) -> DataFrame:
    """(userId): the n smallest user ids with a joined rating."""
    return distinct_rating_users(movies, ratings).orderBy("userId").limit(n)


def rating_split(movies: DataFrame, ratings: DataFrame, seed: int = 42,
                 train: float = 0.75) -> DataFrame:
    """(userId, movieId, side) for every distinct rated pair."""
    pairs = rated_ratings(movies, ratings).select("userId", "movieId").distinct()
    key = F.concat_ws(":", F.col("userId").cast("string"), F.col("movieId").cast("string"))
    return pairs.withColumn("side", split_side(key, seed, train))


def with_rating_side(rated: DataFrame, seed: int = 42, train: float = 0.75) -> DataFrame:
    """Adds the split side of each row's (userId, movieId) pair."""
    key = F.concat_ws(":", F.col("userId").cast("string"), F.col("movieId").cast("string"))
    return rated.withColumn("side", split_side(key, seed, train))


# --------------------------------------------------------------- summaries

def movie_rating_summary(movies: DataFrame, latest: DataFrame) -> DataFrame:
    """(movieId, title, n_users, mean_rating) over current ratings, titles from metadata."""
    per_movie = latest.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_users"),
                                              F.avg("rating").alias("mean_rating"))
    titles = (movies.select(digits_as_int("id").alias("movieId"), "title")
              .where(F.col("movieId").isNotNull())
              .groupBy("movieId").agg(F.min("title").alias("title")))
    return (per_movie.join(titles, "movieId", "left")
            .select("movieId", "title", "n_users", "mean_rating"))


def user_rating_summary(events: DataFrame, latest: DataFrame) -> DataFrame:
    """(userId, n_events, first_time, last_time, n_movies, mean_rating) per active user."""
    activity = events.groupBy("userId").agg(F.count(F.lit(1)).alias("n_events"),
                                            F.min("event_time").alias("first_time"),
                                            F.max("event_time").alias("last_time"))
    opinions = latest.groupBy("userId").agg(F.count(F.lit(1)).alias("n_movies"),
                                            F.avg("rating").alias("mean_rating"))
    return activity.join(opinions, "userId").select(
        "userId", "n_events", "first_time", "last_time", "n_movies", "mean_rating")


def top_rated_movies(summary: DataFrame, k: int = 10, min_users: int = 50) -> DataFrame:
    """(rank, movieId, title, n_users, mean_rating): the k best movies with enough raters."""
    order = [F.desc("mean_rating"), F.desc("n_users"), F.asc("movieId")]
    top = summary.where(F.col("n_users") >= min_users).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movieId", "title", "n_users", "mean_rating")


def rating_id_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: n_rows, n_matched, n_unmatched, n_movies_unmatched, n_bad_ids.

    Ratings are counted per movie first, so the match against metadata ids
    joins one row per movie.
    """
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("k"))
    ids = metadata_movie_ids(movies).select("movieKey").distinct().withColumn("hit", F.lit(True))
    matched = per_movie.join(ids, F.col("movieId") == F.col("movieKey"), "left")
    totals = matched.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("k"))), F.lit(0)).cast("bigint").alias("n_matched"),
        F.count(F.when(F.col("hit").isNull(), F.lit(1))).alias("n_movies_unmatched"))
    bad = (movies.where(~all_digits("id"))
           .select(F.count_distinct("id")).scalar())
    return totals.select("n_rows", "n_matched",
                         (F.col("n_rows") - F.col("n_matched")).alias("n_unmatched"),
                         "n_movies_unmatched", bad.alias("n_bad_ids"))


def rating_id_agreement(movies: DataFrame, latest: DataFrame, min_users: int = 10) -> DataFrame:
    """One row, n_movies and correlation: do movies that voters of the metadata like also please the raters?

    Near 0, equal ids of ratings and metadata probably name different movies.  A movie's vote comes from
    its metadata row with the most votes.
    """
    vote = F.col("vote_average")
    votes = (movies.where((F.col("vote_count") >= 1) & ~F.isnan(vote) & vote.between(0, 10))
             .select(digits_as_long("id").alias("movieId"), "vote_count", "vote_average").where("movieId is not null")
             .groupBy("movieId").agg(F.max(F.struct("vote_count", "vote_average"))["vote_average"].alias("vote")))
    rated = (latest.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
             .where(F.col("n") >= min_users).join(votes, "movieId"))
    differs = (F.min("vote") < F.max("vote")) & (F.min("mean") < F.max("mean"))
    return rated.agg(F.count(F.lit(1)).alias("n_movies"), F.when(differs, F.corr("vote", "mean")).alias("correlation"))


def movie_year_rating_summary(movies: DataFrame, latest: DataFrame) -> DataFrame:
    """(year, n_movies, n_ratings, mean_rating) of current ratings by release year."""
    years = (movies.select(digits_as_long("id").alias("movieId"),
                           release_year("release_date").alias("year"))
             .where(F.col("movieId").isNotNull() & F.col("year").isNotNull()).distinct())
    per_movie = latest.groupBy("movieId").agg(F.count(F.lit(1)).alias("k"),
                                              F.sum("rating").alias("s"))
    return (per_movie.join(years, "movieId").groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.sum("k").alias("n_ratings"),
                 (F.sum("s") / F.sum("k")).alias("mean_rating")))


def genre_rating_summary(pairs: DataFrame, latest: DataFrame) -> DataFrame:
    """(genre, n_ratings, n_users, n_movies, mean_rating) over current ratings.

    Counts and sums are taken per movie before the genre join; only the
    distinct-user count needs (user, movie) rows.
    """
    per_movie = latest.groupBy("movieId").agg(F.count(F.lit(1)).alias("k"),
                                              F.sum("rating").alias("s"))
    by_genre = (per_movie.join(pairs, "movieId").groupBy("genre")
                .agg(F.sum("k").alias("n_ratings"),
                     F.count(F.lit(1)).alias("n_movies"),
                     (F.sum("s") / F.sum("k")).alias("mean_rating")))
    users = (latest.select("userId", "movieId").join(pairs, "movieId")
             .select("genre", "userId").distinct()
             .groupBy("genre").agg(F.count(F.lit(1)).alias("n_users")))
    return by_genre.join(users.withColumnRenamed("genre", "_genre"),
                         F.col("genre").eqNullSafe(F.col("_genre"))).select(
        "genre", "n_ratings", "n_users", "n_movies", "mean_rating")


def user_genre_affinity(pairs: DataFrame, latest: DataFrame) -> DataFrame:
    """(userId, genre, n, mean_rating, share) of each user's current ratings."""
    joined = latest.select("userId", "movieId", "rating").join(pairs, "movieId")
    per_genre = joined.groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg("rating").alias("mean_rating"))
    per_user = (latest.select("userId", "movieId").join(pairs, "movieId", "left_semi")
                .groupBy("userId").agg(F.count(F.lit(1)).alias("total")))
    return per_genre.join(per_user, "userId").select(
        "userId", "genre", "n", "mean_rating", (F.col("n") / F.col("total")).alias("share"))
