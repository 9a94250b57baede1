"""The movie catalog and the analyses that read it.

The catalog joins metadata rows to poster colours and genres.  The join that
shrinks most runs first (poster links to decodable posters), the genre
fan-out runs last, and every step is an equi-join, so Catalyst is free to
broadcast a side that turns out small at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import has_poster, hue_color, image_id, marker_size, release_year
from ..sources.images import COLOUR_COLUMNS

CATALOG_COLUMNS = ["id", "title", "release_date", "img_id", "genre", *COLOUR_COLUMNS]


def movie_catalog(movies: DataFrame, links: DataFrame, stats: DataFrame,
                  genres: DataFrame) -> DataFrame:
    """Metadata rows x same-title poster links x poster colours x genres.

    Movies sharing a title pair with each other's posters (n x n rows), and
    NULL titles match nothing.
    """
    coloured_links = links.join(stats, "img_id")
    m = movies.select("id", "title", "release_date")
    return (m.join(coloured_links, "title")
            .join(genres.select("id", "genre"), "id")
            .select(*CATALOG_COLUMNS))


def catalog_genres(movies: DataFrame, coloured_links: DataFrame, genres: DataFrame) -> DataFrame:
    """(genre): the genres that occur in the catalog, each named once, without building its rows."""
    shown = movies.join(coloured_links.select("title").distinct(), "title", "left_semi")
    return genres.join(shown.select("id").distinct(), "id", "left_semi").select("genre").distinct()


def movie_catalog_by_poster(movies: DataFrame, stats: DataFrame,
                            genres: DataFrame) -> DataFrame:
    """Each metadata row with its own poster's colours, then its genres."""
    m = (movies.where(has_poster("poster_path"))
         .select("id", "title", "release_date", image_id("poster_path").alias("img_id")))
    return (m.join(stats, "img_id")
            .join(genres.select("id", "genre"), "id")
            .select(*CATALOG_COLUMNS))


def dated_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a release date, plus the year read from it."""
    return (catalog.where(F.col("release_date").isNotNull())
            .withColumn("year", release_year("release_date")))


def hsv_distribution(catalog: DataFrame) -> DataFrame:
    """Scatter points: hue against value, sized by saturation, coloured by hue."""
    r, g, b = hue_color("avg_h")
    return catalog.select("avg_h", "avg_s", "avg_v", marker_size("avg_s").alias("size"),
                          r.alias("r"), g.alias("g"), b.alias("b"))


def hue_over_time(dated: DataFrame) -> DataFrame:
    """Scatter points: hue by release year, one per dated catalog row with a year."""
    r, g, b = hue_color("avg_h")
    return dated.where(F.col("year").isNotNull()).select(
        "year", "avg_h", r.alias("r"), g.alias("g"), b.alias("b"))


def yearly_hue_summary(dated: DataFrame) -> DataFrame:
    """(year, n, n_movies, mean_h, mean_s, mean_v) over dated rows with a year."""
    return (dated.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("id").alias("n_movies"),
                 F.avg("avg_h").alias("mean_h"),
                 F.avg("avg_s").alias("mean_s"),
                 F.avg("avg_v").alias("mean_v")))


def catalog_statistics(movies: DataFrame, catalog: DataFrame, genres: DataFrame,
                       genre: str = "Drama") -> DataFrame:
    """One row: n_movies, n_genres (NULL counts as a value), n_drama, drama_share.

    The three counts are scalar subqueries of one plan, so nothing passes
    through the driver between them.
    """
    n_movies = movies.select(F.count(F.lit(1))).scalar()
    n_genres = catalog.select(
        (F.count_distinct("genre")
         + F.max(F.when(F.col("genre").isNull(), 1).otherwise(0))).cast("bigint")).scalar()
    n_named = genres.where(F.col("genre") == genre).select(F.count(F.lit(1))).scalar()
    spark = movies.sparkSession
    return spark.range(1).select(
        n_movies.alias("n_movies"),
        F.coalesce(n_genres, F.lit(0)).cast("bigint").alias("n_genres"),
        n_named.alias("n_drama"),
        F.try_divide(n_named * 100.0, n_movies).alias("drama_share"))


def genre_training_set(primary: DataFrame, dated: DataFrame) -> DataFrame:
    """Dated catalog rows whose genre is their movie's primary genre."""
    return primary.join(dated, ["id", "genre"]).select(
        "id", "genre", "genreRank", "title", "release_date", "img_id", "year",
        *COLOUR_COLUMNS)


def genre_colour_profile(training: DataFrame) -> DataFrame:
    """(genre, n, mean_h, mean_s, mean_v) over the training rows."""
    return training.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_h").alias("mean_h"),
        F.avg("avg_s").alias("mean_s"),
        F.avg("avg_v").alias("mean_v"))


def colour_separation(training: DataFrame) -> DataFrame:
    """(genre_a, genre_b, n_a, n_b, distance, spread, separation) for every two genres.

    ``distance`` lies between their mean colours (hue, saturation, value) and ``spread`` is the root mean
    square distance of their rows from the own mean.  Spark merges means and variances from partial
    results in one pass, so repeating all rows changes only the counts.
    """
    colour = ["avg_h", "avg_s", "avg_v"]
    per_genre = training.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in colour]).alias("mean"),
        (F.count(F.lit(1)) * sum(F.var_pop(c) for c in colour)).alias("squares"))
    a = per_genre.select(*[F.col(c).alias(f"{c}_a") for c in per_genre.columns])
    b = per_genre.select(*[F.col(c).alias(f"{c}_b") for c in per_genre.columns])
    apart = F.sqrt(F.aggregate(F.zip_with("mean_a", "mean_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                               lambda total, x: total + x))
    around = F.sqrt((F.col("squares_a") + F.col("squares_b")) / (F.col("n_a") + F.col("n_b")))

    def rounded(c):
        return F.when(c < 1e-6, 0.0).otherwise(c)

    pairs = a.join(F.broadcast(b), F.col("genre_a") < F.col("genre_b"))  # one row per genre on either side
    return (pairs.select("genre_a", "genre_b", "n_a", "n_b", rounded(apart).alias("distance"),
                         rounded(around).alias("spread"))
            .withColumn("separation", F.when(F.col("spread") > 0, F.col("distance") / F.col("spread"))))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """First n rows in a fixed order, numbered from 1 as ``pos``.

    The top n are taken per partition and merged, so only n rows are sorted
    in one place.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order_by).limit(n)
    return top.select((F.row_number().over(Window.orderBy(*order_by))).cast("int").alias("pos"),
                      *df.columns)
