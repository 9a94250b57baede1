"""Genre tables: the movie-genre bridge, counts, ranks and primary genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import digits_as_long, parse_genres, release_year


def genre_table(movies: DataFrame) -> DataFrame:
    """(id, genre): one row per genre object of every metadata row.

    Repeated metadata rows repeat their genres; empty, NULL or unparseable
    lists give no rows; an object without a name gives a NULL genre.
    """
    names = parse_genres("genres").getField("name")
    return movies.select(F.col("id"), F.explode(names).alias("genre"))


def genre_counts(genres: DataFrame) -> DataFrame:
    """(genre, n): bridge rows per genre; NULL genre is its own group."""
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def top_genres(counts: DataFrame, k: int = 5) -> DataFrame:
    """(genre, n, genreRank): the k most frequent named genres, rank from 0.

    Ties go to the smaller name.  The top-k is taken per partition and merged
    (no global sort); the rank is numbered over those k rows only.
    """
    top = counts.where(F.col("genre").isNotNull()).orderBy(F.desc("n"), F.asc("genre")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("genre"))
    return top.select("genre", "n", (F.row_number().over(order) - 1).cast("int").alias("genreRank"))


def primary_genre(genres: DataFrame, ranks: DataFrame, prefer: str = "rarest") -> DataFrame:
    """(id, genreRank, genre): one label per distinct id from its top-k genres.

    ``prefer='rarest'`` keeps the highest rank (least common of the top k),
    ``'commonest'`` the lowest.  ``ranks`` has k rows, so it is broadcast.
    """
    if prefer not in ("rarest", "commonest"):
        raise ValueError("prefer must be 'rarest' or 'commonest'")
    pick = F.max if prefer == "rarest" else F.min
    small = F.broadcast(ranks.select("genre", "genreRank"))
    chosen = (genres.join(small, "genre")
              .groupBy("id").agg(pick("genreRank").alias("genreRank")))
    return chosen.join(small, "genreRank").select("id", "genreRank", "genre")


def genre_shares(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """(genre, n, pct): bridge rows per named genre as a percentage of all metadata rows."""
    total = movies.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("genre").isNotNull())
            .select("genre", "n", F.try_divide(F.col("n") * 100.0, total).alias("pct")))


def genre_pairs(genres: DataFrame) -> DataFrame:
    """Distinct (id, genre) with a named genre."""
    return genres.where(F.col("genre").isNotNull()).select("id", "genre").distinct()


def numeric_genre_pairs(genres: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) for ids that are all digits, read as integers.

    A genre object without a name counts as a NULL genre of its own.
    """
    return (genres.select(digits_as_long("id").alias("movieId"), "genre")
            .where(F.col("movieId").isNotNull())
            .distinct())


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """(genre_a, genre_b, n_movies): ids listing both genres, genre_a < genre_b.

    Each id's distinct genres are gathered into one sorted array (at most the
    size of the genre vocabulary, however often the id repeats), the ordered
    pairs are generated inside that row, and the pair counts are aggregated
    with a map-side partial count.
    """
    sets = (genre_pairs(genres).groupBy("id")
            .agg(F.array_sort(F.collect_set("genre")).alias("g")))
    pairs = F.expr(
        "flatten(transform(g, (a, i) -> transform(slice(g, i + 2, size(g)), "
        "b -> named_struct('genre_a', a, 'genre_b', b))))")
    return (sets.where(F.size("g") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("n_movies")))


def movie_years(movies: DataFrame) -> DataFrame:
    """Distinct (id, year) over metadata rows with a readable year."""
    return (movies.select("id", release_year("release_date").alias("year"))
            .where(F.col("year").isNotNull()).distinct())


def genre_year_counts(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(genre, year, n_movies): distinct ids per genre and release year."""
    return (genre_pairs(genres).join(movie_years(movies), "id")
            .groupBy("genre", "year").agg(F.count(F.lit(1)).alias("n_movies")))
