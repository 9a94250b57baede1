"""Catalog analyses: scatter data, headline counts and genre summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..operators import genres as gen
from ..operators import posters as pos
from . import common as c


def movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Movies joined to same-title poster colours and to their genres."""
    return c.catalog(spark, root)


def movie_catalog_by_poster(spark: SparkSession, root: str) -> DataFrame:
    """Movies joined to their own poster's colours and to their genres."""
    m = c.movies(spark, root)
    return cat.movie_catalog_by_poster(m, c.stats(spark, root), gen.genre_table(m))


def dated_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with a release date and their release year."""
    return c.dated(spark, root)


def hsv_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data of hue against value, sized by saturation, one point per catalog row."""
    return cat.hsv_distribution(c.catalog(spark, root))


def hue_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data of hue by release year, one point per dated catalog row."""
    return cat.hue_over_time(c.dated(spark, root))


def yearly_hue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average poster colour per release year."""
    return cat.yearly_hue_summary(c.dated(spark, root))


def catalog_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows, distinct catalog genres, and the Drama share."""
    m = c.movies(spark, root)
    coloured = pos.poster_link_table(m).join(c.stats(spark, root), "img_id", "left_semi")
    return cat.catalog_statistics(m, cat.catalog_genres(m, coloured, gen.genre_table(m)), gen.genre_table(m))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows per genre."""
    return gen.genre_counts(c.genres(spark, root))


def top_genres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent genres with a zero-based rank."""
    return c.ranks(spark, root, k)


def primary_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each movie's rarest genre among the top k."""
    return c.primary(spark, root, k, "rarest")


def primary_genre_commonest(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each movie's most common genre among the top k."""
    return c.primary(spark, root, k, "commonest")


def genre_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of metadata rows per genre."""
    m = c.movies(spark, root)
    return gen.genre_shares(m, gen.genre_counts(gen.genre_table(m)))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many movies list each pair of genres together."""
    return gen.genre_cooccurrence(c.genres(spark, root))


def genre_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct movies per genre and release year."""
    m = c.movies(spark, root)
    return gen.genre_year_counts(m, gen.genre_table(m))


def genre_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Primary genre, poster colours and year of each dated catalog row; kept as a table."""
    return c.materialize(spark, root, "genre_training_set", c.training_set(spark, root))


def genre_colour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean poster hue, saturation and value per primary genre."""
    return cat.genre_colour_profile(c.training_set(spark, root))


def genre_colour_separation(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the primary genres' mean poster colours lie, relative to their spread."""
    return cat.colour_separation(c.training_set(spark, root))


def training_set_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First n training rows by id, img_id and genre."""
    cols = ["id", "genre", "img_id", "year", "avg_h", "avg_s", "avg_v"]
    rows = c.training_set(spark, root).select(*cols)
    return cat.preview(rows, ["id", "img_id", "genre"], n)


# DuckDB statements of what the genre jobs return, over the raw tables.
# The bridge rows are recovered by turning single-quoted strings into JSON.
GENRE_ROWS_SQL = r"""
WITH parsed AS (
  SELECT id, regexp_replace(genres, '''([^''"]*)''', '"\1"', 'g') AS js
  FROM movies_metadata
  WHERE regexp_matches(genres, '^\s*\[')
), valid AS (
  SELECT id, js FROM parsed
  WHERE json_valid(js) AND json_type(js) = 'ARRAY'
    AND len(list_filter(json_extract(js, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
), genre_table AS (
  SELECT id, unnest(list_transform(json_extract(js, '$[*]'),
                                   lambda x: json_extract_string(x, '$.name'))) AS genre
  FROM valid
)"""

GENRE_TABLE_SQL = GENRE_ROWS_SQL + "\nSELECT id, genre FROM genre_table"

GENRE_COUNTS_SQL = GENRE_ROWS_SQL + """
SELECT genre, CAST(count(*) AS BIGINT) AS n FROM genre_table GROUP BY genre"""

TOP_GENRES_SQL = GENRE_ROWS_SQL + """
SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre) - 1 AS INTEGER) AS genreRank
FROM (SELECT genre, CAST(count(*) AS BIGINT) AS n FROM genre_table
      WHERE genre IS NOT NULL GROUP BY genre) c
ORDER BY n DESC, genre LIMIT 5"""

_PRIMARY_SQL = GENRE_ROWS_SQL + """, ranks AS (
  SELECT genre, CAST(row_number() OVER (ORDER BY n DESC, genre) - 1 AS INTEGER) AS genreRank
  FROM (SELECT genre, count(*) AS n FROM genre_table WHERE genre IS NOT NULL GROUP BY genre) c
  ORDER BY n DESC, genre LIMIT 5
), chosen AS (
  SELECT g.id, {pick}(r.genreRank) AS genreRank
  FROM genre_table g JOIN ranks r ON g.genre = r.genre GROUP BY g.id
)
SELECT c.id, c.genreRank, r.genre FROM chosen c JOIN ranks r ON c.genreRank = r.genreRank"""

PRIMARY_GENRE_SQL = _PRIMARY_SQL.replace("{pick}", "max")
PRIMARY_GENRE_COMMONEST_SQL = _PRIMARY_SQL.replace("{pick}", "min")

GENRE_SHARES_SQL = GENRE_ROWS_SQL + """
SELECT genre, CAST(count(*) AS BIGINT) AS n,
       CAST(100.0 * count(*) AS DOUBLE) / (SELECT count(*) FROM movies_metadata) AS pct
FROM genre_table WHERE genre IS NOT NULL GROUP BY genre"""

GENRE_COOCCURRENCE_SQL = GENRE_ROWS_SQL + """, pairs AS (
  SELECT DISTINCT id, genre FROM genre_table WHERE genre IS NOT NULL
)
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS n_movies
FROM pairs a JOIN pairs b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

GENRE_YEAR_COUNTS_SQL = GENRE_ROWS_SQL + """, pairs AS (
  SELECT DISTINCT id, genre FROM genre_table WHERE genre IS NOT NULL
), years AS (
  SELECT DISTINCT id, CAST(substr(release_date, 1, 4) AS INTEGER) AS year FROM movies_metadata
  WHERE regexp_full_match(substr(release_date, 1, 4), '[0-9]+')
)
SELECT p.genre, y.year, CAST(count(*) AS BIGINT) AS n_movies
FROM pairs p JOIN years y ON p.id = y.id GROUP BY p.genre, y.year"""
