"""Shared wiring for the jobs: input tables, derived tables and output folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..operators import genres as gen
from ..operators import posters as pos
from ..session import checkpoint_root, output_dir
from ..sources.images import decoded_listing
from ..sources.tables import read_metadata, read_poster_files, read_ratings, table_path
from ..sources.text import write_table
from ..streaming.sink import current_table

log = logging.getLogger("reelframe")


def out_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the job over ``root`` keeps table ``name``."""
    return f"{output_dir(spark, root)}/{name}"


def stream_path(spark: SparkSession, root: str, name: str, source: str) -> str:
    """Where table ``name``, streamed from the files under ``source``, is kept."""
    return current_table(spark, source, out_path(spark, root, name))


def materialize(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing any earlier version) and read it back.

    Cuts the lineage, so model fitting and repeated actions reuse the rows
    instead of recomputing the joins, and survives lost executors.
    """
    return write_table(df, out_path(spark, root, name))


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's shared checkpoint folder.

    Each call gets its own files, so inputs of model fitting never change
    under a DataFrame that still reads them, and a lost executor costs no
    recomputation of the joins behind them.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_metadata(spark, root)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_ratings(spark, root)


def poster_files(spark: SparkSession, root: str) -> DataFrame:
    return read_poster_files(spark, root)


def ratings_path(root: str) -> str:
    return table_path(root, "ratings")


def poster_files_path(root: str) -> str:
    return table_path(root, "poster_files")


def genres(spark: SparkSession, root: str) -> DataFrame:
    return gen.genre_table(movies(spark, root))


def decoded_posters(spark: SparkSession, root: str) -> DataFrame:
    """What the cached files hold, from a stored table in which only new versions are decoded."""
    return decoded_listing(poster_files(spark, root), out_path(spark, root, "decoded_posters"))


def stats(spark: SparkSession, root: str) -> DataFrame:
    return pos.poster_stats(movies(spark, root), decoded_posters(spark, root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    m = movies(spark, root)
    return cat.movie_catalog(m, pos.poster_link_table(m), stats(spark, root), gen.genre_table(m))


def dated(spark: SparkSession, root: str) -> DataFrame:
    return cat.dated_catalog(catalog(spark, root))


def ranks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return gen.top_genres(gen.genre_counts(genres(spark, root)), k)


def primary(spark: SparkSession, root: str, k: int = 5, prefer: str = "rarest") -> DataFrame:
    g = genres(spark, root)
    return gen.primary_genre(g, gen.top_genres(gen.genre_counts(g), k), prefer)


def training_set(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cat.genre_training_set(primary(spark, root, k), dated(spark, root))
