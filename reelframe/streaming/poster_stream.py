"""Keep poster colours and the movie catalog current as files and metadata arrive.

Each micro-batch of the cache listing decodes the file versions that the table of decoded posters
lacks and adds them to it, so a version is decoded once however often a batch is replayed.  Metadata
rows are stored batch by batch.  Readers take the newest version of every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import genres as gen
from ..operators import posters as pos
from ..sources.images import store_decoded
from ..sources.tables import METADATA_SCHEMA, POSTER_FILES_SCHEMA
from .sink import read_partials, run_batches, run_to_end, stream_files, write_current


def newest_versions(decoded: DataFrame) -> DataFrame:
    """The decoded file with the latest modification time of every path."""
    columns = [c for c in decoded.columns if c != "path"]
    newest = decoded.groupBy("path").agg(F.max_by(F.struct(*columns), "modificationTime").alias("v"))
    return newest.select("path", "v.*")


def stream_decoded_posters(spark: SparkSession, files_path: str, table: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """What the cached files hold, after decoding those that arrived since the last run."""
    store = f"{table.rstrip('/')}/decoded"
    run_batches(stream_files(spark, POSTER_FILES_SCHEMA, files_path, files_per_batch), table,
                lambda batch, _: store_decoded(batch, store))
    # Of no files, the table is still made.
    return newest_versions(store_decoded(spark.createDataFrame([], POSTER_FILES_SCHEMA), store))


def stream_poster_stats(spark: SparkSession, movies: DataFrame, files_path: str, table: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """The poster colour table, one row per listed image, kept current as files arrive."""
    decoded = stream_decoded_posters(spark, files_path, table, files_per_batch)
    return write_current(pos.poster_stats(movies, decoded), table)


def stream_catalog(spark: SparkSession, movies_path: str, files_path: str, table: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """The movie catalog, kept current as metadata and poster files arrive in any order.

    Later arrivals complete earlier ones: the catalog is joined anew from the stored rows and colours,
    without decoding a poster again.
    """
    needed = ["id", "title", "release_date", "poster_path", "genres"]
    metadata = f"{table.rstrip('/')}/metadata"
    run_to_end(stream_files(spark, METADATA_SCHEMA, movies_path, files_per_batch), metadata,
               lambda batch: batch.select(*needed))
    schema = type(METADATA_SCHEMA)([f for f in METADATA_SCHEMA if f.name in needed])
    movies = read_partials(spark, metadata, schema).select(*needed)
    decoded = stream_decoded_posters(spark, files_path, f"{table.rstrip('/')}/posters", files_per_batch)
    return write_current(cat.movie_catalog(movies, pos.poster_link_table(movies), pos.poster_stats(movies, decoded),
                                           gen.genre_table(movies)), table)
