"""Poster cache jobs: coverage, quality reports, fetch lists and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import posters as pos
from ..operators.fetch import download_files, fetch_posters
from ..session import path_exists
from ..sources.images import read_poster_folder
from ..sources.tables import POSTER_FILES_SCHEMA, read_table, table_path
from ..streaming.poster_stream import stream_catalog, stream_poster_stats
from . import common as c


def posters_to_fetch(spark: SparkSession, root: str,
                     base_url: str = pos.DEFAULT_BASE_URL) -> DataFrame:
    """Listed posters the cache lacks, with their download URLs."""
    return pos.posters_to_fetch(c.movies(spark, root), c.poster_files(spark, root), base_url)


def poster_sync(spark: SparkSession, root: str, base_url: str = pos.DEFAULT_BASE_URL,
                cache_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Download every uncached listed poster; one status row per file.

    Files go to a table of files next to the job's other tables, on any storage that Spark can write.
    With ``cache_dir``, a folder that every machine mounts, they are saved as single files there.
    Files already in the given listing or downloaded before are skipped, so a second run retries only
    the failures.
    """
    cached, movies = c.poster_files(spark, root), c.movies(spark, root)
    if cache_dir is None:
        status = sync_poster_table(spark, movies, cached, base_url, c.out_path(spark, root, "poster_cache"), parallelism)
        return c.materialize(spark, root, "poster_sync_status", status)
    if path_exists(spark, cache_dir):
        downloaded = read_poster_folder(spark, cache_dir).select(
            *[f.name for f in POSTER_FILES_SCHEMA.fields])
        cached = cached.unionByName(downloaded)
    status = fetch_posters(pos.posters_to_fetch(movies, cached, base_url), cache_dir, parallelism)
    return c.materialize(spark, root, "poster_sync_status", status)


def sync_poster_table(spark: SparkSession, movies: DataFrame, cached: DataFrame, base_url: str, table: str,
                      parallelism: int = 8) -> DataFrame:
    """Download the listed posters that neither ``cached`` nor the file table holds; status per file.

    ``table`` gets a folder ``files`` with the columns of a cache listing and a folder ``status`` with the
    outcome of every attempt.  Both grow with each run; files already there are never fetched again.
    """
    files, attempts = f"{table}/files", f"{table}/status"
    held = cached
    if path_exists(spark, files):
        held = held.unionByName(spark.read.schema(POSTER_FILES_SCHEMA).parquet(files))
    todo = pos.posters_to_fetch(movies, held, base_url)
    fetched = c.cut_lineage(spark, download_files(todo, parallelism))  # downloads happen once
    columns = [f.name for f in POSTER_FILES_SCHEMA.fields]
    fetched.where("status = 'ok'").select(*columns).write.mode("append").parquet(files)
    status = fetched.select("file_name", "url", "status", "n_bytes", "error",
                            F.when(F.col("status") == "ok", F.sha2("content", 256)).alias("sha256"))
    status.withColumn("attempted_at", F.current_timestamp()).write.mode("append").parquet(attempts)
    return status


def poster_download_table(spark: SparkSession, movies: DataFrame, base_url: str, table: str) -> DataFrame:
    """(file_name, status, n_bytes, sha256) of every listed poster, after fetching those the table lacks."""
    nothing = spark.createDataFrame([], POSTER_FILES_SCHEMA)
    sync_poster_table(spark, movies, nothing, base_url, table)
    # The latest attempt counts; a file that arrived is not asked for again.
    newest = (spark.read.parquet(f"{table}/status").groupBy("file_name")
              .agg(F.max_by(F.struct("status", "n_bytes", "sha256"), "attempted_at").alias("s")))
    listed = pos.posters_to_fetch(movies, nothing, base_url).select("file_name")
    return newest.join(listed, "file_name", "left_semi").select("file_name", "s.*")


def poster_stats_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Poster stats kept current from the cache listing read as a stream."""
    table = c.stream_path(spark, root, "poster_stats_stream", c.poster_files_path(root))
    return stream_poster_stats(spark, c.movies(spark, root), c.poster_files_path(root), table)


def movie_catalog_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalog kept current from metadata and poster files read as streams."""
    table = c.stream_path(spark, root, "catalog_stream", c.poster_files_path(root))
    return stream_catalog(spark, table_path(root, "movies_metadata"), c.poster_files_path(root), table)


def poster_decode_report(spark: SparkSession, root: str) -> DataFrame:
    """Status of every cached file and whether a movie lists it; unusable files quarantined."""
    report = pos.poster_decode_report(c.movies(spark, root), c.decoded_posters(spark, root))
    report = c.materialize(spark, root, "poster_decode_report", report)
    c.materialize(spark, root, "poster_quarantine", report.where(report.status != "ok"))
    return report


def poster_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listed posters counted by cache outcome."""
    return pos.poster_coverage_summary(c.movies(spark, root), c.decoded_posters(spark, root))


def poster_file_colours(spark: SparkSession, root: str) -> DataFrame:
    """Colour summary of every decodable cached file."""
    return pos.poster_file_colours(c.decoded_posters(spark, root))


def poster_hue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How the pixels of every listed poster spread over the hues."""
    return pos.hue_histogram(c.movies(spark, root), c.decoded_posters(spark, root))


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several poster links and the fan-out they cause."""
    return pos.title_collisions(c.movies(spark, root))


# DuckDB statements of what the listing jobs return, over the raw tables.
TITLE_COLLISIONS_SQL = """
SELECT title, CAST(count(*) AS BIGINT) AS n_movies,
       CAST(count(*) FILTER (WHERE poster_path IS NOT NULL AND poster_path <> '') AS BIGINT) AS n_links,
       CAST(count(*) * count(*) FILTER (WHERE poster_path IS NOT NULL AND poster_path <> '')
            AS BIGINT) AS pairs
FROM movies_metadata WHERE title IS NOT NULL GROUP BY title
HAVING count(*) FILTER (WHERE poster_path IS NOT NULL AND poster_path <> '') >= 2"""

POSTERS_TO_FETCH_SQL = """
WITH listed AS (
  SELECT substr(poster_path, 2) AS file_name, min(poster_path) AS poster_path
  FROM movies_metadata WHERE poster_path IS NOT NULL AND poster_path <> ''
  GROUP BY substr(poster_path, 2)
), cached AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM poster_files WHERE length > 0
)
SELECT l.file_name, 'https://posters.example.org/w92' || l.poster_path AS url
FROM listed l WHERE l.file_name NOT IN (SELECT file_name FROM cached)"""


def poster_sync_failures(spark: SparkSession, root: str, min_runs: int = 2) -> DataFrame:
    """Posters that failed in several fetch runs, to tell dead links from passing trouble."""
    return pos.repeated_failures(read_table(spark, root, "poster_fetch_status"), min_runs)


POSTER_SYNC_FAILURES_SQL = """
WITH failed_runs AS (
  SELECT file_name, run_id FROM poster_fetch_status GROUP BY file_name, run_id
  HAVING count(*) FILTER (status = 'failed') > 0 AND count(*) FILTER (status = 'ok') = 0),
failures AS (
  SELECT s.* FROM poster_fetch_status s JOIN failed_runs r ON s.file_name = r.file_name AND s.run_id = r.run_id
  WHERE s.status = 'failed'),
files AS (
  SELECT file_name, count(DISTINCT run_id) AS n_failed_runs, min(attempted_at) AS first_failed_at,
         max(attempted_at) AS last_failed_at FROM failures GROUP BY file_name HAVING count(DISTINCT run_id) >= 2)
SELECT f.file_name, f.n_failed_runs, f.first_failed_at, f.last_failed_at,
       (SELECT max(error) FROM failures e WHERE e.file_name = f.file_name AND e.attempted_at = f.last_failed_at) AS last_error,
       EXISTS (SELECT 1 FROM poster_fetch_status o WHERE o.file_name = f.file_name AND o.status = 'ok'
               AND o.attempted_at > f.last_failed_at) AS resolved
FROM files f"""
