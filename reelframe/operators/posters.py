"""Poster tables: links, colour statistics, cache coverage and fetch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (file_name, has_poster, image_id, poster_file_name,
                                 poster_url)
from ..sources.images import COLOUR_COLUMNS, as_decoded, file_colours

#: Default download location of w92 posters.
DEFAULT_BASE_URL = "https://posters.example.org/w92"

#: Order in which a file's status counts for a listed poster, best first.
STATUS_ORDER = ["ok", "not_rgb", "undecodable", "empty"]


def poster_link_table(movies: DataFrame) -> DataFrame:
    """(img_id, title) for every metadata row with a poster path."""
    return movies.where(has_poster("poster_path")).select(
        image_id("poster_path").alias("img_id"), F.col("title"))


def listed_image_ids(movies: DataFrame) -> DataFrame:
    """Distinct img_id named by some metadata poster path."""
    return movies.where(has_poster("poster_path")).select(image_id("poster_path").alias("img_id")).distinct()


def listed_posters(movies: DataFrame, colours: DataFrame, columns: list[str]) -> DataFrame:
    """``img_id`` and ``columns`` of the listed posters.

    When several files yield one img_id, the one with the smallest path wins.
    """
    best = (colours.groupBy("img_id").agg(F.min(F.struct("path", *columns)).alias("b"))
            .select("img_id", *[F.col("b")[c].alias(c) for c in columns]))
    return best.join(listed_image_ids(movies), "img_id", "left_semi")


def poster_stats(movies: DataFrame, files: DataFrame) -> DataFrame:
    """(img_id, avg_r, avg_g, avg_b, avg_h, avg_s, avg_v) for listed, decodable posters.

    Here and below, ``files`` is a cache listing or its decoded form.
    """
    return listed_posters(movies, file_colours(files), COLOUR_COLUMNS)


def hue_histogram(movies: DataFrame, files: DataFrame) -> DataFrame:
    """(img_id, bin, n, share): pixels of each listed poster by hue; bin -1 holds those without one."""
    posters = listed_posters(movies, file_colours(files), ["hues", "pixels"])
    return (posters.select("img_id", "pixels", F.posexplode("hues").alias("at", "n")).where(F.col("n") > 0)
            .select("img_id", (F.col("at") - 1).alias("bin"), "n", (F.col("n") / F.col("pixels")).alias("share")))


def poster_file_colours(files: DataFrame) -> DataFrame:
    """(path, img_id, pixels, colours) for every decodable file, listed or not."""
    return file_colours(files).select("path", "img_id", "pixels", *COLOUR_COLUMNS)


def poster_decode_report(movies: DataFrame, files: DataFrame) -> DataFrame:
    """(path, img_id, status, channels, width, height, listed) for every cached file."""
    listed = listed_image_ids(movies).withColumn("listed", F.lit(True))
    report = as_decoded(files).join(listed, "img_id", "left")
    return report.select("path", "img_id", "status", "channels", "width", "height",
                         F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def poster_coverage_summary(movies: DataFrame, files: DataFrame) -> DataFrame:
    """(status, n): listed posters by their best cache outcome, 'no_file' when absent."""
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(F.col("status") == name, F.lit(i)).otherwise(rank)
    best = (as_decoded(files).select("img_id", rank.alias("rank"))
            .groupBy("img_id").agg(F.min("rank").alias("rank")))
    status = F.lit("no_file")
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        status = F.when(F.col("rank") == i, F.lit(name)).otherwise(status)
    return (listed_image_ids(movies).join(best, "img_id", "left")
            .groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n")))


def title_collisions(movies: DataFrame) -> DataFrame:
    """(title, n_movies, n_links, pairs) for titles with at least two poster links.

    Both counts come from one aggregation over the metadata, since a link row
    is exactly a metadata row with a poster path.
    """
    per_title = (movies.where(F.col("title").isNotNull())
                 .groupBy("title")
                 .agg(F.count(F.lit(1)).alias("n_movies"),
                      F.count(F.when(has_poster("poster_path"), F.lit(1))).alias("n_links")))
    return (per_title.where(F.col("n_links") >= 2)
            .withColumn("pairs", F.col("n_movies") * F.col("n_links")))


def cached_file_names(files: DataFrame) -> DataFrame:
    """Names (after the last '/') of cached files that are not empty."""
    return files.where(F.col("length") > 0).select(file_name("path").alias("file_name"))


def posters_to_fetch(movies: DataFrame, files: DataFrame,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """(file_name, url) for each distinct listed poster file the cache lacks.

    Empty files count as missing, so failed downloads are retried.
    """
    listed = (movies.where(has_poster("poster_path"))
              .groupBy(poster_file_name("poster_path").alias("file_name"))
              .agg(F.min("poster_path").alias("poster_path")))
    missing = listed.join(cached_file_names(files).distinct(), "file_name", "left_anti")
    return missing.select("file_name", poster_url("poster_path", base_url).alias("url"))


def repeated_failures(attempts: DataFrame, min_runs: int = 2) -> DataFrame:
    """Posters whose download failed in at least ``min_runs`` runs, with the last error.

    A run failed for a file when it has a 'failed' attempt and no 'ok' one.  ``resolved`` tells
    whether the file arrived after its last failure.
    """
    failed, ok = F.col("status") == "failed", F.col("status") == "ok"
    runs = attempts.groupBy("file_name", "run_id").agg(
        F.min(F.when(failed, F.col("attempted_at"))).alias("first"),
        F.max(F.when(failed, F.struct("attempted_at", "error"))).alias("last"),
        F.max(F.when(ok, F.col("attempted_at"))).alias("arrived"))
    lost = F.col("last").isNotNull() & F.col("arrived").isNull()
    files = runs.groupBy("file_name").agg(
        F.count(F.when(lost, 1)).alias("n_failed_runs"),
        F.min(F.when(lost, F.col("first"))).alias("first_failed_at"),
        F.max(F.when(lost, F.col("last"))).alias("last"),
        F.max("arrived").alias("arrived"))
    return files.where(F.col("n_failed_runs") >= min_runs).select(
        "file_name", "n_failed_runs", "first_failed_at", F.col("last.attempted_at").alias("last_failed_at"),
        F.col("last.error").alias("last_error"),
        F.coalesce(F.col("arrived") > F.col("last.attempted_at"), F.lit(False)).alias("resolved"))
