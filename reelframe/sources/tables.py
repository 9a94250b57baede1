"""Declared schemas and readers for the three raw tables.

The metadata dump, the ratings feed and the poster-cache listing are read
with declared schemas (never inferred: inference costs an extra pass and
gives different types on clean and dirty data).  Parquet readers prune to
the columns a plan uses and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METADATA_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("runtime", T.DoubleType()),
])

#: The metadata columns as delivered in a text dump: every field a string.
METADATA_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in METADATA_SCHEMA.fields])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

POSTER_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FETCH_HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

SCHEMAS = {
    "poster_fetch_status": FETCH_HISTORY_SCHEMA,
    "movies_metadata": METADATA_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "poster_files": POSTER_FILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies_metadata")


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def read_poster_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poster_files")
