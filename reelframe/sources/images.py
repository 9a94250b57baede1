"""Decode poster files on the executors.

The poster cache arrives as a binary file listing (``path``,
``modificationTime``, ``length``, ``content``), the shape of Spark's
``binaryFile`` source.  Each file is reduced to a few numbers inside an
Arrow-batched pandas UDF, right where its bytes are read, so no image bytes
cross a shuffle; everything downstream is plain Spark SQL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import file_image_id, rgb_to_hsv
from ..functions.png import hue_bins, read_pngs
from ..session import path_exists

DECODED_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("sum_r", T.LongType()),
    T.StructField("sum_g", T.LongType()),
    T.StructField("sum_b", T.LongType()),
    T.StructField("hues", T.ArrayType(T.LongType())),
])

COLOUR_COLUMNS = ["avg_r", "avg_g", "avg_b", "avg_h", "avg_s", "avg_v"]


@F.pandas_udf(DECODED_TYPE)
def _decode_summary(content: pd.Series) -> pd.DataFrame:
    rows = [(*head, *((None,) * 4 if colours is None else (*colours.sum(axis=0).tolist(), hue_bins(colours))))
            for head, colours in read_pngs(content)]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED_TYPE.fields])


#: Decoding is deterministic, but marking the UDF otherwise keeps Catalyst from
#: copying it into filters pushed below the projection, which would decode
#: every file twice.
decode_summary = _decode_summary.asNondeterministic()


def read_poster_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a poster cache folder with Spark's ``binaryFile`` source."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folder))


@F.pandas_udf(T.StructType(DECODED_TYPE.fields[4:7]))
def _channel_sums(data: pd.Series) -> pd.DataFrame:
    sums = [np.frombuffer(d, dtype=np.uint8).reshape(-1, 3).sum(axis=0, dtype=np.int64) for d in data]
    return pd.DataFrame(np.array(sums, dtype=np.int64).reshape(-1, 3)[:, ::-1], columns=["sum_r", "sum_g", "sum_b"])


channel_sums = _channel_sums.asNondeterministic()


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(path, img_id, image) for three-channel images below a folder, with Spark's ``image`` source.

    It decodes PNG, JPEG and other formats.  Empty and unreadable files, greyscale and translucent
    images give no rows.  Pixel bytes are in BGR order.
    """
    images = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True)
              .load(folder))
    return (images.where(F.col("image.nChannels") == 3)
            .select(F.col("image.origin").alias("path"), file_image_id("image.origin").alias("img_id"), "image"))


def image_channel_sums(images: DataFrame) -> DataFrame:
    """``read_image_folder`` rows with width, height, sum_r, sum_g and sum_b in place of path and pixels."""
    return _with_sums(images).drop("path")


def _with_sums(images: DataFrame) -> DataFrame:
    return (images.select("path", "img_id", "image.width", "image.height", channel_sums("image.data").alias("s"))
            .select("path", "img_id", "width", "height", "s.*"))


def image_folder_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Colour summary of every three-channel image file below ``folder``."""
    return with_colour_means(_with_sums(read_image_folder(spark, folder))).select(
        "path", "img_id", "pixels", *COLOUR_COLUMNS)


def decode_posters(files: DataFrame) -> DataFrame:
    """One row per file: path, modificationTime, length, img_id, status, channels, width, height, sums, hues.

    ``hues`` counts the pixels without a hue and those in each twelfth of the colour circle.

    The bytes are reduced where they are read; only the summary columns
    travel further.
    """
    summary = decode_summary(F.col("content"))
    return (files
            .select("path", "modificationTime", "length",
                    file_image_id("path").alias("img_id"),
                    summary.alias("d"))
            .select("path", "modificationTime", "length", "img_id", "d.*"))


def with_colour_means(decoded: DataFrame) -> DataFrame:
    """Mean RGB (channel sums / (255 x pixels)) and HSV from those means."""
    pixels = F.col("width").cast("bigint") * F.col("height")
    denom = (pixels * 255).cast("double")
    r = F.col("sum_r").cast("double") / denom
    g = F.col("sum_g").cast("double") / denom
    b = F.col("sum_b").cast("double") / denom
    out = decoded.withColumn("pixels", pixels).withColumns({"avg_r": r, "avg_g": g, "avg_b": b})
    h, s, v = rgb_to_hsv(F.col("avg_r"), F.col("avg_g"), F.col("avg_b"))
    return out.withColumns({"avg_h": h, "avg_s": s, "avg_v": v})


#: What tells one version of a cached file from another.
FILE_VERSION = ["path", "modificationTime", "length"]


def store_decoded(files: DataFrame, table: str) -> DataFrame:
    """Decode the files whose version ``table`` lacks, add them to it, and return the table.

    Only the listing columns of known files are read.  Repeating an interrupted call is safe:
    versions already stored are skipped.
    """
    spark = files.sparkSession
    new = files
    if path_exists(spark, table):
        known = spark.read.parquet(table).select(*FILE_VERSION)
        missing = files.select(*FILE_VERSION).join(known, FILE_VERSION, "left_anti").distinct()
        new = None if missing.isEmpty() else files.join(missing, FILE_VERSION, "left_semi")
    if new is not None:
        decode_posters(new).write.mode("append").parquet(table)
    return spark.read.parquet(table).dropDuplicates(FILE_VERSION)


def decoded_listing(files: DataFrame, table: str) -> DataFrame:
    """:func:`decode_posters` of the listed files, of which only new versions are decoded."""
    return store_decoded(files, table).join(files.select(*FILE_VERSION), FILE_VERSION, "left_semi")


def as_decoded(files: DataFrame) -> DataFrame:
    """A cache listing decoded; rows that are decoded already stay as they are."""
    return decode_posters(files) if "content" in files.columns else files


def file_colours(files: DataFrame) -> DataFrame:
    """Colour summary of every cached file with three channels.

    Columns: path, modificationTime, img_id, pixels, hues and the six colour values.
    """
    ok = as_decoded(files).where(F.col("status") == "ok")
    return with_colour_means(ok).select("path", "modificationTime", "img_id", "pixels", "hues", *COLOUR_COLUMNS)
