"""Poster downloads from file:// URLs: present files land, missing ones fail and are retried."""

import os

from pyspark.sql import functions as F

from pngmaker import png
from reelframe.operators.fetch import fetch_posters
from reelframe.operators.posters import posters_to_fetch


def test_fetch_and_retry(spark, scratch):
    remote = os.path.join(scratch, "remote")
    os.makedirs(remote)
    with open(os.path.join(remote, "a.png"), "wb") as out:
        out.write(png([[(1, 2, 3)]]))
    movies = spark.createDataFrame([("1", "/a.png"), ("2", "/b.png"), ("3", "/a.png")],
                                   "id string, poster_path string")
    files = spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, "
                                      "content binary")
    cache = os.path.join(scratch, "cache")
    todo = posters_to_fetch(movies, files, f"file://{remote}")
    status = {r.file_name: r.status for r in fetch_posters(todo, cache, 2).collect()}
    assert status == {"a.png": "ok", "b.png": "failed"}
    assert sorted(os.listdir(cache)) == ["a.png"]
    listing = (spark.read.format("binaryFile").load(cache)
               .select("path", "modificationTime", "length", "content"))
    again = posters_to_fetch(movies, listing, f"file://{remote}")
    assert [r.file_name for r in again.collect()] == ["b.png"]
