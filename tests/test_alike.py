"""Neighbours, stored colours and saved models."""

import os

import numpy as np
import pyarrow as pa
import pytest

from pngmaker import png
from reelframe.functions.png import hue_bins
from reelframe.operators.catalog import colour_separation
from reelframe.operators.posters import hue_histogram
from reelframe.operators.vectors import compare_cells
from reelframe.sources import images
from reelframe.sources.tables import POSTER_FILES_SCHEMA


def test_hues_of_known_pixels(spark):
    colours = [(255, 0, 0), (0, 255, 0), (0, 0, 255), (9, 9, 9), (255, 0, 128), (200, 100, 0)]
    want = {0: 1, 1: 1, 4: 1, 8: 1, -1: 1, 10: 1}
    found = hue_bins(np.array(colours))
    assert {i - 1: n for i, n in enumerate(found.tolist()) if n} == want
    movies = spark.createDataFrame([("/a.png",), ("/a.png",), ("/b.png",)], "poster_path string")
    files = spark.createDataFrame([("file:/x/a.png", None, 1, png([colours]))], POSTER_FILES_SCHEMA)
    rows = hue_histogram(movies, files).collect()
    assert {r.bin: r.n for r in rows} == want and abs(sum(r.share for r in rows) - 1) < 1e-12


def test_posters_are_decoded_once(spark, data_dir, scratch, monkeypatch):
    files = spark.read.parquet(os.path.join(data_dir, "odd", "poster_files.parquet"))
    table = os.path.join(scratch, "decoded")
    some = images.decoded_listing(files.where("path < 'file:/data/posters/w92/00003'"), table).count()
    assert images.decoded_listing(files, table).count() == files.count() > some
    monkeypatch.setattr(images, "decode_posters", None)  # nothing is left to decode
    assert images.decoded_listing(files, table).count() == files.count()


def test_colour_separation(spark):
    rows = [("b", 0.0, 0.0, 0.0), ("b", 0.2, 0.0, 0.0), ("a", 0.1, 0.3, 0.4), ("a", 0.1, 0.3, 0.4), ("c", 0.1, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "genre string, avg_h double, avg_s double, avg_v double")
    once = {(r.genre_a, r.genre_b): r for r in colour_separation(table).collect()}
    twice = {(r.genre_a, r.genre_b): r for r in colour_separation(table.union(table)).collect()}
    assert set(once) == {("a", "b"), ("a", "c"), ("b", "c")}
    ab = once["a", "b"]
    assert (ab.n_a, ab.n_b) == (2, 2) and abs(ab.distance - 0.5) < 1e-12 and abs(ab.spread - 0.005 ** 0.5) < 1e-12
    assert once["a", "c"].separation is None and once["b", "c"].separation == 0
    for pair, row in once.items():
        assert twice[pair].n_a == 2 * row.n_a
        assert all(twice[pair][c] == pytest.approx(row[c]) for c in ("distance", "spread", "separation"))


def test_lists_of_one_side_are_never_null(spark):
    items = spark.range(3).selectExpr("0L as cell", "id as movieId", "array(1D) as vector")
    users = spark.range(5).selectExpr("0L as cell", "id as userId", "array(1L) as seen")

    def count_nulls(held, batch):
        nulls = held["seen"].null_count + batch.column("vector").null_count
        return pa.RecordBatch.from_arrays([pa.array([nulls])], names=["n"])

    found = compare_cells(items, users, "n long", lambda held: held, count_nulls).collect()
    assert found and not any(r.n for r in found)
