"""Sources and sinks: exact round trips, and the poster jobs against independent computations."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle_compare import normalize
from reelframe.operators import posters as pos
from reelframe.plans import explore
from reelframe.sources import images
from reelframe.sources.tables import read_metadata, read_poster_files


def test_image_folder_scan_matches_decoder(spark, data_dir, scratch):
    files = pd.read_parquet(os.path.join(data_dir, "odd", "poster_files.parquet"))
    folder = os.path.join(scratch, "posters")
    os.makedirs(folder)
    for path, content in zip(files["path"], files["content"]):
        with open(os.path.join(folder, path.rsplit("/", 1)[-1]), "wb") as out:
            out.write(content)
    scanned = images.image_channel_sums(images.read_image_folder(spark, folder))
    decoded = (images.decode_posters(read_poster_files(spark, os.path.join(data_dir, "odd")))
               .where(F.col("status") == "ok")
               .select("img_id", "width", "height", "sum_r", "sum_g", "sum_b"))
    assert normalize(scanned.collect()) == normalize(decoded.collect())


def test_catalog_and_coverage_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    movies = read_metadata(spark, root).toPandas()
    stats = pos.poster_stats(read_metadata(spark, root),
                             read_poster_files(spark, root)).toPandas()
    links = movies[movies.poster_path.notna() & (movies.poster_path != "")].copy()
    links["img_id"] = links.poster_path.map(lambda p: os.path.splitext(p)[0][1:])
    from reelframe.operators.genres import genre_table
    bridge = genre_table(read_metadata(spark, root)).toPandas()
    want = (movies[["id", "title", "release_date"]].dropna(subset=["title"])
            .merge(links[["img_id", "title"]], on="title")
            .merge(stats, on="img_id").merge(bridge, on="id"))
    got = explore.movie_catalog(spark, root).toPandas()
    assert len(got) == len(want)
    cols = ["id", "img_id", "genre", "avg_h"]
    key = lambda df: sorted(map(tuple, df[cols].astype(str).values.tolist()))
    assert key(got) == key(want)
    report = pos.poster_decode_report(read_metadata(spark, root),
                                      read_poster_files(spark, root)).toPandas()
    order = ["ok", "not_rgb", "undecodable", "empty"]
    best = report.groupby("img_id").status.apply(lambda s: min(s, key=order.index))
    listed = links.img_id.unique()
    expected = pd.Series([best.get(i, "no_file") for i in listed]).value_counts().to_dict()
    summary = {r.status: r.n for r in pos.poster_coverage_summary(
        read_metadata(spark, root), read_poster_files(spark, root)).collect()}
    assert summary == expected
