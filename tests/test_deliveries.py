"""Deliveries as files: CSV with image files, downloads into a table, and streams of both."""

import hashlib
import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle_compare import normalize
from pngmaker import png
from reelframe.operators import catalog as cat
from reelframe.operators import genres as gen
from reelframe.operators import posters as pos
from reelframe.plans.posters import poster_download_table
from reelframe.sources.tables import POSTER_FILES_SCHEMA, read_metadata, read_poster_files, table_path
from reelframe.streaming import poster_stream as ps

# A made-up dump; its columns come in another order than in the tables.
DUMP = '''title,genres,id,poster_path,release_date,other
"Say ""Hi"", twice
 ","[{'name': 'Drama'}, {'name': ""Children's""}]",1,/a b.png,1999-01-01,x
 été ,[{'name': 'War'}],2,/photo.jpg,,x
None,[{'name': 'War'}],3,/missing.png,2000-01-01,x
Empty,[{'name': 'War'}],4,/empty.png,2000-01-01,x
Grey,[{'name': 'War'}],5,/grey.png,2000-01-01,x
,[{'name': 'War'}],6,/a b.png,2000-01-01,x
'''


def write_jpeg(spark, path, colour):
    image_io = spark._jvm.javax.imageio.ImageIO
    image = spark._jvm.java.awt.image.BufferedImage(16, 16, 1)
    for x in range(16):
        for y in range(16):
            image.setRGB(x, y, colour)
    assert image_io.write(image, "jpg", spark._jvm.java.io.File(path))


def test_downloads_into_a_table_retry_only_failures(spark, scratch):
    server = os.path.join(scratch, "server")
    os.makedirs(server)
    files = {"a.png": b"one", "b c%20.png": b"two"}
    for name, data in files.items():
        with open(os.path.join(server, name), "wb") as out:
            out.write(data)
    movies = spark.createDataFrame([(f"/{n}",) for n in [*files, *files, "late.png"]] + [(None,), ("",)],
                                   "poster_path string")
    table = os.path.join(scratch, "cache")

    def run():
        found = poster_download_table(spark, movies, f"file://{server}", table)
        return {r.file_name: (r.status, r.n_bytes, r.sha256) for r in found.collect()}

    want = {n: ("ok", len(d), hashlib.sha256(d).hexdigest()) for n, d in files.items()}
    assert run() == want | {"late.png": ("failed", 0, None)}
    with open(os.path.join(server, "late.png"), "wb") as out:
        out.write(b"three")
    os.remove(os.path.join(server, "a.png"))  # it is not asked for again
    assert run() == want | {"late.png": ("ok", 5, hashlib.sha256(b"three").hexdigest())}
    stored = spark.read.schema(POSTER_FILES_SCHEMA).parquet(f"{table}/files").collect()
    assert sorted(bytes(r.content) for r in stored) == [b"one", b"three", b"two"]
    assert spark.read.parquet(f"{table}/status").count() == 4


def test_incremental_catalog_equals_the_batch_catalog(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    source, target = {}, {}
    for name in ("movies_metadata", "poster_files"):
        table = pq.read_table(table_path(root, name))
        source[name] = [table.take(list(range(i, len(table), 3))) for i in range(3)]
        target[name] = os.path.join(scratch, name)
        os.makedirs(target[name])

    def deliver(name, part):
        pq.write_table(source[name][part], os.path.join(target[name], f"{part}.parquet"))

    def run():
        return ps.stream_catalog(spark, target["movies_metadata"], target["poster_files"],
                                 os.path.join(scratch, "catalog"), files_per_batch=1)

    deliver("movies_metadata", 0)
    deliver("poster_files", 2)
    run()
    for name, part in (("poster_files", 0), ("movies_metadata", 2), ("poster_files", 1), ("movies_metadata", 1)):
        deliver(name, part)
    rows = normalize([tuple(r) for r in run().collect()])
    movies, files = read_metadata(spark, root), read_poster_files(spark, root)
    want = cat.movie_catalog(movies, pos.poster_link_table(movies), pos.poster_stats(movies, files),
                             gen.genre_table(movies))
    assert rows == normalize([tuple(r) for r in want.collect()])
    stored = spark.read.parquet(os.path.join(scratch, "catalog", "current"))
    assert normalize([tuple(r) for r in stored.collect()]) == rows
    decoded = spark.read.parquet(os.path.join(scratch, "catalog", "posters", "decoded"))
    assert decoded.count() == decoded.select("path").distinct().count() == files.count()


def test_replaced_posters_count_by_modification_time(spark, scratch):
    movies = spark.createDataFrame([("/a.png",)], "poster_path string")
    feed = os.path.join(scratch, "feed")
    for number, (day, colour) in enumerate([(2, (255, 0, 0)), (1, (0, 0, 255)), (3, (0, 255, 0))]):
        row = [("file:/p/a.png", datetime(2026, 1, day), 9, png([[colour]]))]
        spark.createDataFrame(row, POSTER_FILES_SCHEMA).write.mode("append").parquet(feed)
        found = ps.stream_poster_stats(spark, movies, feed, os.path.join(scratch, "stats")).select(
            F.round(F.col("avg_h") * 3).cast("int")).collect()
        assert [r[0] for r in found] == [[0], [0], [1]][number]
