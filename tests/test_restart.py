"""Tables and progress survive the session that made them."""

import os
import subprocess
import sys

import pandas as pd

from reelframe.operators.fetch import fetch_posters
from reelframe.functions.columns import all_digits, parse_genres
from reelframe.functions.png import UNDECODABLE, summarize_png

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SESSION = """
import sys
from reelframe.session import build_session
from reelframe.plans import streams
spark = build_session("restart", "local[2]", 2, {"spark.checkpoint.dir": sys.argv[2]})
rows = streams.ratings_stream_movie_counts(spark, sys.argv[1]).collect()
print("EVENTS", sum(r.n_events for r in rows))
"""


def run_session(feed, shared):
    done = subprocess.run([sys.executable, "-c", SESSION, feed, shared], capture_output=True, text=True,
                          cwd=ROOT, timeout=180, env=os.environ | {"PYTHONPATH": ROOT})
    assert "EVENTS" in done.stdout, done.stderr[-2000:]
    return int(done.stdout.split("EVENTS")[1])


def write_feed(path, users, age_days=0):
    table = pd.DataFrame({"userId": users, "movieId": 1, "rating": 4.0, "timestamp": 1_000_000_000})
    table.to_parquet(path)
    stamp = os.stat(path).st_mtime - age_days * 86_400
    os.utime(path, (stamp, stamp))


def test_second_session_resumes_and_sees_old_and_replaced_files(scratch):
    feed = os.path.join(scratch, "ratings.parquet")
    os.makedirs(feed)
    write_feed(os.path.join(feed, "a.parquet"), [1, 2])
    assert run_session(scratch, os.path.join(scratch, "shared")) == 2
    write_feed(os.path.join(feed, "b.parquet"), [3], age_days=30)
    assert run_session(scratch, os.path.join(scratch, "shared")) == 3
    write_feed(os.path.join(feed, "a.parquet"), [1, 2, 4, 5])
    assert run_session(scratch, os.path.join(scratch, "shared")) == 5


def test_posters_stay_inside_a_mounted_cache(spark, scratch):
    todo = spark.createDataFrame([("/x.png", "file:///none"), ("../x.png", "file:///none")],
                                 "file_name string, url string")
    status = fetch_posters(todo, os.path.join(scratch, "cache"), 1).collect()
    assert [r.status for r in status] == ["failed", "failed"]
    assert all("not a file name" in r.error for r in status)
    try:
        fetch_posters(todo, "hdfs://host/cache", 1)
        raise AssertionError("a folder that is not mounted was accepted")
    except ValueError:
        pass


def test_header_with_absurd_size_is_undecodable():
    # a picture header made up for the test: four thousand million pixels a side, no data
    header = (0xFFFFFFF0).to_bytes(4, "big") * 2 + bytes([8, 2, 0, 0, 0])
    data = b"\x89PNG\r\n\x1a\n"
    for kind, body in ((b"IHDR", header), (b"IDAT", b"x"), (b"IEND", b"")):
        data += len(body).to_bytes(4, "big") + kind + body + bytes(4)
    assert summarize_png(data) == (*UNDECODABLE, None, None, None)


def test_genre_lists_and_digits(spark):
    texts = ["[{'name': 'Drama'}]", "[{'name': 'Drama'}] junk", "[{'name': 'Drama'}] junk]",
             "[{'name': 'Drama'}]} [", "[null, {'name': 'War'}]", "[{'id': 1}]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_genres("t").alias("g")).collect()
    assert [None if r.g is None else [g.name for g in r.g] for r in rows] == [
        ["Drama"], None, None, None, ["War"], [None]]
    digits = spark.createDataFrame([("12",), ("12\n",), ("9" * 30,), ("",)], "t string")
    assert [r[0] for r in digits.select(all_digits("t")).collect()] == [True, False, True, False]
