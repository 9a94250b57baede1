"""Poster decoding: hand-made PNGs with known pixels, and agreement with Spark's image source."""

import os
import random

import numpy as np
import pytest

from pngmaker import png
from reelframe.functions.png import summarize_png


def rgb_sums(pixels):
    flat = [p for row in pixels for p in row]
    return tuple(sum(p[i] for p in flat) for i in range(3))


def test_rgb_all_filters_and_interlace():
    rng = random.Random(7)
    pixels = [[(rng.randrange(256), rng.randrange(256), rng.randrange(256)) for _ in range(11)]
              for _ in range(9)]
    want = ("ok", 3, 11, 9, *rgb_sums(pixels))
    for filters in [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)]:
        assert summarize_png(png(pixels, filters=filters)) == want
        assert summarize_png(png(pixels, interlace=True, filters=filters)) == want


def test_sixteen_bit_rgb_scales_to_eight_bits():
    pixels = [[(65535, 0, 257 * 200)]]
    assert summarize_png(png(pixels, depth=16)) == ("ok", 3, 1, 1, 255, 0, 200)


def test_palette_images():
    palette = [(255, 0, 0), (0, 0, 255), (10, 20, 30)]
    pixels = [[0, 1], [2, 2]]
    want_sums = (255 + 20, 40, 255 + 60)
    assert summarize_png(png(pixels, colour=3, palette=palette)) == ("ok", 3, 2, 2, *want_sums)
    assert summarize_png(png(pixels, colour=3, palette=palette, trns=[255, 255])) == \
        ("ok", 3, 2, 2, *want_sums)
    assert summarize_png(png(pixels, colour=3, palette=palette, trns=[255, 0]))[:2] == \
        ("not_rgb", 4)
    assert summarize_png(png(pixels, colour=3, depth=2, palette=palette)) == \
        ("ok", 3, 2, 2, *want_sums)


def test_other_channel_counts_are_not_rgb():
    assert summarize_png(png([[7, 9]], colour=0))[:4] == ("not_rgb", 1, 2, 1)
    assert summarize_png(png([[(7, 255)]], colour=4))[:2] == ("not_rgb", 2)
    assert summarize_png(png([[(1, 2, 3, 4)]], colour=6))[:2] == ("not_rgb", 4)


def test_broken_files():
    good = png([[(1, 2, 3)] * 6] * 9)
    assert summarize_png(b"") [0] == "empty"
    assert summarize_png(None)[0] == "empty"
    assert summarize_png(b"nope")[0] == "undecodable"
    assert summarize_png(good[:30])[0] == "undecodable"
    assert summarize_png(good[:45])[0] == "undecodable"
    assert summarize_png(os.urandom(40))[0] == "undecodable"


def test_agrees_with_spark_image_source(spark, data_dir, scratch):
    """The Java decoder behind spark.read.format('image') sets the expected behaviour."""
    import pandas as pd
    files = pd.read_parquet(os.path.join(data_dir, "odd", "poster_files.parquet"))
    folder = os.path.join(scratch, "posters")
    os.makedirs(folder)
    ours = {}
    for i, content in enumerate(files["content"]):
        name = f"f{i:05d}.png"
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
        ours[name] = summarize_png(content)
    images = (spark.read.format("image").option("dropInvalid", True).load(folder)
              .select("image.origin", "image.nChannels", "image.width", "image.height",
                      "image.data").collect())
    decoded = {}
    for row in images:
        name = row.origin.rsplit("/", 1)[-1]
        data = np.frombuffer(row.data, dtype=np.uint8)
        if row.nChannels == 3:
            bgr = data.reshape(-1, 3).astype(np.int64).sum(axis=0)
            decoded[name] = ("ok", 3, row.width, row.height, int(bgr[2]), int(bgr[1]), int(bgr[0]))
        else:
            decoded[name] = ("not_rgb", row.width, row.height)
    readable = {n for n, s in ours.items() if s[0] in ("ok", "not_rgb")}
    assert readable == set(decoded)
    for name, spark_view in decoded.items():
        mine = ours[name]
        if spark_view[0] == "ok":
            assert mine == spark_view, name
        else:
            assert mine[0] == "not_rgb" and (mine[2], mine[3]) == spark_view[1:], name
