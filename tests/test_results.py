"""Results of jobs that SQL cannot state, computed again with pandas from the catalog or the stored tables."""

import colorsys
import os

import numpy as np
import pytest
from reelframe.operators.ratings import rating_id_agreement
from reelframe.plans import explore, genre_model, posters
from reelframe.sources.tables import METADATA_SCHEMA


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def catalog(spark, root):
    table = explore.movie_catalog(spark, root).toPandas()
    head = table.release_date.str[:4]
    return table.assign(year=head.where(head.str.fullmatch("[0-9]+")).astype(float))


def rainbow(hue):
    """Fully saturated colour of a hue."""
    return colorsys.hsv_to_rgb(hue, 1, 1)


def test_scatter_data(spark, root, catalog):
    found = explore.hsv_distribution(spark, root).toPandas()
    assert len(found) == len(catalog)
    assert np.allclose(found["size"], found.avg_s * 5 + 2)
    assert np.allclose(found[["r", "g", "b"]], [rainbow(h) for h in found.avg_h])
    assert sorted(found.avg_h.round(9)) == sorted(catalog.avg_h.round(9))
    by_year = explore.hue_over_time(spark, root).toPandas()
    dated = catalog[catalog.year.notna()]
    assert sorted(zip(by_year.year, by_year.avg_h)) == sorted(zip(dated.year.astype(int), dated.avg_h))
    assert np.allclose(by_year[["r", "g", "b"]], [rainbow(h) for h in by_year.avg_h])


def test_yearly_and_genre_means(spark, root, catalog):
    found = explore.yearly_hue_summary(spark, root).toPandas().set_index("year").sort_index()
    want = catalog[catalog.year.notna()].groupby("year").agg(
        n=("id", "size"), n_movies=("id", "nunique"), mean_h=("avg_h", "mean"), mean_s=("avg_s", "mean"),
        mean_v=("avg_v", "mean"))
    assert np.allclose(found[want.columns], want)
    training = explore.genre_training_set(spark, root).toPandas()
    profile = explore.genre_colour_profile(spark, root).toPandas().set_index("genre").sort_index()
    want = training.groupby("genre").agg(n=("id", "size"), mean_h=("avg_h", "mean"), mean_s=("avg_s", "mean"),
                                         mean_v=("avg_v", "mean"))
    assert np.allclose(profile[want.columns], want)
    preview = explore.training_set_preview(spark, root).toPandas().sort_values("pos")
    first = training.sort_values(["id", "img_id", "genre"])[:20]
    assert preview.pos.tolist() == list(range(1, 21))
    assert preview[["id", "img_id", "genre"]].values.tolist() == first[["id", "img_id", "genre"]].values.tolist()


def test_file_colours_and_hues_agree(spark, root):
    colours = posters.poster_file_colours(spark, root).toPandas()
    hsv = np.array([colorsys.rgb_to_hsv(*c) for c in colours[["avg_r", "avg_g", "avg_b"]].values])
    assert np.allclose(hsv, colours[["avg_h", "avg_s", "avg_v"]])
    hues = posters.poster_hue_histogram(spark, root).toPandas()
    assert np.allclose(hues.groupby("img_id").share.sum(), 1) and (hues.n > 0).all()
    pixels = colours.drop_duplicates("img_id").set_index("img_id").pixels
    assert (hues.groupby("img_id").n.sum() == pixels[hues.img_id.unique()].sort_index()).all()


def test_tags_and_features(spark, root):
    tags = genre_model.genre_tag_probabilities(spark, root).toPandas()
    assert (tags.groupby(["id", "img_id"]).size() == 5).all() and tags.probability.between(0, 1).all()
    assert ((tags.probability - tags.listed) ** 2).mean() < ((tags.base_rate - tags.listed) ** 2).mean()
    compared = genre_model.poster_feature_comparison(spark, root).toPandas().set_index("feature_set")
    assert set(compared.index) == {"mean", "hues", "both"} and compared.n_test.nunique() == 1
    assert (compared.accuracy > compared.baseline_accuracy).all()


def test_id_agreement(spark):
    movies = spark.createDataFrame(
        [{"id": i, "vote_average": v, "vote_count": n} for i, v, n in [
            ("1", 2.0, 5), ("1", 9.0, 1), ("2", 4.0, 1), ("3", 6.0, 1), ("3", float("nan"), 9), ("4", 9.0, 0), ("x", 1.0, 1)]],
        METADATA_SCHEMA)
    latest = spark.createDataFrame([(u, m, float(m)) for u in range(3) for m in (1, 2, 3, 4)] + [(9, 1, 1.0)],
                                   "userId int, movieId int, rating double")
    agreed = rating_id_agreement(movies, latest, min_users=3).first()
    assert agreed.n_movies == 3 and agreed.correlation == pytest.approx(1)
    assert tuple(rating_id_agreement(movies, latest, min_users=4).first()) == (1, None)
