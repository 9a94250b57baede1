"""Model jobs: row sets fixed by the split, quality laws, recommendation laws."""

import os

import pytest
from pyspark.sql import functions as F
from reelframe.plans import explore, genre_model


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forest_beats_majority_class(spark, root):
    predictions = genre_model.genre_classification(spark, root).cache()
    training = explore.genre_training_set(spark, root)
    split = genre_model.genre_split(spark, root)
    test_rows = training.join(split.where(F.col("side") == "test"), "id")
    assert predictions.count() == test_rows.count()
    labels = {r.genre for r in training.select("genre").distinct().collect()}
    assert {r.predictionLabel for r in predictions.collect()} <= labels
    acc = genre_model.genre_classifier_accuracy(spark, root).first()
    top = test_rows.groupBy("genre").count().agg(F.max("count")).first()[0]
    assert acc.n_test >= 50
    assert acc.accuracy > top / acc.n_test
    shares = genre_model.genre_prediction_share(spark, root).collect()
    assert sum(r["count"] for r in shares) == acc.n_test
    assert sum(r.pctPredicted for r in shares) == pytest.approx(100.0)


def test_label_index_matches_string_indexer(spark, root):
    from pyspark.ml.feature import StringIndexer
    training = explore.genre_training_set(spark, root)
    ours = [r.genre for r in genre_model.genre_label_index(spark, root)
            .orderBy("genreIndex").collect()]
    fitted = StringIndexer(inputCol="genre", outputCol="i",
                           stringOrderType="frequencyDesc").fit(training)
    assert ours == list(fitted.labels)


def test_confusion_matrix_counts_every_pair(spark):
    from reelframe.models import classify as cls
    rows = [("Drama", "Drama"), ("Drama", "Comedy"), ("Drama", "Drama")]
    found = cls.confusion_matrix(spark.createDataFrame(rows, "genre string, predictionLabel string"),
                                      ["Drama", "Comedy"])
    assert {tuple(r) for r in found.collect()} == {
        ("Drama", "Drama", 2, 3, 200 / 3), ("Drama", "Comedy", 1, 3, 100 / 3),
        ("Comedy", "Drama", 0, 0, None), ("Comedy", "Comedy", 0, 0, None)}
