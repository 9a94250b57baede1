"""Predict a movie's primary genre from its mean poster colour.

A random forest over (hue, saturation, value), trained on one side of a
keyed split so that no movie lands on both sides.  The label index, feature
assembly, forest and label decoding form one ``PipelineModel`` that can be
saved and used to score new posters without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import split_side

FEATURES = ["avg_h", "avg_s", "avg_v"]


def genre_split(training: DataFrame, seed: int = 42, train: float = 0.75) -> DataFrame:
    """(id, side) for every distinct id of the training set."""
    return training.select("id").distinct().withColumn("side", split_side(F.col("id"), seed, train))


def with_side(training: DataFrame, seed: int = 42, train: float = 0.75) -> DataFrame:
    return training.withColumn("side", split_side(F.col("id"), seed, train))


def genre_label_index(training: DataFrame) -> DataFrame:
    """(genre, n, genreIndex): most frequent genre first, ties by name.

    The same order ``StringIndexer(stringOrderType='frequencyDesc')`` uses.
    """
    counts = training.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc("genre"))
    return counts.select("genre", "n", (F.row_number().over(order) - 1).cast("double")
                         .alias("genreIndex"))


def fit_genre_forest(training: DataFrame, seed: int = 42, train: float = 0.75,
                     trees: int = 10, depth: int = 5, bins: int = 32,
                     features: list[str] = FEATURES) -> PipelineModel:
    """Fit label index, features, forest and decoder; the forest sees the train side only.

    The label index is fitted on all rows, both sides, so every genre of the
    training set has an index.
    """
    indexer = StringIndexer(inputCol="genre", outputCol="genreIndex",
                            stringOrderType="frequencyDesc").fit(training)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="genreIndex",
                                    numTrees=trees, maxDepth=depth, maxBins=bins,
                                    impurity="gini", seed=seed)
    decoder = IndexToString(inputCol="prediction", outputCol="predictionLabel",
                            labels=indexer.labels)
    train_rows = with_side(training, seed, train).where(F.col("side") == "train")
    return Pipeline(stages=[indexer, assembler, forest, decoder]).fit(train_rows)


def classify_held_out(model: PipelineModel, training: DataFrame, seed: int = 42,
                      train: float = 0.75) -> DataFrame:
    """(id, img_id, genre, prediction, predictionLabel) for the test side."""
    test_rows = with_side(training, seed, train).where(F.col("side") == "test")
    return model.transform(test_rows).select("id", "img_id", "genre", "prediction",
                                             "predictionLabel")


def suggest_genres(model: PipelineModel, posters: DataFrame) -> DataFrame:
    """``posters`` with the most likely genre (``predictionLabel``) and its ``probability``."""
    scoring = PipelineModel(model.stages[1:])  # without the label index, which needs a known genre
    likely = F.array_max(vector_to_array("probability")).alias("probability")
    return scoring.transform(posters).select(*posters.columns, "predictionLabel", likely)


def fit_genre_tags(posters: DataFrame, genres: list[str], trees: int = 20, depth: int = 5, seed: int = 42
                   ) -> PipelineModel:
    """A forest per genre that estimates from the poster's colour how likely a movie carries it.

    ``posters`` has the colour features and ``genres``, an array.  The estimates are columns ``p0``, ``p1``, ...
    """
    forests = [RandomForestRegressor(labelCol=f"has{i}", featuresCol="features", predictionCol=f"p{i}", numTrees=trees,
                                     maxDepth=depth, minInstancesPerNode=20, seed=seed) for i in range(len(genres))]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = rows.transform(posters).select("features", *[
        F.array_contains("genres", genre).cast("double").alias(f"has{i}") for i, genre in enumerate(genres)])
    return PipelineModel([rows, *(forest.fit(labelled) for forest in forests)])


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n_test, accuracy (share of rows whose predicted label is the genre)."""
    hit = (F.col("predictionLabel") == F.col("genre")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("n_test"),
                           F.coalesce(F.avg(hit), F.lit(0.0)).alias("accuracy"))


def prediction_share(predictions: DataFrame) -> DataFrame:
    """(predictionLabel, count, pctPredicted) per predicted genre."""
    total = predictions.select(F.count(F.lit(1))).scalar()
    return (predictions.groupBy("predictionLabel").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("pctPredicted", F.col("count") * 100.0 / total))


def confusion_matrix(predictions: DataFrame, labels: list[str]) -> DataFrame:
    """(genre, predictionLabel, n, n_genre, pct) for every ordered pair of ``labels``."""
    spark = predictions.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in labels for b in labels],
                                  "genre string, predictionLabel string")
    counts = predictions.groupBy("genre", "predictionLabel").agg(F.count(F.lit(1)).alias("n"))
    full = pairs.join(counts, ["genre", "predictionLabel"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy("genre"))
    return full.select("genre", "predictionLabel", "n", total.alias("n_genre"),
                       F.try_divide(F.col("n") * 100.0, total).alias("pct"))
