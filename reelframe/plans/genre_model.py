"""Genre-from-poster classification jobs.

The training set is checkpointed once per run, so the forest's many passes
read stored rows rather than recomputing the catalog joins.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import has_poster, image_id, split_side
from ..functions.png import HUE_BINS
from ..models import classify as cls
from ..models.saved import saved_model
from ..operators import genres as gen
from ..operators import posters as pos
from ..sources.images import file_colours
from ..sources.tables import table_path
from . import common as c


def _training(spark: SparkSession, root: str) -> DataFrame:
    return c.cut_lineage(spark, c.training_set(spark, root))


def genre_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test side of every training-set movie, by a seeded hash of its id."""
    return cls.genre_split(c.training_set(spark, root))


def genre_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Label index of each primary genre, most frequent first."""
    return cls.genre_label_index(c.training_set(spark, root))


def _classified(spark: SparkSession, root: str):
    training = _training(spark, root)
    model = cls.fit_genre_forest(training)
    model.write().overwrite().save(c.out_path(spark, root, "genre_forest_model"))
    return model, cls.classify_held_out(model, training)


def genre_classification(spark: SparkSession, root: str) -> DataFrame:
    """Forest predictions of the held-out movies' primary genres."""
    return _classified(spark, root)[1]


def saved_forest(spark: SparkSession, root: str) -> PipelineModel:
    """The genre forest, fitted again only when metadata or poster files changed."""
    return saved_model(spark, c.out_path(spark, root, "genre_forest"),
                       [table_path(root, "movies_metadata"), table_path(root, "poster_files")], PipelineModel.load,
                       lambda: cls.fit_genre_forest(_training(spark, root)))


def missing_genre_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A likely genre, from the poster's colour, for every movie that lists none."""
    m = c.movies(spark, root)
    named = gen.genre_table(m).where(F.col("genre").isNotNull()).select("id")
    posters = (m.where(has_poster("poster_path")).select("id", image_id("poster_path").alias("img_id")).distinct()
               .join(named, "id", "left_anti"))
    coloured = posters.join(c.stats(spark, root).select("img_id", *cls.FEATURES), "img_id")
    return cls.suggest_genres(saved_forest(spark, root), coloured.select("id", "img_id", *cls.FEATURES))


def genre_tag_probabilities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """How likely each held-out movie carries each of the top ``k`` genres, from its poster."""
    m = c.movies(spark, root)
    listed = (gen.genre_table(m).where(F.col("genre").isNotNull()).groupBy("id")
              .agg(F.collect_set("genre").alias("genres")))
    posters = (m.where(has_poster("poster_path")).select("id", image_id("poster_path").alias("img_id")).distinct()
               .join(listed, "id").join(c.stats(spark, root).select("img_id", *cls.FEATURES), "img_id"))
    posters = c.cut_lineage(spark, posters.withColumn("side", split_side(F.col("id"))))
    train = posters.where(F.col("side") == "train")
    genres = [r.genre for r in c.ranks(spark, root, k).orderBy("genreRank").collect()]
    if not genres or train.isEmpty():
        return spark.createDataFrame([], "id string, img_id string, genre string, listed boolean, base_rate double, "
                                         "probability double")
    rates = train.agg(*[F.avg(F.array_contains("genres", g).cast("double")) for g in genres]).first()
    model = cls.fit_genre_tags(train, genres)
    model.write().overwrite().save(c.out_path(spark, root, "genre_tag_model"))
    tags = F.explode(F.array(*[F.struct(F.lit(g).alias("genre"), F.array_contains("genres", g).alias("listed"),
                                        F.lit(rate).alias("base_rate"), F.col(f"p{i}").alias("probability"))
                               for i, (g, rate) in enumerate(zip(genres, rates))])).alias("t")
    return model.transform(posters.where(F.col("side") == "test")).select("id", "img_id", tags).select(
        "id", "img_id", "t.*")


def poster_feature_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the genre forest on mean colours, on the spread of hues, and on both."""
    spread = pos.listed_posters(c.movies(spark, root), file_colours(c.decoded_posters(spark, root)), ["hues", "pixels"])
    hues = [f"hue{i}" for i in range(HUE_BINS + 1)]
    shares = spread.select("img_id", *[(F.col("hues")[i] / F.col("pixels")).alias(h) for i, h in enumerate(hues)])
    training = c.cut_lineage(spark, c.training_set(spark, root).join(shares, "img_id"))
    sides = cls.with_side(training)
    common = (sides.where(F.col("side") == "train").groupBy("genre").count()
              .orderBy(F.desc("count"), "genre").select("genre").first())
    n_test = sides.where(F.col("side") == "test").count()
    rows = []
    for name, features in {"mean": cls.FEATURES, "hues": hues, "both": cls.FEATURES + hues}.items():
        accuracy = baseline = None
        if common and n_test:
            found = cls.classify_held_out(cls.fit_genre_forest(training, features=features), training)
            accuracy, baseline = found.agg(F.avg((F.col("predictionLabel") == F.col("genre")).cast("double")),
                                           F.avg((F.col("genre") == common.genre).cast("double"))).first()
        rows.append((name, n_test, accuracy, baseline))
    return spark.createDataFrame(rows, "feature_set string, n_test long, accuracy double, baseline_accuracy double")


def genre_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which genres the forest mistakes for which, on the held-out movies."""
    model, predictions = _classified(spark, root)
    return cls.confusion_matrix(predictions, list(model.stages[0].labels))


def genre_classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out movies whose primary genre is predicted correctly."""
    return cls.classifier_accuracy(genre_classification(spark, root))


def genre_prediction_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of held-out predictions per genre."""
    return cls.prediction_share(genre_classification(spark, root))


def genre_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the forest pipeline; returns where it is and what it holds."""
    training = _training(spark, root)
    model = cls.fit_genre_forest(training)
    path = c.out_path(spark, root, "genre_forest_model")
    model.write().overwrite().save(path)
    forest = model.stages[2]
    labels = model.stages[0].labels
    return spark.createDataFrame(
        [(path, forest.getNumTrees, forest.numFeatures, forest.numClasses, list(labels))],
        "path string, n_trees int, n_features int, n_classes int, labels array<string>"
    ).withColumn("n_train_rows", F.lit(training.count()))
