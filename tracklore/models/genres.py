"""Predict a song's genre category from its audio features using multinomial logistic regression."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tracklore import rules
from tracklore.models.store import is_held_out, save_model, get_model_location
from tracklore.storage.scratch import pin

log = logging.getLogger(__name__)


def train(songs: DataFrame, model_dir: str) -> None:
    """Fit the model on songs with a ``genre_category`` and save it. The input must not be empty."""
    label_indexer = StringIndexer(inputCol="genre_category", outputCol="label").fit(
        songs
    )
    stages = [
        VectorAssembler(inputCols=list(rules.AUDIO_MEASURES), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50, tol=1e-4),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    classifier = Pipeline(stages=stages).fit(label_indexer.transform(songs))
    save_model(
        songs.sparkSession,
        model_dir,
        lambda model_location: classifier.save(model_location.path),
    )


def label(songs: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_category`` to the songs using the saved model."""
    classifier = PipelineModel.load(
        get_model_location(songs.sparkSession, model_dir).path
    )
    return classifier.transform(songs).select(*songs.columns, "predicted_category")


def train_and_test(songs: DataFrame, model_dir: str) -> DataFrame:
    """Train on 80% of the songs with a known category, log the test accuracy, and classify all songs."""
    split = (
        when(col("genre_category") == rules.OTHER_GENRE, "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    output_cols = ["track_id", "split", "genre_category"]
    songs = pin(
        songs.withColumn("split", split).select(*output_cols, *rules.AUDIO_MEASURES)
    )
    train_df = songs.filter("split = 'train'")
    if train_df.isEmpty():
        log.warning("There are no songs to train the genre model on")
        return songs.selectExpr(
            *output_cols, "CAST(NULL AS STRING) AS predicted_category"
        )
    train(train_df, model_dir)
    predictions = label(songs, model_dir).select(*output_cols, "predicted_category")
    accuracy_df = predictions.filter("split = 'test'").selectExpr(
        "avg(int(predicted_category = genre_category))"
    )
    log.info("Genre model: test accuracy %s", accuracy_df.first()[0])
    return predictions
