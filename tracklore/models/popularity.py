"""Predict a song's popularity using linear regression on audio features, plus genre and lead artist offsets."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, split

from tracklore import rules
from tracklore.functions.text import normalize_key
from tracklore.models.offsets import apply_offsets, fit_offsets
from tracklore.models.store import is_held_out, save_model, get_model_location
from tracklore.storage.files import Location
from tracklore.storage.scratch import pin

log = logging.getLogger(__name__)

FEATURES = (*rules.AUDIO_MEASURES, "duration_ms", "explicit")
OFFSET_PRIORS = {"track_genre": 20, "lead_artist": 5}


def _with_lead_artist(songs: DataFrame) -> DataFrame:
    return songs.withColumn("lead_artist", normalize_key(split("artists", "[;,]")[0]))


def train(songs: DataFrame, model_dir: str) -> None:
    """Fit the model on the songs and save it. The input must not be empty."""
    train_df = _with_lead_artist(songs).withColumn(
        "label", col("popularity").cast("double")
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        # Light regularization keeps the normal equations solvable when features are constant or collinear.
        LinearRegression(predictionCol="estimate", solver="normal", regParam=0.01),
    ]
    audio_model = Pipeline(stages=stages).fit(train_df)

    def write_artifacts(model_location: Location) -> None:
        audio_model.save((model_location / "sound").path)
        fit_offsets(audio_model.transform(train_df), OFFSET_PRIORS, model_location)

    save_model(songs.sparkSession, model_dir, write_artifacts)


def score(songs: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_popularity``, clamped to [0, 100], to the songs using the saved model."""
    model_location = get_model_location(songs.sparkSession, model_dir)
    baseline_df = PipelineModel.load((model_location / "sound").path).transform(
        _with_lead_artist(songs)
    )
    return apply_offsets(baseline_df, OFFSET_PRIORS, model_location).selectExpr(
        *songs.columns, "least(greatest(estimate, 0D), 100D) AS predicted_popularity"
    )


def train_and_test(songs: DataFrame, model_dir: str) -> DataFrame:
    """Train on 80% of the songs, log the RMSE on the held-out 20%, and score all songs."""
    required_cols = ["track_id", "popularity", "artists", "track_genre", *FEATURES]
    songs = pin(songs.select(*required_cols, is_held_out().alias("held_out")))
    train_df = songs.filter("NOT held_out")
    output_cols = ["track_id", "held_out", "popularity"]
    if train_df.isEmpty():
        log.warning("There are no songs to train the popularity model on")
        return songs.selectExpr(
            *output_cols, "CAST(NULL AS DOUBLE) AS predicted_popularity"
        )
    train(train_df, model_dir)
    predictions = pin(
        score(songs, model_dir).select(*output_cols, "predicted_popularity")
    )
    rmse_df = predictions.filter("held_out").selectExpr(
        "sqrt(avg(pow(predicted_popularity - popularity, 2)))"
    )
    log.info(
        "Popularity model: held-out root mean squared error %s", rmse_df.first()[0]
    )
    return predictions
