"""Each model must outperform simple baselines on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.rows import collect_column, make_listing, nomination, create_df
from tracklore import schemas
from tracklore.models import award_wins, genres, popularity
from tracklore.plans.tracks import with_genre_category
from tracklore.queries.inputs import Inputs
from tracklore.rules import AUDIO_FEATURES, AUDIO_MEASURES
from tracklore.sources.tables import default_genre_map


@pytest.fixture
def inputs(spark, tables):
    return Inputs(spark, tables("sf0.01"))


def create_songs_df(spark, *rows):
    return with_genre_category(
        create_df(spark, schemas.TRACKS, rows), default_genre_map(spark)
    )


def test_popularity_model_beats_linear_baseline_without_label_leakage(inputs, tmp_path):
    songs = inputs.songs()
    masked_df = songs.withColumn(
        "popularity", expr("if(track_row % 5 = 0, 100000, popularity)")
    )
    scored_df = popularity.train_and_test(masked_df, str(tmp_path)).drop("popularity")
    pdf = songs.join(scored_df, "track_id").toPandas()
    design_matrix = np.c_[np.ones(len(pdf)), pdf[list(AUDIO_FEATURES)]]
    linear_predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[~pdf.held_out], pdf.popularity[~pdf.held_out])[
            0
        ]
    )

    def held_out_rmse(predictions):
        return ((predictions - pdf.popularity)[pdf.held_out] ** 2).mean() ** 0.5

    assert held_out_rmse(pdf.predicted_popularity) < 0.95 * held_out_rmse(
        linear_predictions
    )
    assert pdf.predicted_popularity.between(0, 100).all()


def test_popularity_model_handles_zero_or_one_training_rows(spark, tmp_path):
    untrained_df = popularity.train_and_test(
        create_songs_df(spark, make_listing(5)), str(tmp_path)
    )
    assert untrained_df.collect() == [("T5", True, 50, None)]
    with pytest.raises(FileNotFoundError):
        popularity.score(create_songs_df(spark, make_listing(5)), str(tmp_path))
    popularity.train(
        create_songs_df(spark, make_listing(1, popularity=30)), str(tmp_path)
    )
    unseen_df = create_songs_df(
        spark, make_listing(2, artists="", track_genre="unheard of")
    )
    assert collect_column(
        popularity.score(unseen_df, str(tmp_path)), "predicted_popularity"
    ) == [pytest.approx(30)]


def test_genre_model_beats_majority_class_and_nearest_centroid_baselines(
    inputs, tmp_path
):
    songs = with_genre_category(inputs.songs(), inputs["genre_map"])
    pdf = songs.join(
        genres.train_and_test(songs, str(tmp_path)), ["track_id", "genre_category"]
    ).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    feature_cols = list(AUDIO_MEASURES)
    std = train[feature_cols].std()
    centroids = train.groupby("genre_category")[feature_cols].mean() / std
    distances = np.linalg.norm(
        (test[feature_cols] / std).to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    for baseline in (
        train.genre_category.mode()[0],
        centroids.index[distances.argmin(axis=1)],
    ):
        assert (test.genre_category == test.predicted_category).mean() > (
            test.genre_category == baseline
        ).mean()
    assert set(pdf.predicted_category) <= set(train.genre_category)
    assert set(pdf[pdf.split == "unlabelled"].genre_category) == {"Other"}


@pytest.mark.parametrize(
    "trained, label", [([], None), ([1], "Rock/Metal"), ([1, 2, 3], "Rock/Metal")]
)
def test_genre_model_handles_tiny_training_sets(spark, tmp_path, trained, label):
    rows = [
        make_listing(track_row, track_genre="pop" if track_row == 3 else "rock")
        for track_row in trained
    ]
    songs = create_songs_df(
        spark,
        *rows,
        make_listing(5, track_genre="jazz"),
        make_listing(6, track_genre="unheard of")
    )
    assert set(
        collect_column(
            genres.train_and_test(songs, str(tmp_path)), "predicted_category"
        )
    ) == {label}


def test_award_model_matches_artist_win_rate_baseline_without_label_leakage(
    inputs, tmp_path
):
    nominations = inputs.analysis_nominations()
    masked_df = nominations.withColumn("winner", expr("winner OR year >= 2010"))
    scored_df = award_wins.train_and_test(masked_df, str(tmp_path)).drop("winner")
    labelled_df = nominations.where("winner IS NOT NULL").selectExpr(
        "*", "double(winner) AS won"
    )
    train = labelled_df.where("year < 2010").toPandas()
    test = labelled_df.join(scored_df, "award_row").toPandas()
    wins_by_artist = train.groupby("artist").won
    base_rate = train.won.mean()
    smoothed_rates = test.artist.map(
        (wins_by_artist.sum() + 4 * base_rate) / (wins_by_artist.count() + 4)
    ).fillna(base_rate)
    brier_scores = [
        ((predictions - test.won) ** 2).mean()
        for predictions in (test.win_probability, smoothed_rates, base_rate)
    ]
    assert brier_scores[0] <= 1.01 * brier_scores[1] < brier_scores[2]


def test_win_probability_defaults_to_half_without_training_data(spark, tmp_path):
    rows = [
        nomination(1, year=2015, artist=None, category=None),
        nomination(2, winner=None),
        nomination(3, year=None),
    ]
    assert award_wins.train_and_test(
        create_df(spark, schemas.AWARDS, rows), str(tmp_path)
    ).collect() == [(1, False, 0.5)]
