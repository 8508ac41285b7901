"""Predict a nomination's win probability from the baseline win rate plus artist and category offsets."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from tracklore.functions.text import normalize_key
from tracklore.models.offsets import apply_offsets, fit_offsets
from tracklore.models.store import save_model, get_model_location
from tracklore.storage.files import Location
from tracklore.storage.scratch import pin

log = logging.getLogger(__name__)

OFFSET_PRIORS = {"artist_key": 4, "category_key": 100}
DEFAULT_WIN_RATE = 0.5


def _with_baseline_estimate(nominations: DataFrame, win_rate: float) -> DataFrame:
    join_keys = {
        "artist_key": normalize_key("artist"),
        "category_key": normalize_key("category"),
    }
    return nominations.withColumns({**join_keys, "estimate": lit(win_rate)})


def train(nominations: DataFrame, model_dir: str) -> None:
    """Fit the model on nominations with a known outcome and save it."""
    train_df = nominations.filter("winner IS NOT NULL").selectExpr(
        "*", "double(winner) AS label"
    )
    win_rate = train_df.agg(coalesce(avg("label"), lit(DEFAULT_WIN_RATE))).first()[0]

    def write_artifacts(model_location: Location) -> None:
        (model_location / "win_rate.json").create(json.dumps(win_rate))
        fit_offsets(
            _with_baseline_estimate(train_df, win_rate), OFFSET_PRIORS, model_location
        )

    save_model(nominations.sparkSession, model_dir, write_artifacts)


def score(nominations: DataFrame, model_dir: str) -> DataFrame:
    """Add ``win_probability`` to the nominations using the saved model."""
    model_location = get_model_location(nominations.sparkSession, model_dir)
    baseline_df = _with_baseline_estimate(
        nominations, json.loads((model_location / "win_rate.json").read_text())
    )
    return apply_offsets(baseline_df, OFFSET_PRIORS, model_location).selectExpr(
        *nominations.columns, "least(greatest(estimate, 0D), 1D) AS win_probability"
    )


def train_and_test(
    nominations: DataFrame, model_dir: str, first_test_year: int = 2010
) -> DataFrame:
    """Train on years before ``first_test_year``, then score the remaining years and log their mean squared error."""
    nominations = pin(nominations)
    train(nominations.filter(col("year") < first_test_year), model_dir)
    predictions = score(nominations.filter(col("year") >= first_test_year), model_dir)
    predictions = pin(predictions.select("award_row", "winner", "win_probability"))
    mse = predictions.selectExpr(
        "avg(pow(win_probability - double(winner), 2))"
    ).first()[0]
    log.info("Award model: mean squared error from %d on %s", first_test_year, mse)
    return predictions
