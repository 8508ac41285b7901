"""Versioned model storage shared by training and scoring runs."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tracklore.storage.files import Location
from tracklore.storage.versions import get_current_version, publish_version

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return a predicate for songs in the holdout set, which is used to measure model error."""
    return col("track_row") % HOLDOUT_MODULUS == 0


def save_model(
    spark: SparkSession, model_dir: str, write_fn: Callable[[Location], None]
) -> None:
    """Write model artifacts with ``write_fn``, replacing the previous version only once complete."""
    publish_version(
        Location(spark, model_dir), lambda path: write_fn(Location(spark, path))
    )


def get_model_location(spark: SparkSession, model_dir: str) -> Location:
    """Return the location of the current model version's artifacts."""
    path = get_current_version(Location(spark, model_dir))
    if path is None:
        raise FileNotFoundError(f"No model has been saved in {model_dir}")
    return Location(spark, path)
