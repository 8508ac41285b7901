"""Save and load trained models for reuse across Spark applications.

Supports the language, toxicity and n-gram models. An n-gram model stores only the paths of its
shard files, so train it into a persistent folder.
"""

import pickle
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

from tracklore.models import store
from tracklore.storage.files import Location

_MODEL_FILE_NAME = "model.pickle"


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save the model as a new version in ``folder``. It replaces the previous version only once fully written."""

    def write_pickle(version_dir: Location) -> None:
        filesystem, path = fs.FileSystem.from_uri(version_dir.qualified())
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{_MODEL_FILE_NAME}") as file:
            pickle.dump(model, file)

    store.save_model(spark, folder, write_pickle)


def load_model(spark: SparkSession, folder: str) -> Any:
    """Load the current model from ``folder``. This uses pickle, so only load models you saved yourself."""
    filesystem, path = fs.FileSystem.from_uri(
        (store.get_model_location(spark, folder) / _MODEL_FILE_NAME).qualified()
    )
    with filesystem.open_input_stream(path) as file:
        return pickle.loads(file.read())
