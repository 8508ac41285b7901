"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tracklore.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _create_temp_folder(parent: Location, prefix: str) -> str:
    folder = parent / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary_folder()
    return folder.path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, or else the context's checkpoint directory.

    If neither is set, create a folder in the session's warehouse that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        folder = _create_temp_folder(
            Location(spark, spark.conf.get("spark.sql.warehouse.dir")), "scratch"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted on application exit."""
    return _create_temp_folder(Location(spark, get_shared_folder(spark)), prefix)


def brief_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create an empty subfolder of the shared folder for the duration of a ``with`` block."""
    return (
        Location(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    ).brief_folder()


def pin(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_as_table(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame like ``pin``, but as Parquet, so the optimizer sees its actual size.

    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, which is
    multiplied by every join in every iteration.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
