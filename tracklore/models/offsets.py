"""Additive offsets for high-cardinality columns, such as artist, stored as tables rather than maps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklore.operators.joins import skew_join
from tracklore.storage.files import Location


def _add_offset(df: DataFrame, key: str, model_location: Location) -> DataFrame:
    schema = f"{key} string, offset double"
    offsets = df.sparkSession.read.schema(schema).parquet(
        (model_location / f"{key}_offsets").path
    )
    joined = skew_join(df, offsets, key, "left")
    return joined.withColumn("estimate", expr("estimate + nvl(offset, 0)")).drop(
        "offset"
    )


def fit_offsets(
    df: DataFrame, priors: Mapping[str, float], model_location: Location
) -> None:
    """For each key in turn, save the smoothed mean residual (``label`` minus the current ``estimate``) per value.

    A key's prior is a pseudo-count of zero-residual rows, which shrinks the offsets of rare values towards zero.
    """
    for key, prior in priors.items():
        offset = expr(f"sum(label - estimate) / (count(*) + {prior}D) AS offset")
        offsets = df.na.drop(subset=[key]).groupBy(key).agg(offset)
        offsets.write.parquet((model_location / f"{key}_offsets").path)
        df = _add_offset(df, key, model_location)


def apply_offsets(
    df: DataFrame, priors: Mapping[str, float], model_location: Location
) -> DataFrame:
    """Add the saved offsets to ``estimate``. Null and unseen values get an offset of zero."""
    for key in priors:
        df = _add_offset(df, key, model_location)
    return df
