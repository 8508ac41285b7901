"""Read and write JSON records for passing tables between pipeline stages."""

import codecs
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklore.operators.cleaning import nan_to_null
from tracklore.storage.files import Location


def write_json_records(df: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new folder. Null fields are included, and NaN is written as null."""
    nan_to_null(df).write.json(folder, ignoreNullFields=False)


def _is_json_array(file: Location) -> bool:
    if not file.is_file():
        return False
    with closing(file.blocks()) as blocks:
        stripped_blocks = (
            block.lstrip(codecs.BOM_UTF8 + b" \t\r\n") for block in blocks
        )
        return next(filter(None, stripped_blocks), b"").startswith(b"[")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, or a file containing a single JSON array of records. Fails on malformed JSON.

    Only JSON Lines can be split across tasks, so use it for large inputs.
    """
    is_array = _is_json_array(Location(spark, path))
    return spark.read.json(path, schema, multiLine=is_array, mode="FAILFAST")
