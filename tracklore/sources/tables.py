"""Read and write named Parquet tables, and validate them against their declared schemas."""

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tracklore import rules, schemas
from tracklore.functions.text import sql_name
from tracklore.operators.cleaning import SchemaError, require_columns
from tracklore.operators.literals import empty_table, create_literal_df
from tracklore.operators.profiling import require_primary_key
from tracklore.storage.files import Location
from tracklore.storage.versions import get_current_version, publish_version

log = logging.getLogger(__name__)

# (stored type, declared type) pairs for which a cast preserves the meaning of the values.
_SAFE_CAST_PAIRS = (
    (NullType, DataType),
    (IntegralType, NumericType),
    (FractionalType, FractionalType),
    (TimestampType, TimestampNTZType),
)


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str = "The table"
) -> DataFrame:
    """Select the schema's columns and cast them. Raises ``SchemaError`` if one is missing or incompatible."""
    actual_schema = require_columns(df, schema.names, table).schema
    columns = []
    for field in schema:
        actual_type, expected_type = actual_schema[field.name].dataType, field.dataType
        name = sql_name(field.name)
        if actual_type.simpleString() == expected_type.simpleString():
            columns.append(name)
        elif any(
            isinstance(actual_type, source) and isinstance(expected_type, target)
            for source, target in _SAFE_CAST_PAIRS
        ):
            columns.append(f"CAST({name} AS {expected_type.simpleString()}) AS {name}")
        else:
            raise SchemaError(
                f"{table} holds {field.name} as {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    return df.selectExpr(*columns)


class TableStore(Protocol):
    """Storage for named tables, implemented by ``Warehouse`` and ``Database``."""

    def exists(self, name: str) -> bool: ...

    def read(self, name: str, schema: StructType) -> DataFrame: ...

    def replace(self, name: str, df: DataFrame) -> None: ...

    def create_if_absent(self, name: str, df: DataFrame, key: str) -> bool: ...


class Warehouse:
    """A folder of Parquet tables.

    Tables are written to versioned subfolders and replaced atomically, so readers never see a
    partial write. An externally produced table may be a plain ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def _path(self, name: str) -> str | None:
        if version := get_current_version(self.folder / name):
            return version
        external_table = self.folder / f"{name}.parquet"
        return external_table.path if external_table.exists() else None

    def exists(self, name: str) -> bool:
        return self._path(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table, conforming it to ``schema`` if given. Raises ``FileNotFoundError`` if it is missing."""
        path = self._path(name)
        if path is None:
            raise FileNotFoundError(f"No table {name} in {self.folder.path}")
        df = self.spark.read.parquet(path)
        return df if schema is None else conform_to_schema(df, schema, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Create the table, or replace its data and schema."""
        self.save(name, df)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table and return a DataFrame over the written data for downstream steps."""

        def write(folder: str) -> None:
            df.write.parquet(folder, partitionBy=list(partition_by))
            # An empty partitioned write produces no data file from which readers could infer the schema.
            if partition_by and not any(
                "=" in entry for entry in Location(self.spark, folder).names()
            ):
                empty_table(self.spark, df.schema).write.parquet(folder, mode="append")

        return self.spark.read.schema(df.schema).parquet(
            publish_version(self.folder / name, write)
        )

    def create_if_absent(self, name: str, df: DataFrame, key: str) -> bool:
        """Create and populate the table if it does not exist. Return whether it was created."""
        if self.exists(name):
            log.info("Table %s exists; nothing was written", name)
            return False
        self.replace(name, require_primary_key(df, key))
        log.info("Table %s was created", name)
        return True


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known source table with its declared schema."""
    return Warehouse(spark, folder).read(name, schemas.SOURCE_TABLES[name])


def default_genre_map(spark: SparkSession) -> DataFrame:
    """Return the built-in genre-to-category mapping as a lookup table."""
    categories = rules.GENRE_CATEGORIES.items()
    rows = [(genre, category) for category, genres in categories for genre in genres]
    return create_literal_df(spark, schemas.GENRE_MAP, rows)


def default_excluded_categories(spark: SparkSession) -> DataFrame:
    """Return the built-in excluded award categories as a lookup table."""
    rows = [(category,) for category in rules.EXCLUDED_CATEGORIES]
    return create_literal_df(spark, schemas.CATEGORY_LIST, rows)
