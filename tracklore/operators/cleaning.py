"""Schema validation, projections, filters and null handling. None of these trigger a shuffle."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import NumericType, StructField, StructType

from tracklore.functions.text import sql_name, strip_text
from tracklore.operators.literals import empty_table

_FLOATING_TYPES = ("float", "double")

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [column for column in columns if column not in existing_columns]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Return ``df`` unchanged, raising ``SchemaError`` if any of ``columns`` is missing."""
    if missing := find_missing_columns(df, columns):
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def select_required(
    spark: SparkSession, df: DataFrame | None, schema: StructType
) -> DataFrame:
    """Select the schema's columns, or return an empty DataFrame if ``df`` is None or lacks any."""
    if df is None or find_missing_columns(df, schema.names):
        return empty_table(spark, schema)
    return df.select(*schema.names)


def drop_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, all of which must exist."""
    return require_columns(df, columns).drop(*columns)


def drop_if_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, ignoring any that do not exist."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring missing ones. Raise ``SchemaError`` on duplicate output names."""
    new_names = [mapping.get(column, column) for column in df.columns]
    if len(set(new_names)) < len(new_names):
        raise SchemaError(
            f"Renaming would repeat a column name: {', '.join(new_names)}"
        )
    return df.toDF(*new_names)


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the numeric columns not listed in ``exclude``. Booleans do not count as numeric."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(
        *[sql_name(name) for name in numeric_columns if name not in exclude]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    expressions = []
    for name, dtype in df.dtypes:
        column = sql_name(name)
        nan_to_null_expr = f"nanvl({column}, CAST(NULL AS {dtype})) AS {column}"
        expressions.append(nan_to_null_expr if dtype in _FLOATING_TYPES else column)
    return df.selectExpr(*expressions)


def all_not_null(fields: Iterable[StructField]) -> Column:
    """Return a predicate that no field is null or NaN. Unlike ``na.drop``, it supports pushdown."""
    predicates = ["true"]
    for field in fields:
        predicates.append(f"{sql_name(field.name)} IS NOT NULL")
        if field.dataType.typeName() in _FLOATING_TYPES:
            predicates.append(f"NOT isnan({sql_name(field.name)})")
    return expr(" AND ".join(predicates))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.filter(all_not_null(df.schema))


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    schema = require_columns(df, columns).schema
    return df.filter(all_not_null(schema[column] for column in columns))


def filter_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is null or NaN. All NaN values are returned as null."""
    return nan_to_null(df).filter(col(column).isNull())


def filter_in_list(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows where ``column`` is one of ``values``."""
    return df.filter(col(column).isin(*values))


def filter_compare(df: DataFrame, *conditions: tuple[str, str, Any]) -> DataFrame:
    """Keep rows that satisfy every ``(column, comparison, value)``. Null and NaN never match."""
    df = drop_null_keys(df, [column for column, _, _ in conditions])
    for column, comparison, value in conditions:
        df = df.filter(_COMPARISONS[comparison](col(column), value))
    return df


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a default value per column, ignoring columns that do not exist."""
    fill_values = {
        column: value for column, value in defaults.items() if column in df.columns
    }
    return df.na.fill(fill_values) if fill_values else df


def fill_from_column(
    df: DataFrame, target: str, source: str, where: Column
) -> DataFrame:
    """Fill nulls in ``target`` from ``source`` in rows that satisfy ``where``."""
    return df.withColumn(target, coalesce(target, when(where, col(source))))


def replace_values(
    df: DataFrame, column: str, replacements: Mapping[Any, Any]
) -> DataFrame:
    """Replace values in ``column`` by exact match."""
    return df.na.replace(dict(replacements), subset=[column])


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from ``columns``."""
    return df.withColumns({column: strip_text(column) for column in columns})
