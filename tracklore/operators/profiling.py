"""Data-quality profiles. Each scans its input once, regardless of the number of columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit

from tracklore.functions.text import sql_name, sql_text
from tracklore.operators.cleaning import nan_to_null

VARCHAR_LIMIT = 255

# Maps non-string Spark types to database types. Unlisted types are stored as TEXT.
SQL_TYPES = {
    "tinyint": "BIGINT",
    "smallint": "BIGINT",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "FLOAT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}


def aggregate_to_rows(
    df: DataFrame, output_cols: Sequence[str], row_exprs: Iterable[Sequence[str]]
) -> DataFrame:
    """Evaluate SQL aggregates in one pass, returning one row per entry in ``row_exprs``."""
    structs = [
        "struct("
        + ", ".join(f"{expr} AS {name}" for expr, name in zip(exprs, output_cols))
        + ")"
        for exprs in row_exprs
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS grid").select(inline("grid"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, and counts of present and missing values."""
    row_exprs = [
        (sql_text(name), sql_text(dtype), "count(*)", f"count({sql_name(name)})")
        for name, dtype in df.dtypes
    ]
    output_cols = ["column_name", "data_type", "row_count", "present"]
    profile_df = aggregate_to_rows(nan_to_null(df), output_cols, row_exprs)
    return profile_df.withColumn("missing", col("row_count") - col("present"))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an expression listing which of ``columns`` are null in each row, comma-separated."""
    name_exprs = ", ".join(
        f"if({sql_name(name)} IS NULL, {sql_text(name)}, NULL)" for name in columns
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and ``surplus_rows``, the number of duplicates on ``columns``."""
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    row_count = coalesce(F.sum("_copies"), lit(0))
    return counts_df.agg(
        row_count.alias("row_count"), (row_count - count("*")).alias("surplus_rows")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each of ``columns``."""
    row_exprs = [
        (sql_text(name), f"count(DISTINCT {sql_name(name)})") for name in columns
    ]
    return aggregate_to_rows(
        nan_to_null(df), ["column_name", "distinct_values"], row_exprs
    )


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's ``min_value`` and ``max_value``."""
    return nan_to_null(df).agg(
        F.min(column).alias("min_value"), F.max(column).alias("max_value")
    )


def sql_type_profile(df: DataFrame) -> DataFrame:
    """A database type per column. Text is ``VARCHAR(255)`` unless a value is longer."""
    row_exprs = []
    for ordinal, (name, dtype) in enumerate(df.dtypes, start=1):
        if dtype == "string":
            max_length = f"max(length({sql_name(name)}))"
            sql_type = f"if({max_length} > {VARCHAR_LIMIT}, 'TEXT', 'VARCHAR({VARCHAR_LIMIT})')"
        else:
            max_length = "CAST(NULL AS INT)"
            sql_type = sql_text(SQL_TYPES.get(dtype, "TEXT"))
        row_exprs.append((str(ordinal), sql_text(name), max_length, sql_type))
    return aggregate_to_rows(
        df, ["column_no", "column_name", "max_length", "sql_type"], row_exprs
    )


def require_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Validate that the column is unique and non-null, then return ``df`` unchanged."""
    counts_df = df.groupBy(column).agg(count("*").alias("_copies"))
    violation = counts_df.filter(col(column).isNull() | (col("_copies") > 1)).first()
    if violation is not None:
        raise ValueError(
            f"{column} is not a key: {violation[0]!r} occurs {violation[1]} time(s)"
        )
    return df
