"""Strict CSV reader for files that are expected to be well-formed, and a lossless CSV export.

Use ``csv_delivery`` for deliveries whose bad files and records should be quarantined.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size
from pyspark.sql.types import StructType

from tracklore.functions.csv_fields import (
    TYPE_PATTERNS,
    explode_record_fields,
    parse_as,
    split_fields,
)
from tracklore.functions.text import sql_name
from tracklore.operators.cleaning import SchemaError, require_columns
from tracklore.operators.joins import skew_join
from tracklore.operators.numbering import SortedPartitions
from tracklore.rules import NULL_MARKERS
from tracklore.sources.csv_delivery import read_delivery

# Quotes inside a field are doubled, and a backslash is an ordinary character.
_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def _get_common_header(headers: DataFrame, path: str) -> list[str]:
    """Return the column names shared by all files. Some may have an extra, unnamed leading index column."""
    header_variants = headers.groupBy(
        expr(split_fields("header")).alias("names"), "unread"
    ).agg(F.min("file_name"))
    header_variants = header_variants.orderBy(desc("unread"), size("names")).take(3)
    if not header_variants:
        raise SchemaError(f"{path} holds no CSV file")
    common_names, read_error, sample_file = header_variants[0]
    if read_error:
        raise SchemaError(f"{sample_file} in {path} cannot be read: {read_error}")
    for names, _, file_name in header_variants[1:]:
        if names != ["", *common_names]:
            raise SchemaError(
                f"The headers of {sample_file} and {file_name} in {path} do not match"
            )
    return [name or f"_c{index}" for index, name in enumerate(common_names)]


def _infer_types(raw_df: DataFrame) -> list[str]:
    """Infer, for each column, the narrowest type that fits all of its non-null values."""
    type_exprs = []
    for column in map(sql_name, raw_df.columns):
        cases = [
            f"WHEN count({parse_as(column, data_type)}) = nullif(count({column}), 0) THEN '{data_type}'"
            for data_type in TYPE_PATTERNS
        ]
        type_exprs.append(f"CASE {' '.join(cases)} ELSE 'string' END")
    return list(raw_df.selectExpr(*type_exprs).first())


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_markers: Sequence[str] = NULL_MARKERS,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, returning the schema's columns or all columns with inferred types.

    ``position`` names a leading column with the zero-based record index across files, ordered by file
    name; blank lines are counted but produce no row. Large files are split across tasks even if fields
    contain line breaks. Mismatched headers, unreadable files, malformed records and values that cannot
    be cast to their type raise an error.

    Spark's schema inference supports only one null marker, so a single ``NA`` would make a numeric column a string.
    """
    headers, records = read_delivery(spark, path)
    names = _get_common_header(headers, path)
    file_stats = headers.selectExpr(
        "file_name", "record_count", f"size({split_fields('header')}) AS field_count"
    )
    file_stats = SortedPartitions(
        file_stats, ["file_name"], weight=col("record_count")
    ).with_weight_before("records_before")
    malformed_error_expr = "raise_error(concat('Record ', record_no, ' of ', file_name, ' does not fit its header'))"
    rows = skew_join(records.filter("text != ''"), file_stats, "file_name")
    rows = rows.selectExpr("*", explode_record_fields("text", null_markers))
    rows = rows.filter(
        f"if(unclosed OR size(fields) != field_count, {malformed_error_expr}, true)"
    )
    position_exprs = (
        [f"records_before + record_no - 1 AS {sql_name(position)}"] if position else []
    )
    # Index fields from the end to skip the index column that only some files have.
    field_exprs = [
        f"element_at(fields, {index}) AS {sql_name(name)}"
        for index, name in enumerate(names, -len(names))
    ]
    raw_df = rows.selectExpr(*position_exprs, *field_exprs)
    if schema:
        names, data_types = schema.names, [
            field.dataType.simpleString() for field in schema
        ]
        require_columns(raw_df, names, path)
    else:
        data_types = _infer_types(raw_df.select(*map(sql_name, names)))
    cast_exprs = [
        f"CAST({sql_name(name)} AS {data_type})"
        for name, data_type in zip(names, data_types)
    ]
    return raw_df.selectExpr(
        *map(sql_name, raw_df.columns[: len(position_exprs)]), *cast_exprs
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder, preserving sort order across files.

    Whitespace is preserved, and the empty string is written as ``""`` to distinguish it from null.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options, lineSep="\n").csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv`` losslessly. Fails on a mismatched header or an invalid value."""
    # The default null marker would also read "" as null, so use a sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": null_sentinel,
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict_options, multiLine=True, lineSep="\n"
    )
    return reader.csv(folder)
