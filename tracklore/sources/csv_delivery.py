"""Read a delivery of untrusted CSV files into records, preserving source order.

Quoted fields may contain line breaks, and in multiline mode Spark's CSV reader uses one task per
file regardless of size. This module instead reads files as plain text, which Spark splits into
blocks, and reassembles the lines into records. Two small windows propagate the quote state (whether
a line ends inside quotes): one across the lines of a block and one across the blocks of a file. If
a file ends inside quotes, each line from the unclosed quote onward is rejected as a separate
record. Results do not depend on block boundaries.

A file may also arrive as a ``<name>.parts`` subdirectory of part files split at line boundaries.
The parts are read in name order as the single file ``<name>``.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tracklore.functions.csv_fields import (
    UNCLOSED_QUOTE_PATTERN,
    explode_record_fields,
    parse_as,
    split_fields,
)
from tracklore.functions.text import sql_name, sql_text
from tracklore.operators.joins import skew_join
from tracklore.operators.literals import create_literal_df
from tracklore.storage.files import Location
from tracklore.storage.scratch import pin_as_table

ACCEPTED = "accepted"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"
UNCLOSED_QUOTE = "unclosed_quote"
BAD_HEADER = "bad_header"
EMPTY_FILE = "empty_file"
HIDDEN_NAME = "hidden_name"

_PART_FILE_PATTERN = r"\.parts/[^/]*\z"
# Spark's readers skip files and directories whose names match this pattern.
_HIDDEN_FILE_PATTERN = r"(\A|/)[._]|\._COPYING_\z"
# Success markers and checksum files created by Spark and Hadoop writers.
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS|\..*\.crc)\z"


class Delivery(NamedTuple):
    """The headers and records of a set of CSV files.

    ``headers`` has one row per file_name, with its header or, in ``unread``, why it was not read.
    ``records`` has file_name, a position, the raw text and an ``unclosed`` flag for lines from an
    unclosed quote onward.
    """

    headers: DataFrame
    records: DataFrame


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its block, its order within the block and whether it ends inside quotes.

    The quote state depends on the preceding lines, so both cases are computed: ``opens`` assumes
    the line starts outside quotes and ``stays_open`` assumes it starts inside them.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    root = Location(spark, path)
    folder_depth = root.depth() - root.is_file()
    strip_pattern = (
        rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{folder_depth}}}/|{_PART_FILE_PATTERN}"
    )
    encoded_name = regexp_replace("_metadata.file_path", strip_pattern, "")
    has_quote = col("value").contains('"')
    return lines.select(
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name"),
        struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        (has_quote & col("value").rlike(UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (~has_quote | concat(lit('"'), "value").rlike(UNCLOSED_QUOTE_PATTERN)).alias(
            "stays_open"
        ),
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-row transitions to cumulative ones over ``window``.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The state after a
    row is therefore that of the last reset (or the initial state), inverted once per toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("_flipped")
    last_reset = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn(
            "_flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn("_settled", last_reset)
        .withColumn("opens", expr("coalesce(_settled, false) != _flipped"))
        .withColumn("stays_open", expr("coalesce(_settled, true) != _flipped"))
        .drop("_flipped", "_settled")
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's first line, initial quote state, and line and record offsets.

    Each row also has the file-level totals ``line_count``, ``record_ends`` and ``closed_lines``,
    all of which include the header.
    """
    block_window = Window.partitionBy("file_name").orderBy("block")
    file_window = Window.partitionBy("file_name")

    def aggregate_record_ends(open_col: str) -> Column:
        return expr(
            f"struct(count_if(NOT {open_col}) AS count, max(if({open_col}, NULL, line)) AS last)"
        )

    blocks = lines.groupBy("file_name", "block").agg(
        F.min("line").alias("first_line"),
        count("*").alias("lines"),
        max_by("opens", "line").alias("opens"),
        max_by("stays_open", "line").alias("stays_open"),
        aggregate_record_ends("opens").alias("if_closed"),
        aggregate_record_ends("stays_open").alias("if_open"),
    )
    start_columns = {
        "starts_open": lag("opens", default=False).over(block_window),
        "lines_before": F.sum("lines").over(block_window) - col("lines"),
    }
    return (
        _propagate_quote_state(blocks, block_window)
        .withColumns(start_columns)
        .withColumn("ends", expr("if(starts_open, if_open, if_closed)"))
        .select(
            "file_name",
            "block",
            "first_line",
            *start_columns,
            (F.sum("ends.count").over(block_window) - col("ends.count")).alias(
                "records_before"
            ),
            F.sum("lines").over(file_window).alias("line_count"),
            F.sum("ends.count").over(file_window).alias("record_ends"),
            F.max(expr("nvl(lines_before + ends.last - first_line + 1, 0)"))
            .over(file_window)
            .alias("closed_lines"),
        )
    )


def _strip_carriage_return(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _list_all_files(spark: SparkSession, path: str, headers: DataFrame) -> DataFrame:
    """Extend ``headers`` with the hidden and empty files under ``path``, giving the reason in ``unread``."""
    listing = create_literal_df(
        spark, "name string", zip(Location(spark, path).file_names())
    )
    names = listing.filter(~col("name").rlike(_METADATA_FILE_PATTERN)).select(
        regexp_replace("name", _PART_FILE_PATTERN, "")
    )
    reason = when(col("file_name").rlike(_HIDDEN_FILE_PATTERN), HIDDEN_NAME).otherwise(
        EMPTY_FILE
    )
    files = headers.join(names.toDF("file_name").distinct(), "file_name", "full")
    return files.withColumn("unread", when(isnull("header"), reason))


def read_delivery(spark: SparkSession, path: str) -> Delivery:
    """Read the files under ``path``, each with its ``record_count``. ``record_no`` starts at 1 after the header."""
    line_window = Window.partitionBy("file_name", "block").orderBy("line")
    # Materialize the lines so that they and the block aggregates use the same file splits.
    raw_lines = pin_as_table(_read_lines(spark, path))
    lines = _propagate_quote_state(raw_lines, line_window)
    blocks = pin_as_table(_compute_block_offsets(lines))
    first_lines = blocks.filter("lines_before = 0").selectExpr(
        "file_name",
        "first_line AS line",
        "record_ends - 1 + line_count - closed_lines AS record_count",
    )
    headers = first_lines.join(
        raw_lines.select("line", _strip_carriage_return("text").alias("header")), "line"
    )

    is_record_end = expr("NOT if(starts_open, stays_open, opens)")
    line_no = expr("lines_before + line - first_line")
    unclosed_offset = line_no - col("closed_lines")
    prior_record_ends = count_if(is_record_end).over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_lines = lines.join(blocks, ["file_name", "block"]).select(
        "file_name",
        (
            col("records_before")
            + prior_record_ends
            + greatest(unclosed_offset, lit(0))
        ).alias("record_no"),
        (unclosed_offset >= 0).alias("unclosed"),
        "text",
        line_no.alias("line_no"),
        (
            is_record_end
            & coalesce(lag(is_record_end).over(line_window), ~col("starts_open"))
        ).alias("is_whole"),
    )
    # Only lines that belong to multiline records need another shuffle.
    is_single_line = expr("is_whole OR unclosed")
    numbered_lines = numbered_lines.filter("record_no > 0")
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
    )
    multiline_records = (
        numbered_lines.filter(~is_single_line)
        .groupBy("file_name", "record_no", "unclosed")
        .agg(record_text.alias("text"))
    )
    records = (
        numbered_lines.filter(is_single_line)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return Delivery(
        pin_as_table(_list_all_files(spark, path, headers.drop("line"))),
        records.withColumn("text", _strip_carriage_return("text")),
    )


def delivery_from_table(lines: DataFrame) -> Delivery:
    """Build a delivery from a table with one row per record; each file's lowest line_id is its header."""
    header_aggs = F.min("line_id").alias("header_id"), min_by(
        "line_text", "line_id"
    ).alias("header")
    headers = pin_as_table(lines.groupBy("file_name").agg(*header_aggs))
    records = skew_join(lines, headers, "file_name").filter("line_id != header_id")
    return Delivery(
        headers.selectExpr("file_name", "header", "CAST(NULL AS STRING) AS unread"),
        records.selectExpr(
            "file_name", "line_id", "false AS unclosed", "line_text AS text"
        ),
    )


def check_headers(delivery: Delivery, schema: StructType) -> DataFrame:
    """Validate each file's header and add the expected ``field_count``, or null if the header is invalid.

    A valid header lists the schema's column names in order, optionally after an unnamed index column.
    """
    fields = split_fields("header")
    expected_names = ", ".join(map(sql_text, schema.names))
    is_valid = (
        f"{fields} = array({expected_names}) OR {fields} = array('', {expected_names})"
    )
    return delivery.headers.selectExpr(
        "*", f"if({is_valid}, size({fields}), NULL) AS field_count"
    )


def check_records(delivery: Delivery, schema: StructType) -> DataFrame:
    """Validate each record, adding a ``verdict`` and typed columns that are valid only if it is accepted."""
    field_counts = check_headers(delivery, schema).select("file_name", "field_count")
    field_exprs_by_type = defaultdict(list)
    columns = []
    # Index fields from the end to skip the optional leading index column.
    for index, field in enumerate(schema, start=-len(schema)):
        dtype = field.dataType.simpleString()
        columns.append(
            f"`all {dtype}`[{len(field_exprs_by_type[dtype])}].value AS {sql_name(field.name)}"
        )
        field_exprs_by_type[dtype].append(f"try_element_at(fields, {index})")
    # Use one parser per type rather than per column to keep the generated code small enough to compile.
    parse_exprs = [
        f"transform(array({', '.join(field_exprs)}), t -> struct(t, {parse_as('t', dtype)} AS value)) AS `all {dtype}`"
        for dtype, field_exprs in field_exprs_by_type.items()
    ]
    parse_failures = [
        f"exists(`all {dtype}`, f -> f.t IS NOT NULL AND f.value IS NULL)"
        for dtype in field_exprs_by_type
    ]
    verdict = f"""CASE WHEN field_count IS NULL THEN '{BAD_HEADER}'
                       WHEN unclosed THEN '{UNCLOSED_QUOTE}'
                       WHEN size(fields) != field_count THEN '{WRONG_FIELD_COUNT}'
                       WHEN {' OR '.join(parse_failures)} THEN '{BAD_VALUE}' ELSE '{ACCEPTED}' END"""
    return (
        skew_join(delivery.records, field_counts, "file_name")
        .selectExpr("*", explode_record_fields("text"))
        .selectExpr("*", *parse_exprs)
        .selectExpr(*delivery.records.columns, f"{verdict} AS verdict", *columns)
    )


def summarize_delivery(delivery: Delivery, schema: StructType) -> DataFrame:
    """Return each file's header validity and its counts of accepted, rejected and incomplete records."""
    has_null = " OR ".join(f"{sql_name(name)} IS NULL" for name in schema.names)
    verdict = col("verdict")
    counts = (
        check_records(delivery, schema)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            *[
                count_if(verdict == status).alias(status)
                for status in (ACCEPTED, WRONG_FIELD_COUNT, BAD_VALUE)
            ],
            count_if((verdict == ACCEPTED) & expr(has_null)).alias("incomplete"),
        )
    )
    files = check_headers(delivery, schema).selectExpr(
        "file_name", "field_count IS NOT NULL AS header_ok"
    )
    return files.join(counts, "file_name", "left").na.fill(0)
