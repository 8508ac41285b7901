"""SQL expression builders for parsing raw CSV records."""

from collections.abc import Sequence

from tracklore.functions.text import sql_text
from tracklore.rules import NULL_MARKERS

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = f',("{_QUOTED_TEXT_PATTERN}"(?![^,])|[^,]*+)'
# Only a leading quote starts a quoted field, so a mid-field quote, as in 12" Mix, is treated as a literal.
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)

# The pattern a string must match to be parsed as each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "boolean": r"(?i)\A(true|false)\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def split_fields(record: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and skip the field regex."""
    raw_fields = f"regexp_extract_all(',' || {record}, {sql_text(_FIELD_AFTER_COMMA_PATTERN)}, 1)"
    unquoted = (
        """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""if(contains({record}, '"'), transform({raw_fields}, f -> {unquoted}), split({record}, ','))"""


def null_if_marker(expr: str, markers: Sequence[str] = NULL_MARKERS) -> str:
    """Build SQL that replaces missing-value markers with null."""
    return (
        f"if({expr} IN ({', '.join(map(sql_text, markers))}), NULL, {expr})"
        if markers
        else expr
    )


def explode_record_fields(record: str, markers: Sequence[str] = NULL_MARKERS) -> str:
    """Build a SQL generator that emits one row with the record's ``fields``, replacing markers with null.

    Using a generator prevents downstream filters and projections from re-evaluating the split.
    """
    return f"explode(array(transform({split_fields(record)}, field -> {null_if_marker('field', markers)}))) AS fields"


def parse_as(expr: str, data_type: str) -> str:
    """Build SQL that casts a string to ``data_type``, yielding null for invalid values."""
    cast_expr = f"try_cast({expr} AS {data_type})"
    pattern = TYPE_PATTERNS.get(data_type)
    return (
        f"if({expr} RLIKE {sql_text(pattern)}, {cast_expr}, NULL)"
        if pattern
        else cast_expr
    )
