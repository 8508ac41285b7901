"""String expressions for normalizing and matching names and titles."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    col,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
)
from pyspark.sql.types import StringType

# Spark's default trim removes only U+0020. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def sql_name(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_key(value: Column | str) -> Column:
    """Lowercase and trim a value for use as a join key.

    Accents and inner whitespace are preserved. Nulls stay null, so a missing name never matches.
    """
    return strip_text(lower(as_column(value).cast("string")))


def first_token(text: Column | str, delimiter: str = ",") -> Column:
    """Return the text before the first delimiter, or the whole string if there is none."""
    return substring_index(text, delimiter, 1)


def split_credit_names(credit: Column | str, separator_pattern: str) -> Column:
    """Split a credit on the regex ``separator_pattern`` into distinct, non-empty, normalized names."""
    names = transform(split(lower(credit), separator_pattern), strip_text)
    return array_distinct(array_remove(names, ""))


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFKD")


def spelling_key(name: Column | str) -> Column:
    """Build a looser join key than ``normalize_key`` that matches spelling variants of a name.

    It also applies NFKD normalization and collapses runs of whitespace, hyphens, periods and parentheses
    into a single space. Spark has no built-in Unicode normalization, so that step uses an Arrow UDF.
    """
    decomposed = arrow_udf(_normalize_nfkd, StringType())(name)
    return trim(regexp_replace(lower(decomposed), r"(?U)[\s().\p{Pd}]+", " "))


def strip_accents(key: Column | str) -> Column:
    """Remove accents from Latin letters in a ``spelling_key``. Other scripts keep marks, which distinguish letters."""
    return regexp_replace(key, r"(?<=\p{IsLatin})\p{Mn}+", "")
