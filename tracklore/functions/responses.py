"""Column expressions for parsing logged lookup service responses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tracklore.schemas import RESPONSE_ENTRIES

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Retry delays for a rate-limited response without a usable Retry-After header, and for a connection error.
DEFAULT_RATE_LIMIT_WAIT_SECONDS = 5
CONNECTION_ERROR_WAIT_SECONDS = 1

# Matches a Retry-After header given in seconds; the HTTP-date form is not supported.
WAIT_SECONDS_PATTERN = "[0-9]{1,9}"


def _parse_entry_list(endpoint: str, entry_type: str) -> Column:
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body in an array with
    # its hash as a sentinel. The sentinel is the second of two elements only if the body is exactly one JSON value.
    wrapped = """concat('[', body, ',{"seal":', xxhash64(body), '}]')"""
    list_field = f"{endpoint}:array<{entry_type}>"
    has_sentinel = "parts -> size(parts) = 2 AND get(parts, 1).seal = xxhash64(body)"
    parsed = f"try_variant_get(try_parse_json({wrapped}), '$', 'array<struct<{list_field},seal:bigint>>')"
    # try_parse_json rejects duplicate keys, which JSON allows. Fall back to the slower from_json only when it fails.
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    is_valid = f"exists(array(from_json({wrapped}, 'array<struct<seal:bigint>>', {strict_options})), {has_sentinel})"
    fallback = f"if({is_valid}, from_json({wrapped}, 'array<struct<{list_field},seal:bigint>>'), NULL)"
    document = (
        f"get(get(filter(array(coalesce({parsed}, {fallback})), {has_sentinel}), 0), 0)"
    )
    return expr(f"if(http_status = {HTTP_OK}, {document}.{endpoint}, NULL)")


def is_successful_response(endpoint: str) -> Column:
    """Check that a response has status 200 and a well-formed JSON body containing the endpoint's list."""
    # The entries are not needed, so a placeholder schema avoids reading their fields.
    return _parse_entry_list(endpoint, "struct<unused:boolean>").isNotNull()


def parse_response_entries(endpoint: str) -> Column:
    """Parse a ``tracks`` or ``artists`` response into typed entries, or null if the call was unsuccessful.

    A field of the wrong type becomes null without affecting other fields or entries.
    """
    return _parse_entry_list(endpoint, RESPONSE_ENTRIES[endpoint].simpleString())


def retry_delay_seconds() -> Column:
    """Return the number of seconds a client should wait before its next request."""
    status = col("http_status")
    header = col("retry_after")
    retry_after = when(
        header.rlike(rf"\A{WAIT_SECONDS_PATTERN}\z"), header.try_cast("bigint")
    )
    return (
        when(
            status == HTTP_TOO_MANY_REQUESTS,
            coalesce(retry_after, lit(DEFAULT_RATE_LIMIT_WAIT_SECONDS)),
        )
        .when(status.isNull(), CONNECTION_ERROR_WAIT_SECONDS)
        .otherwise(0)
    )
