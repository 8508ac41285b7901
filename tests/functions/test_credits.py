import random
import time

import duckdb
import pyarrow as pa

from tests.comparison import assert_same_rows
from tests.rows import evaluate_column_function
from tracklore.functions.credits import credited_artist, deciding_rule
from tracklore.plans.awards import recover_artists
from tracklore.queries.definitions import get_query_sql

CASES = {
    "P, producer (Ana)": ("Ana", "parentheses"),
    "P (Ana) (Bo)": ("Ana", "parentheses"),
    "P (Ana (Bo) Cy)": ("Ana (Bo", "parentheses"),
    "P (open\nQ (Ana\r)": ("Ana\r", "parentheses"),
    "Ana, conductor ()": ("", "parentheses"),
    " Ana ": (" Ana ", "single_name"),
    "Ana (unclosed": ("Ana (unclosed", "single_name"),
    "": ("", "single_name"),
    " Ana ; P, producer": ("Ana", "first_segment"),
    "; Ana, conductor": ("", "first_segment"),
    "The Artistic Duo; P, producer": (None, "none"),
    "Ana, conductor; Bo, SOLOIST; P, engineer": ("Ana, Bo", "role"),
    "Ana, Bo, artists; P, producer": ("Ana, Bo", "role"),
    "Ana, producer, conductor": ("Ana, producer", "role"),
    "Ana, artists, Bo, conductor": ("Ana, s, Bo", "role"),
    "Ana\u3000, choir director": ("Ana", "role"),
    "P, producer; Q, engineer": (None, "none"),
}


def test_first_matching_rule_takes_precedence(spark):
    actual = [
        evaluate_column_function(spark, function, "string", CASES)
        for function in (credited_artist, deciding_rule)
    ]
    assert dict(zip(CASES, zip(*actual))) == CASES


def test_anchored_patterns_match_unanchored_reference(spark):
    # Fuzz with synthetic, deliberately malformed credits.
    fragments = [
        "A",
        "bo",
        ",",
        ", ",
        ";",
        " ",
        " ",
        "\n",
        "(",
        ")",
        "artist",
        "Artists",
        "soloist",
        "mixer",
    ]
    rng = random.Random(1)
    credits = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)
    ]
    null_artists = pa.nulls(len(credits), pa.string())
    awards = pa.table(
        {"award_row": range(len(credits)), "artist": null_artists, "workers": credits}
    )
    expected = (
        duckdb.connect()
        .register("awards_raw", awards)
        .sql(get_query_sql("recover_award_artists"))
    )
    assert_same_rows(
        recover_artists(spark.createDataFrame(awards)).collect(), expected.fetchall()
    )


def test_long_credits_are_parsed_quickly_without_truncation(spark):
    long_credits = [
        "Name, " * 100_000 + "mixers; Ana, conductor",
        "(" * 500_000 + ", mixer; Bo, soloist",
    ]
    start_time = time.monotonic()
    assert evaluate_column_function(spark, credited_artist, "string", long_credits) == [
        "Ana",
        "Bo",
    ]
    assert time.monotonic() - start_time < 30
