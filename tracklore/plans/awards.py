"""From raw award nominations to rows that each name an artist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    split,
    substring_index,
    when,
)

from tracklore import rules, schemas
from tracklore.functions.credits import credited_artist, deciding_rule
from tracklore.functions.text import first_token, strip_text
from tracklore.operators.cleaning import (
    drop_null_keys,
    drop_strict,
    fill_from_column,
    rename_columns,
    replace_values,
    require_columns,
    strip_columns,
)
from tracklore.operators.joins import skew_join
from tracklore.operators.ordering import deduplicate_rows

# The columns that tell one nomination from another in the analysis.
ANALYSIS_COLUMNS = ("year", "category", "nominee", "artist", "winner")

# The steps that drop a nomination, in the order in which they apply.
DROP_REASONS = ("no_nominee", "excluded_category", "no_artist")

UNSTATED_ROLE = "unstated"


def recover_artists(awards: DataFrame) -> DataFrame:
    """For nominations with credits but no artist: the artist found there, and by which rule."""
    return awards.filter("artist IS NULL AND workers IS NOT NULL").select(
        "award_row",
        credited_artist("workers").alias("artist"),
        deciding_rule("workers").alias("found_by"),
    )


def _flag_uncredited(awards: DataFrame, excluded_categories: DataFrame) -> DataFrame:
    excluded = excluded_categories.selectExpr("category", "true AS excluded")
    return skew_join(awards, excluded, "category", "left").selectExpr(
        *awards.columns,
        "excluded IS TRUE AND artist IS NULL AND workers IS NULL AS uncredited",
    )


def drop_uncredited(awards: DataFrame, excluded_categories: DataFrame) -> DataFrame:
    """Drop the nominations of excluded categories that have neither an artist nor credits."""
    return (
        _flag_uncredited(awards, excluded_categories)
        .filter("NOT uncredited")
        .drop("uncredited")
    )


def validate_nominations(
    awards: DataFrame, excluded_categories: DataFrame
) -> DataFrame:
    """Every raw nomination with its ``found_artist``, or with the ``drop_reason`` if it must go.

    A nomination that credits nobody is taken to name its artist as the nominee, except in the
    excluded categories. Works on a stream too.
    """
    require_columns(awards, schemas.AWARDS.names, "The awards table")
    own_nominee = expr("if(workers IS NULL, nominee, NULL)")
    reason = """CASE WHEN nominee IS NULL THEN 'no_nominee'
                     WHEN uncredited THEN 'excluded_category'
                     WHEN found_artist IS NULL THEN 'no_artist' END"""
    return (
        _flag_uncredited(awards, excluded_categories)
        .withColumn(
            "found_artist", coalesce("artist", own_nominee, credited_artist("workers"))
        )
        .selectExpr(*schemas.AWARDS.names, "found_artist", f"{reason} AS drop_reason")
    )


def get_valid_nominations(screened: DataFrame) -> DataFrame:
    """The screened nominations that stay, in the layout of the cleaned table."""
    # The test of the nominee is spelled out again so that it reaches the scan.
    kept = screened.filter("nominee IS NOT NULL AND drop_reason IS NULL")
    kept = kept.withColumn("artist", col("found_artist"))
    kept = replace_values(
        kept, "artist", {rules.COMPILATION_CREDIT: rules.COMPILATION_ARTIST}
    )
    spent = [
        "published_at",
        "updated_at",
        "img",
        "workers",
        "found_artist",
        "drop_reason",
    ]
    return rename_columns(drop_strict(kept, spent), {"winner": "is_nominated"})


def get_rejected_nominations(screened: DataFrame) -> DataFrame:
    """The screened nominations that go, unchanged, with their ``drop_reason``."""
    return screened.filter("drop_reason IS NOT NULL").drop("found_artist")


def clean_awards(awards: DataFrame, excluded_categories: DataFrame) -> DataFrame:
    """The nominations that name an artist. ``is_nominated`` holds the winner flag."""
    return get_valid_nominations(validate_nominations(awards, excluded_categories))


def assign_drop_reasons(awards: DataFrame, excluded_categories: DataFrame) -> DataFrame:
    """For every raw nomination: the step that drops it, or ``kept`` and where its artist comes from."""
    origin = (
        when(isnotnull("artist"), "artist")
        .when(isnull("workers"), "nominee")
        .otherwise(deciding_rule("workers"))
    )
    return validate_nominations(awards, excluded_categories).select(
        "award_row",
        coalesce("drop_reason", lit("kept")).alias("outcome"),
        when(isnull("drop_reason"), origin).alias("artist_from"),
    )


def get_named_nominations(awards: DataFrame) -> DataFrame:
    """The nominations with a nominee, repeats included. A newcomer is their own artist."""
    named = drop_null_keys(awards, ["nominee"]).select("award_row", *ANALYSIS_COLUMNS)
    is_newcomer = col("category") == rules.NEW_ARTIST_CATEGORY
    return fill_from_column(named, "artist", "nominee", where=is_newcomer)


def analysis_nominations(awards: DataFrame) -> DataFrame:
    """Distinct nominations, trimmed afterwards, with the winner flag and unknown artists kept."""
    distinct = deduplicate_rows(get_named_nominations(awards), "award_row")
    return strip_columns(distinct, ["category", "nominee", "artist"])


def summarize_credited_people(awards: DataFrame) -> DataFrame:
    """Nominations and wins per person and role in credits like ``A & B, producers; C, mixer``."""
    segment = col("segment")
    after_last_comma = substring_index(segment, ",", -1)
    states_role = segment.contains(",")
    role = when(states_role, nullif(strip_text(lower(after_last_comma)), lit("")))
    before_role = left(segment, length(segment) - length(after_last_comma))
    names = split(when(states_role, before_role).otherwise(segment), "[,&]")
    return (
        awards.withColumn("segment", explode(split(first_token("workers", "("), ";")))
        .withColumn("role", coalesce(role, lit(UNSTATED_ROLE)))
        .withColumn("name", explode(names))
        .select("award_row", "winner", strip_text("name").alias("person"), "role")
        .filter("person != ''")
        .distinct()
        .groupBy("person", "role")
        .agg(count("*").alias("nominations"), count_if("winner").alias("wins"))
    )
