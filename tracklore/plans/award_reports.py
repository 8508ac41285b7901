"""Award reports. ``nominations`` is always the output of ``awards.analysis_nominations``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tracklore import rules
from tracklore.operators.cleaning import (
    drop_null_keys,
    filter_compare,
    filter_in_list,
    filter_null_rows,
)
from tracklore.operators.frequencies import (
    count_fixed_values,
    group_rate,
    union_with_label,
    top_k_frequent,
    value_counts,
)
from tracklore.operators.ordering import top_k_rows

_WINNER_FILTER = ("winner", "==", True)
_NON_COMPILATION_FILTER = ("artist", "!=", rules.COMPILATION_CREDIT)


def overview(nominations: DataFrame) -> DataFrame:
    """Return one row with the row count, year range and distinct category, artist and nominee counts."""
    return nominations.agg(
        count("*").alias("nominations"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count_distinct("category").alias("categories"),
        count_distinct("artist").alias("artists"),
        count_distinct("nominee").alias("nominees"),
    )


def nominations_per_year(nominations: DataFrame) -> DataFrame:
    """Count nominations per year, omitting years that have none."""
    return value_counts(nominations, "year", "nominations")


def categories_missing_artist(awards: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by number of raw nominations with a null artist."""
    without_artist = filter_null_rows(drop_null_keys(awards, ["nominee"]), "artist")
    return top_k_frequent(without_artist, "category", k, "nominations")


def top_categories(nominations: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` categories by nomination count."""
    return top_k_frequent(nominations, "category", k, "nominations")


def top_nominated_artists(
    nominations: DataFrame, overall: int = 10, named: int = 20
) -> DataFrame:
    """Rank artists by nomination count, with and without the compilation placeholder."""
    counts = value_counts(nominations, "artist", "nominations")
    # One extra row is enough: excluding the placeholder moves the others up by at most one rank.
    top_artists = top_k_rows(
        counts, "nominations", ["artist"], max(overall, named + 1)
    ).drop("place")
    top_named_artists = filter_compare(top_artists, _NON_COMPILATION_FILTER)
    rankings = {
        "all": top_k_rows(top_artists, "nominations", ["artist"], overall),
        "named": top_k_rows(top_named_artists, "nominations", ["artist"], named),
    }
    return union_with_label("ranking", rankings)


def top_winning_artists(nominations: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` artists by wins, excluding the compilation placeholder."""
    return top_k_frequent(
        filter_compare(nominations, _WINNER_FILTER, _NON_COMPILATION_FILTER),
        "artist",
        k,
        "wins",
    )


def major_category_counts(nominations: DataFrame) -> DataFrame:
    """Count nominations per major category, in display order, with the total across all four."""
    counts = count_fixed_values(
        nominations, "category", rules.MAJOR_CATEGORIES, "nominations"
    )
    return counts.withColumnRenamed("total", "total_nominations")


def _major_category_stats(nominations: DataFrame) -> DataFrame:
    """Compute each artist's nominations, wins and win percentage in the major categories."""
    major_nominations = filter_in_list(nominations, "category", rules.MAJOR_CATEGORIES)
    return group_rate(major_nominations, "artist", "winner").toDF(
        "artist", "nominations", "wins", "win_pct"
    )


def major_category_leaders(nominations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists in the major categories by nominations and by wins."""
    artist_stats = _major_category_stats(nominations)
    rankings = {
        measure: top_k_rows(artist_stats, measure, ["artist"], k)
        .selectExpr("place", "artist", f"{measure} AS row_count")
        .filter("row_count > 0")
        for measure in ("nominations", "wins")
    }
    return union_with_label("ranking", rankings)


def major_category_win_rate(nominations: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most nominated artists in the major categories by win rate."""
    most_nominated = top_k_rows(
        _major_category_stats(nominations), "nominations", ["artist"], k
    )
    return top_k_rows(most_nominated.drop("place"), "win_pct", ["artist"], k)
