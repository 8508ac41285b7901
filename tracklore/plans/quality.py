"""Data quality reports on the raw catalog and raw awards, with a common schema for both sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklore import schemas
from tracklore.operators import profiling
from tracklore.operators.cleaning import filter_null_rows
from tracklore.operators.frequencies import union_with_label, value_shares
from tracklore.plans.awards import ANALYSIS_COLUMNS, get_named_nominations
from tracklore.plans.tracks import drop_incomplete_listings

TRACKS, AWARDS = "tracks_raw", "awards_raw"


def _with_source_table(source_table: str, report: DataFrame) -> DataFrame:
    return union_with_label("source_table", {source_table: report})


def _missing_value_report(
    df: DataFrame, column: str, row_id_column: str, label_column: str
) -> DataFrame:
    return filter_null_rows(df, column).select(
        col(row_id_column).alias("source_row"),
        col(label_column).alias("label"),
        profiling.null_column_names(df.columns).alias("missing_columns"),
    )


def _flag_shares(df: DataFrame, flag_column: str) -> DataFrame:
    return union_with_label(
        "flag",
        {
            flag_column: value_shares(df, flag_column).withColumnRenamed(
                flag_column, "flag_value"
            )
        },
    )


def track_null_profile(catalog: DataFrame) -> DataFrame:
    """Profile the data type and missing values of each catalog column."""
    return _with_source_table(TRACKS, profiling.null_profile(catalog.drop("track_row")))


def award_null_profile(awards: DataFrame) -> DataFrame:
    """Profile the data type and missing values of each awards column."""
    return _with_source_table(AWARDS, profiling.null_profile(awards.drop("award_row")))


def tracks_without_artists(catalog: DataFrame) -> DataFrame:
    """Report listings with a null ``artists`` value, along with the names of all their null columns."""
    return _with_source_table(
        TRACKS, _missing_value_report(catalog, "artists", "track_row", "track_id")
    )


def awards_without_nominee(awards: DataFrame) -> DataFrame:
    """Report nominations with a null ``nominee``, along with the names of all their null columns."""
    return _with_source_table(
        AWARDS, _missing_value_report(awards, "nominee", "award_row", "category")
    )


def track_duplicates(catalog: DataFrame) -> DataFrame:
    """Count duplicates among complete listings, by track id and by full row."""
    listings = drop_incomplete_listings(catalog)
    counts = {
        "track_id": profiling.count_duplicates(listings, ["track_id"]),
        "whole_row": profiling.count_duplicates(listings, schemas.CATALOG.names),
    }
    return _with_source_table(TRACKS, union_with_label("compared_on", counts))


def award_duplicates(awards: DataFrame) -> DataFrame:
    """Count duplicates among nominations that have a nominee."""
    counts = {
        "whole_row": profiling.count_duplicates(
            get_named_nominations(awards), ANALYSIS_COLUMNS
        )
    }
    return _with_source_table(AWARDS, union_with_label("compared_on", counts))


def explicit_shares(listings: DataFrame) -> DataFrame:
    """Return the distribution of the ``explicit`` flag across the prepared listings."""
    return _with_source_table(TRACKS, _flag_shares(listings, "explicit"))


def winner_shares(nominations: DataFrame) -> DataFrame:
    """Return the distribution of the ``winner`` flag across the prepared nominations."""
    return _with_source_table(AWARDS, _flag_shares(nominations, "winner"))
