"""Jobs for raw sources that have no row position column: plain CSV files and an awards table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tracklore import schemas
from tracklore.jobs import analysis, steps
from tracklore.operators.cleaning import require_columns
from tracklore.operators.frequencies import union_with_label
from tracklore.sources.csv_files import scan_csv
from tracklore.sources.tables import (
    TableStore,
    Warehouse,
    default_excluded_categories,
    default_genre_map,
)
from tracklore.storage.scratch import pin_as_table


def read_awards(
    store: TableStore, table: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Read an awards table. If ``order_by`` is given, derive ``award_row`` from those columns, nulls first."""
    if not order_by:
        return store.read(table, schemas.AWARDS)
    awards = require_columns(store.read(table, schemas.PLAIN_AWARDS), order_by, table)
    # award_row only needs to be sortable, so a struct avoids assigning row numbers.
    return awards.select(struct(*order_by).alias("award_row"), "*")


def _read_catalog(spark: SparkSession, csv_folder: str) -> DataFrame:
    return pin_as_table(
        scan_csv(spark, csv_folder, schemas.CATALOG, position="track_row")
    )


def merge_plain_sources(
    catalog_folder: str,
    awards_store: TableStore,
    awards_order: Sequence[str],
    profile_store: TableStore,
    target: Warehouse,
    genre_map: DataFrame | None = None,
    excluded_categories: DataFrame | None = None,
) -> DataFrame:
    """Clean and merge the catalog files, ``awards_raw`` and ``artists_raw`` into the ``merged`` table.

    Catalog rows are ordered by file name, then by position within the file. A missing path, missing
    column or mismatched header raises an error. Rule tables default to the built-in ones.
    """
    spark = target.spark
    awards = read_awards(awards_store, "awards_raw", awards_order)
    profiles = profile_store.read("artists_raw", schemas.STORED_PROFILES)
    songs = steps.clean_tracks(
        _read_catalog(spark, catalog_folder),
        genre_map or default_genre_map(spark),
        target,
    )
    nominations = steps.clean_awards(
        awards, excluded_categories or default_excluded_categories(spark), target
    )
    return target.save("merged", steps.merge_sources(songs, nominations, profiles))


def analyse_csv_sources(
    spark: SparkSession, catalog_folder: str, awards_folder: str, target_folder: str
) -> DataFrame:
    """Write all reports for both CSV folders under ``tracks_raw`` and ``awards_raw`` in the target folder.

    Returns each report's ``source_table`` and row count. A rerun overwrites the previous reports.
    """
    awards = pin_as_table(
        scan_csv(spark, awards_folder, schemas.PLAIN_AWARDS, position="award_row")
    )
    sources = {
        "tracks_raw": (analysis.analyse_tracks, _read_catalog(spark, catalog_folder)),
        "awards_raw": (analysis.analyse_awards, awards),
    }
    counts = {
        name: run(df, Warehouse(spark, f"{target_folder}/{name}"))
        for name, (run, df) in sources.items()
    }
    return union_with_label("source_table", counts)
