"""Check the error bounds of the approximate queries and the stratified sample against exact pandas results."""

import numpy as np
import pytest

from tracklore import schemas
from tracklore.queries import reports
from tracklore.sources.tables import read_source


@pytest.fixture(scope="module")
def folder(tables):
    return tables("sf0.1")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_source(spark, folder, "tracks_raw").toArrow().to_pandas()


@pytest.fixture(scope="module")
def listings(raw):
    return raw.dropna().sort_values("track_row").drop_duplicates(schemas.CATALOG.names)


def test_approx_distinct_counts_are_within_five_percent(spark, folder, raw):
    groups = {("all", "All"): raw} | {
        ("genre", genre): rows for genre, rows in raw.groupby("track_genre")
    }
    estimates = reports.approx_distinct_by_genre(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group_pdf = groups[row[:2]][["track_id", "artists", "album_name", "track_name"]]
        assert row.row_count == len(group_pdf)
        assert list(row[3:]) == pytest.approx(
            group_pdf.nunique().tolist(), rel=0.05, abs=2
        )


def test_approx_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, folder, listings
):
    listings_by_genre = dict(iter(listings.groupby("track_genre")))
    estimates = reports.approx_feature_quartiles(spark, folder).collect()
    assert len(estimates) == 8 * len(listings_by_genre)
    for row in estimates:
        values = listings_by_genre[row.track_genre][row.feature].to_numpy()
        assert row.value_count == len(values)
        for quantile, value in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert (
                value in values
                and (values < value).mean() - 0.01
                <= quantile
                <= (values <= value).mean() + 0.01
            )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, folder, raw
):
    estimates = reports.approx_frequent_values(spark, folder).toPandas()
    for column in ("artists", "track_name", "album_name"):
        counts = raw[column].value_counts()
        reported = estimates[estimates.column_name == column].set_index("label")
        shares = counts / counts.sum()
        assert (
            set(shares.index[shares >= 0.002])
            <= set(reported.index)
            <= set(shares.index[shares >= 0.001])
        )
        assert (reported.total_values == counts.sum()).all()
        assert (
            (reported.estimated_count - counts[reported.index]).abs()
            <= 0.001 * counts.sum()
        ).all()


def test_stratified_sample_is_unbiased_five_percent_of_each_genre(
    spark, folder, listings
):
    sample = reports.genre_stratified_sample(spark, folder).toPandas()
    assert sample.track_row.is_unique and len(sample.merge(listings)) == len(sample)
    for genre, rows in listings.groupby("track_genre"):
        sampled = sample[sample.track_genre == genre]
        assert (
            len(sampled) == np.ceil(len(rows) / 20)
            and (sampled.genre_rows == len(rows)).all()
        )
        for column in ("popularity", "track_row") if len(sampled) >= 30 else ():
            assert abs(sampled[column].mean() - rows[column].mean()) <= 5 * rows[
                column
            ].std() / np.sqrt(len(sampled))
