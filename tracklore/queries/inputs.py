"""Access to the source tables in a folder and to the derived tables shared by many queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklore.plans import artists, awards, merge, tracks
from tracklore.sources.tables import Warehouse, read_source
from tracklore.storage.scratch import create_scratch_folder


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that is deleted when the application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


@dataclass(frozen=True)
class Inputs:
    """Query inputs: ``inputs["tracks_raw"]`` reads a source table, and the methods build derived tables."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_source(self.spark, self.folder, table)

    def songs(self) -> DataFrame:
        return tracks.deduplicate_songs(self["tracks_raw"])

    def categorised_songs(self) -> DataFrame:
        return tracks.with_genre_category(self.songs(), self["genre_map"])

    def labelled_songs(self) -> DataFrame:
        return tracks.clean_tracks(self["tracks_raw"], self["genre_map"])

    def nominations(self) -> DataFrame:
        return awards.clean_awards(self["awards_raw"], self["excluded_categories"])

    def merged(self) -> DataFrame:
        return merge.merge_catalog(
            self.labelled_songs(), self.nominations(), self["artists_raw"]
        )

    def analysis_listings(self) -> DataFrame:
        return tracks.analysis_listings(self["tracks_raw"])

    def analysis_nominations(self) -> DataFrame:
        return awards.analysis_nominations(self["awards_raw"])

    def links(self) -> DataFrame:
        return artists.track_artist_links(self["track_responses"])
