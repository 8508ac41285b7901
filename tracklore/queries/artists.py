"""Queries on artist data from the lookup service: profiles, identities and collaborations."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.jobs import steps, upkeep
from tracklore.plans import artists, identities, network
from tracklore.queries.inputs import Inputs, create_temp_warehouse
from tracklore.sources.lookup import LoggedService


def discover_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest profile of every artist on the catalog's tracks by replaying logged calls."""
    catalog = Inputs(spark, folder)["tracks_raw"]
    service = LoggedService.from_folder(spark, folder)
    return steps.discover_artists(
        catalog, service, create_temp_warehouse(spark), artist_limit=None
    )


def track_artist_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping between tracks and their artists."""
    return Inputs(spark, folder).links()


def flatten_artist_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each fetched artist profile into a typed row."""
    return artists.get_fetched_profiles(Inputs(spark, folder)["artist_responses"])


def lookup_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the track ids that lookups never resolved, with the reason for each."""
    inputs = Inputs(spark, folder)
    return artists.lookup_backlog(inputs["tracks_raw"], inputs["track_responses"])


def refresh_artist_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly fetched profiles into the stored profiles and return the result."""
    inputs = Inputs(spark, folder)
    warehouse = create_temp_warehouse(spark)
    return upkeep.refresh_profiles(
        inputs["artists_raw"], inputs["artist_responses"], warehouse
    )


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily follower counts per artist, with the change since the previous fetch."""
    return artists.follower_growth(Inputs(spark, folder)["artist_responses"])


def resolve_artist_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every artist name in the three sources to a canonical artist identity."""
    inputs = Inputs(spark, folder)
    return identities.resolve_artists(
        catalog=inputs["tracks_raw"],
        awards=inputs["awards_raw"],
        profiles=inputs["artists_raw"],
        track_calls=inputs["track_responses"],
        artist_calls=inputs["artist_responses"],
    )


def collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of artists linked by shared tracks."""
    return network.collaboration_groups(Inputs(spark, folder).links())


def collaboration_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return network.collaboration_rank(Inputs(spark, folder).links())


def collaboration_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities (scenes) of artists who mostly collaborate with each other."""
    return network.collaboration_scenes(Inputs(spark, folder).links())
