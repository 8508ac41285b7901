"""Graph analysis of artists who share tracks. ``links`` is the output of ``track_artist_links``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tracklore.operators import graphs
from tracklore.operators.communities import detect_communities, index_shared_groups
from tracklore.operators.joins import skew_join
from tracklore.storage.scratch import pin_as_table


def _to_memberships(links: DataFrame) -> DataFrame:
    return pin_as_table(links.selectExpr("artist_id AS node", "track_id AS group"))


def collaboration_groups(links: DataFrame) -> DataFrame:
    """Return each artist's collaborator count and connected component."""
    memberships = _to_memberships(links)
    components = graphs.connected_components_from_groups(
        memberships.select("node").distinct(), memberships
    )
    return (
        graphs.count_neighbours(memberships)
        .join(components, "node")
        .toDF("artist_id", "partners", "group_id", "group_size")
    )


def collaboration_rank(links: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each collaborating artist, with edges weighted by shared tracks."""
    return graphs.page_rank(_to_memberships(links), iterations).withColumnRenamed(
        "node", "artist_id"
    )


def collaboration_scenes(links: DataFrame) -> DataFrame:
    """Detect communities (scenes) in the collaboration graph, returning one row per linked artist.

    Each track adds an edge between every pair of its artists. ``scene_id`` is the community's lowest
    artist id, ``ties`` is the artist's weighted degree, and ``scene_ties`` counts only edges within
    the community. An artist without collaborators forms a singleton community.
    """
    memberships = _to_memberships(links)
    shared_groups = index_shared_groups(memberships)
    labels = pin_as_table(detect_communities(shared_groups))
    communities = labels.groupBy("label").agg(
        F.min("node").alias("scene_id"), count("*").alias("scene_size")
    )
    labelled_members = skew_join(shared_groups, labels, "node")
    label_counts = labelled_members.groupBy("group", "label").agg(
        count("*").alias("crowd")
    )
    degrees = (
        skew_join(labelled_members, label_counts, ["group", "label"])
        .groupBy("node", "label")
        .agg(expr("sum(size - 1) AS ties"), expr("sum(crowd - 1) AS scene_ties"))
    )
    node_stats = (
        memberships.select("node")
        .distinct()
        .join(skew_join(degrees, communities, "label"), "node", "left")
    )
    return node_stats.selectExpr(
        "node AS artist_id",
        "nvl(scene_id, node) AS scene_id",
        "nvl(scene_size, 1) AS scene_size",
        "nvl(ties, 0) AS ties",
        "nvl(scene_ties, 0) AS scene_ties",
    )
