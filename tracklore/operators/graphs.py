"""Graph algorithms implemented as joins and aggregations.

Graphs are represented as memberships: distinct ``(node, group)`` rows, where each group is a clique.
A group of n nodes implies O(n^2) edges, so large groups are never expanded into pairs.
Iterative algorithms checkpoint their state to truncate lineage and tolerate executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from tracklore.operators.joins import skew_join
from tracklore.storage.scratch import pin_as_table

_PAGE_RANK_CHECKPOINT_INTERVAL = 4


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build one ``(src, dst)`` edge from each group's minimum node to each of its other members."""
    centres = memberships.groupBy("group").agg(F.min("node").alias("src"))
    return (
        skew_join(memberships, centres, "group")
        .selectExpr("src", "node AS dst")
        .filter("src != dst")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    relabelled = skew_join(df, lookup, column, "left")
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with a nearby node so that, on average, most labels are shared.

    A node's parent is its lowest neighbour in a random ordering, and its label is the lower of its
    parent and grandparent. This contracts a star of any size to one label and halves chain lengths.
    """

    def random_rank(column: str) -> str:
        return f"xxhash64({seed}, {column})"

    parents = symmetrize_edges(edges).groupBy(col("src").alias("node"))
    parents = parents.agg(expr(f"min_by(dst, {random_rank('dst')}) AS label"))
    min_label_expr = (
        f"if({random_rank('label')} <= {random_rank('second')}, label, second)"
    )
    with_grandparents = relabel(
        parents.selectExpr("*", "label AS second"), "second", parents
    )
    labels = with_grandparents.selectExpr("node", f"{min_label_expr} AS label")
    return relabel(labels, "label", labels)


def connected_components_from_groups(
    nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each of the distinct ``nodes`` with its connected component's minimum node and size."""
    return connected_components(nodes, pin_as_table(build_star_edges(memberships)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Like ``connected_components_from_groups``, for materialised ``(src, dst)`` edges without self-loops.

    The graph is contracted until no edges remain. It shrinks by a constant factor per iteration, so
    even a long chain takes a logarithmic number of iterations, each cheaper than the last.
    """
    contractions = []
    for iteration in count():
        if edges.isEmpty():
            break
        labels = pin_as_table(_compute_contraction_labels(edges, iteration))
        contractions.append(labels)
        remaining_edges = relabel(relabel(edges, "src", labels), "dst", labels).filter(
            "src != dst"
        )
        edges = pin_as_table(
            remaining_edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
    # Compose the later, smaller mappings first so that the full node set is joined only once.
    labelled, *earlier_mappings = reversed(
        [nodes.selectExpr("node", "node AS label"), *contractions]
    )
    for labels in earlier_mappings:
        labelled = relabel(labels, "label", labelled)
    labelled = pin_as_table(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labelled, components, "label").select(
        "node", "group_id", "group_size"
    )


def count_neighbours(
    memberships: DataFrame, max_small_group_size: int = 32
) -> DataFrame:
    """Compute each node's exact number of distinct ``neighbours``.

    Neighbour pairs are enumerated only for small groups, so the row count grows linearly. Nodes in
    the same set of large groups share a signature (``circle``) and a single count: the size of the
    largest of those groups, plus the members of the other groups that are not in the largest.
    """
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_groups = pin_as_table(
        skew_join(memberships.select("node", "group"), group_sizes, "group")
    )
    small_groups = shared_groups.filter(f"size <= {max_small_group_size}")
    large_groups = shared_groups.filter(f"size > {max_small_group_size}")
    small_members, large_members = (
        df.selectExpr("group", "node AS other") for df in (small_groups, large_groups)
    )

    def exclude_largest_group(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("group", col("circle.largest.group"))
        return skew_join(pairs, large_members, ["group", "other"], "left_anti")

    # Identify each set of groups by two checksums, since a hub's list of groups is unbounded.
    signature_expr = """struct(max(struct(size, group)) AS largest,
                       bit_xor(xxhash64(1, group)) AS first, bit_xor(xxhash64(2, group)) AS second)"""
    signatures = large_groups.groupBy("node").agg(expr(signature_expr).alias("circle"))
    other_groups = skew_join(large_groups, signatures, "node").filter(
        "group != circle.largest.group"
    )
    extra_neighbours = skew_join(
        other_groups.select("circle", "group").distinct(), large_members, "group"
    )
    extra_neighbours = (
        exclude_largest_group(extra_neighbours).select("circle", "other").distinct()
    )
    large_group_counts = skew_join(
        signatures, extra_neighbours.groupBy("circle").count(), "circle", "left"
    )

    small_pairs = (
        skew_join(small_groups, small_members, "group")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )
    small_pairs = exclude_largest_group(
        skew_join(small_pairs, signatures, "node", "left")
    )
    small_only_pairs = skew_join(
        small_pairs, extra_neighbours, ["circle", "other"], "left_anti"
    )
    return (
        large_group_counts.selectExpr(
            "node", "circle.largest.size - 1 + nvl(count, 0) AS neighbours"
        )
        .union(small_only_pairs.selectExpr("node", "1"))
        .union(memberships.selectExpr("node", "0"))
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def page_rank(
    memberships: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted degree (``total_weight``) and PageRank ``score`` of each non-isolated node.

    The edge weight between two nodes is the number of groups they share. Score contributions are
    summed per group, and every member receives the full sum. A node's contribution to itself is
    cancelled by a synthetic singleton group with a negative weight.
    """
    # Shuffle numeric IDs instead of names: even IDs for groups and odd IDs for nodes.
    even_id = monotonically_increasing_id() * 2
    groups = pin_as_table(
        memberships.groupBy("group")
        .count()
        .filter("count > 1")
        .withColumn("pool", even_id)
    )
    shared_groups = skew_join(memberships, groups, "group")
    nodes = shared_groups.groupBy("node").agg(
        expr("sum(count - 1) AS total_weight"), expr("count(*) AS groups")
    )
    nodes = pin_as_table(nodes.withColumn("id", even_id + 1))
    group_edges = skew_join(shared_groups, nodes, "node").selectExpr(
        "id", "total_weight", "pool", "1L AS payout"
    )
    correction_edges = nodes.selectExpr(
        "id", "total_weight", "id AS pool", "-groups AS payout"
    )
    edges = pin_as_table(group_edges.unionByName(correction_edges))

    num_nodes = max(nodes.count(), 1)
    contribution_expr = expr("sum(score / total_weight) AS paid_in")
    score_expr = (
        (1 - damping) / num_nodes + damping * expr("sum(payout * paid_in)")
    ).alias("score")
    scores = nodes.select("id", lit(1 / num_nodes).alias("score"))
    for iteration in range(1, iterations + 1):
        group_sums = (
            skew_join(edges, scores, "id").groupBy("pool").agg(contribution_expr)
        )
        scores = skew_join(edges, group_sums, "pool").groupBy("id").agg(score_expr)
        if iteration % _PAGE_RANK_CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = pin_as_table(scores)
    return nodes.join(scores, "id").select("node", "total_weight", "score")
