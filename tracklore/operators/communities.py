"""Modularity-based community detection, implemented as joins and aggregations over memberships.

Each group adds an edge of weight 1 between every pair of its nodes. These edges are materialised only
for small groups. In a large group, a node's edge weight to a community is the number of other members
with that label. Iterations shuffle numeric IDs instead of node and group names, and skip isolated
nodes and singleton groups.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from tracklore.operators.graphs import relabel
from tracklore.operators.joins import skew_join
from tracklore.operators.ordering import first_n_per_group
from tracklore.storage.scratch import pin_as_table

# Each group proposes only its top communities by weight. Ties are broken randomly in each iteration.
_MAX_CANDIDATE_LABELS = 8


def index_shared_groups(memberships: DataFrame) -> DataFrame:
    """Materialise the memberships of non-singleton groups, with a numeric ``group`` ID and its ``size``."""
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    group_sizes = pin_as_table(
        group_sizes.withColumn("number", monotonically_increasing_id())
    )
    shared_groups = skew_join(memberships.select("node", "group"), group_sizes, "group")
    return pin_as_table(shared_groups.selectExpr("node", "number AS group", "size"))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Materialise the total ``weight`` per ``(node, other)`` pair, excluding self-loops."""
    return pin_as_table(
        edges.filter("node != other")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )


def _large_group_label_weights(
    memberships: DataFrame, current_labels: DataFrame, tiebreakers: DataFrame
) -> DataFrame:
    """Return each membership's edge weight (``pull``) to its own ``label`` and its group's candidate labels."""
    labelled = skew_join(memberships, current_labels, "node")
    label_weights = labelled.groupBy("group", "label").agg(F.sum("mass").alias("crowd"))
    candidate_order = [desc("crowd"), "draw"]
    candidates = first_n_per_group(
        skew_join(label_weights, tiebreakers, "label"),
        ["group"],
        candidate_order,
        _MAX_CANDIDATE_LABELS,
    )
    other_labels = skew_join(
        labelled.withColumnRenamed("label", "own"), candidates, "group"
    ).filter("label != own")
    return (
        skew_join(labelled, label_weights, ["group", "label"])
        .selectExpr("node", "label", "mass * (crowd - mass) AS pull")
        .union(other_labels.selectExpr("node", "label", "mass * crowd"))
    )


def _propose_moves(
    edges: DataFrame,
    large_groups: DataFrame | None,
    labels: DataFrame,
    total_weight: int,
    seed: int,
) -> DataFrame:
    """Propose the community with the highest modularity gain for each node.

    Returns the current community (``home``) and its ``gain``, the proposed ``label``, and the best
    community's additional gain (``surplus``).

    All edges count towards the current community, but a candidate only counts edges from the groups
    that propose it, so ``surplus`` is never overestimated. To prevent neighbours from swapping labels
    indefinitely, only a random third of the nodes may propose a move to a smaller community.
    """
    hash_expr = f"xxhash64({seed}, name)"
    current_labels = labels.select("node", "label")
    tiebreakers = labels.selectExpr("node AS label", f"{hash_expr} AS draw")
    label_weights = skew_join(
        edges, current_labels.toDF("other", "label"), "other"
    ).selectExpr("node", "label", "weight AS pull")
    if large_groups is not None:
        label_weights = label_weights.union(
            _large_group_label_weights(large_groups, current_labels, tiebreakers)
        )
    label_weights = (
        label_weights.union(current_labels.selectExpr("*", "0L"))
        .groupBy("node", "label")
        .agg(F.sum("pull").alias("pull"))
    )
    volumes = (
        labels.select("label", "degree")
        .unionByName(tiebreakers, allowMissingColumns=True)
        .groupBy("label")
        .agg(F.sum("degree").alias("volume"), F.max("draw").alias("draw"))
    )
    gain_expr = f"pull - degree / {total_weight} * (volume - if(at_home, degree, 0))"
    candidate_expr = (
        f"struct({gain_expr} AS gain, at_home, struct(volume, draw) AS size, label)"
    )
    can_move = f"best.size > home.size OR pmod({hash_expr}, 3) = 0"
    return (
        skew_join(
            skew_join(label_weights, volumes, "label"),
            labels.withColumnRenamed("label", "own"),
            "node",
        )
        .withColumn("at_home", expr("label = own"))
        .groupBy("node", "name", "degree")
        .agg(
            expr(f"max({candidate_expr}) AS best"),
            expr(f"max({candidate_expr}) FILTER (WHERE at_home) AS home"),
        )
        .selectExpr(
            "node",
            "name",
            "degree",
            f"if({can_move}, best.label, home.label) AS label",
            "best.gain - home.gain AS surplus",
            "home.gain AS gain",
            "home.label AS home",
        )
    )


def _apply_moves(proposals: DataFrame, total_weight: int) -> DataFrame:
    """Apply the moves that improve modularity even if all other moves to that community are applied."""
    incoming_degrees = (
        proposals.filter("label != home")
        .groupBy("label")
        .agg(F.sum("degree").alias("influx"))
    )
    improves_modularity = f"surplus > degree / {total_weight} * (influx - degree)"
    joined = skew_join(proposals, incoming_degrees, "label", "left")
    return joined.selectExpr(
        "node", "name", "degree", f"if({improves_modularity}, label, home) AS label"
    )


def detect_communities(memberships: DataFrame, min_gain: float = 0.03) -> DataFrame:
    """Assign a community ``label`` to each ``node``, given distinct ``(node, group)`` memberships.

    Uses the Louvain method with simultaneous moves: nodes move to neighbouring communities, then
    each community is contracted to a node of the next level's graph. A level ends when an iteration's
    actual or potential modularity gain is below ``min_gain``; the algorithm stops when a whole level's is.
    Modularity discounts edges to high-degree nodes, so a hub does not collapse the graph into one community.
    """
    shared_groups = index_shared_groups(memberships).withColumnRenamed("node", "name")
    degrees = shared_groups.selectExpr("name", "size - 1 AS degree").union(
        memberships.selectExpr("node", "0L")
    )
    degrees = degrees.groupBy("name").agg(F.sum("degree").alias("degree"))
    nodes = pin_as_table(degrees.withColumn("node", monotonically_increasing_id()))
    shared_groups = pin_as_table(
        skew_join(shared_groups, nodes, "name").select("node", "group", "size")
    )
    total_weight, max_group_size = shared_groups.selectExpr(
        "nvl(sum(size - 1), 1)", "nvl(max(size), 0)"
    ).first()
    # Every community in a small group is a candidate, so pairwise edges represent it exactly.
    small_groups = shared_groups.filter(f"size <= {_MAX_CANDIDATE_LABELS}").select(
        "node", "group"
    )
    edges = _sum_edge_weights(
        skew_join(
            small_groups, small_groups.toDF("other", "group"), "group"
        ).selectExpr("*", "1L AS weight")
    )
    large_groups = (
        shared_groups.filter(f"size > {_MAX_CANDIDATE_LABELS}").selectExpr(
            "*", "1L AS mass"
        )
        if max_group_size > _MAX_CANDIDATE_LABELS
        else None
    )
    result = nodes.withColumn("label", col("node"))
    labels = result.filter("degree > 0")
    seeds = count()
    while True:
        level_gain = None
        while True:
            proposals = pin_as_table(
                _propose_moves(edges, large_groups, labels, total_weight, next(seeds))
            )
            totals = proposals.selectExpr(
                "nvl(sum(gain), 0)", "nvl(sum(surplus), 0)"
            ).first()
            previous_gain, (level_gain, potential_gain) = level_gain, (
                total / total_weight for total in totals
            )
            labels = pin_as_table(_apply_moves(proposals, total_weight))
            if potential_gain < min_gain or (
                previous_gain is not None and level_gain - previous_gain < min_gain
            ):
                break
        result = relabel(result, "label", labels)
        if level_gain < min_gain:
            named_labels = skew_join(
                result, nodes.selectExpr("node AS label", "name AS label_name"), "label"
            )
            return named_labels.selectExpr("name AS node", "label_name AS label")
        edges = _sum_edge_weights(
            relabel(relabel(edges, "node", labels), "other", labels)
        )
        if large_groups is not None:
            contracted = relabel(large_groups, "node", labels).groupBy("node", "group")
            large_groups = pin_as_table(contracted.agg(F.sum("mass").alias("mass")))
        degrees = labels.groupBy(col("label").alias("node")).agg(
            F.sum("degree").alias("degree")
        )
        labels = pin_as_table(
            skew_join(degrees, nodes.drop("degree"), "node").withColumn(
                "label", col("node")
            )
        )
