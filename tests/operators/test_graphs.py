import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tracklore.operators import graphs
from tracklore.operators.communities import detect_communities
from tracklore.plans.network import collaboration_scenes
from tracklore.queries.inputs import Inputs


def create_memberships_df(spark, groups):
    rows = [(node, f"n{i}") for i, nodes in enumerate(groups) for node in set(nodes)]
    return create_df(spark, "node string, group string", rows)


def expected_pair_weights(groups) -> Counter:
    return Counter(pair for nodes in groups for pair in permutations(set(nodes), 2))


@pytest.fixture
def groups():
    rng = random.Random(4)
    nodes = [f"n{i}" for i in range(300)]
    small_groups = [rng.sample(nodes, rng.choice([1, 2, 2, 3])) for _ in range(110)]
    return [
        *small_groups,
        *small_groups[:10],
        nodes[:40],
        nodes[25:50],
        *[["n7", node] for node in nodes[200:260]],
    ]


def test_connected_components_match_set_union_reference(spark, groups):
    components = [{"loner"}]
    for nodes in map(set, groups):
        overlapping = [component for component in components if component & nodes]
        components = [other for other in components if not other & nodes] + [
            nodes.union(*overlapping)
        ]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    nodes = create_df(spark, "node string", [(node,) for node, _, _ in expected])
    assert_same_rows(
        graphs.connected_components_from_groups(
            nodes, create_memberships_df(spark, groups)
        ).collect(),
        expected,
    )


def test_long_chain_forms_single_component(spark):
    memberships_df = spark.range(5000).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS group"
    )
    components_df = graphs.connected_components_from_groups(
        memberships_df.select("node").distinct(), memberships_df
    )
    assert [tuple(row) for row in components_df.drop("node").distinct().collect()] == [
        (0, 5001)
    ]


@pytest.mark.parametrize("small_group", [2, 32])
def test_neighbour_counts_match_brute_force(spark, groups, small_group):
    degrees = Counter(node for node, _ in expected_pair_weights(groups))
    expected = [
        (node, degrees[node]) for node in {node for nodes in groups for node in nodes}
    ]
    assert_same_rows(
        graphs.count_neighbours(
            create_memberships_df(spark, groups), small_group
        ).collect(),
        expected,
    )


def test_page_rank_matches_power_iteration_reference(spark, groups):
    weights = expected_pair_weights(groups)
    weighted_degrees = Counter()
    for (node, _), weight in weights.items():
        weighted_degrees[node] += weight
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(6):
        previous_scores, scores = scores, dict.fromkeys(
            weighted_degrees, 0.15 / len(weighted_degrees)
        )
        for (node, neighbour), weight in weights.items():
            scores[node] += (
                0.85 * previous_scores[neighbour] * weight / weighted_degrees[neighbour]
            )
    expected = [(node, weighted_degrees[node], score) for node, score in scores.items()]
    assert_same_rows(
        graphs.page_rank(create_memberships_df(spark, groups), 6).collect(), expected
    )


def test_large_groups_are_not_expanded_into_pairs(spark):
    memberships_df = spark.range(200_000).selectExpr(
        "string(id) AS node",
        "explode(array('huge', 'half ' || id % 2, string(id DIV 2))) AS group",
    )
    assert graphs.count_neighbours(memberships_df).select(
        "neighbours"
    ).distinct().collect() == [(199_999,)]
    assert graphs.page_rank(memberships_df, 1).agg(F.sum("score")).first()[
        0
    ] == pytest.approx(1)


def test_detects_planted_communities_despite_hub_node(spark):
    rng = random.Random(6)
    communities = [
        [f"c{community}-{member}" for member in range(15)] for community in range(12)
    ]
    all_nodes = [node for nodes in communities for node in nodes]
    edges = [
        pair
        for nodes in communities
        for pair in combinations(nodes, 2)
        if rng.random() < 0.6
    ]
    edges += [tuple(rng.sample(all_nodes, 2)) for _ in range(40)] + [
        ("hub", node) for node in all_nodes[::2]
    ]
    labels = dict(detect_communities(create_memberships_df(spark, edges)).collect())
    majority_labels = [
        Counter(labels[node] for node in nodes).most_common(1)[0]
        for nodes in communities
    ]
    assert len({label for label, _ in majority_labels}) == len(communities)
    assert sum(count for _, count in majority_labels) >= 0.95 * len(all_nodes)


def test_collaboration_scenes_count_all_edges_and_have_high_modularity(spark, tables):
    links_df = Inputs(spark, tables("sf0.01")).links()
    artists_by_track = links_df.toPandas().groupby("track_id").artist_id.agg(list)
    weights = expected_pair_weights(artists_by_track)
    scenes = collaboration_scenes(links_df).toPandas().set_index("artist_id")
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if scenes.scene_id[src] == scenes.scene_id[dst]
    )
    assert (scenes.ties.sum(), scenes.scene_ties.sum()) == (
        weights.total(),
        internal_weight,
    )
    expected_internal_fraction = (
        (scenes.groupby("scene_id").ties.sum() / weights.total()) ** 2
    ).sum()
    assert internal_weight / weights.total() - expected_internal_fraction > 0.85


def test_community_detection_skips_singleton_groups(spark, shuffled):
    singletons_df = spark.range(50_000).selectExpr(
        "'n' || id % 3 AS node", "md5(string(id)) AS group"
    )
    labels, shuffle_bytes = shuffled(
        lambda: dict(
            detect_communities(
                singletons_df.union(create_memberships_df(spark, [["n0", "n1"]]))
            ).collect()
        )
    )
    assert sorted(labels) == ["n0", "n1", "n2"] and labels["n2"] == "n2"
    assert shuffle_bytes < 150 * 50_000
