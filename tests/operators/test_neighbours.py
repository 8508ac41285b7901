import numpy as np
import pytest

from tests.rows import create_df
from tracklore.operators.neighbours import nearest_neighbours

RNG = np.random.default_rng(10)
POINT_CLOUDS = {
    "clusters": np.vstack(
        [RNG.normal(0, 1, (1200, 4)), RNG.normal(9, 0.01, (700, 4)), [[99, 0, 0, 0]]]
    ),
    "a third are copies": np.vstack(
        [RNG.normal(0, 1, (800, 4)), np.zeros((400, 4)), -np.zeros((3, 4))]
    ),
    "lattice": RNG.integers(0, 5, (1500, 4)).astype(float),
    "all equal": np.full((20, 4), 0.1),
    "fewer than wanted": RNG.normal(0, 1, (3, 4)),
    "one": np.zeros((1, 4)),
    "none": np.zeros((0, 4)),
}


@pytest.mark.parametrize(
    "cloud, cell_size, most_cells",
    [
        *[(name, 40, 99) for name in POINT_CLOUDS],
        ("clusters", 700, 99),
        ("clusters", 60, 2),
    ],
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, cloud, cell_size, most_cells
):
    monkeypatch.setattr("tracklore.operators.neighbours._MAX_CELLS", most_cells)
    points = POINT_CLOUDS[cloud]
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    df = create_df(spark, "point int, a double, b double, c double, d double", rows)
    result_pdf = (
        nearest_neighbours(df, "point", list("abcd"), 5, cell_size)
        .orderBy("point", "place")
        .toPandas()
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        np.sort(distances)[:, 1:6].ravel()
    )
    pairs = list(zip(result_pdf["point"], result_pdf["neighbour_id"]))
    assert [distances[pair] for pair in pairs] == pytest.approx(
        result_pdf["distance"].tolist()
    )
    assert len(set(pairs)) == len(pairs) and all(
        point_id != neighbour_id for point_id, neighbour_id in pairs
    )


def test_supports_non_nullable_columns(spark):
    points_df = spark.range(3).selectExpr("id", "id * id AS x")
    assert sorted(nearest_neighbours(points_df, "id", ["x"], 1).collect()) == [
        (0, 1, 1, 1),
        (1, 1, 0, 1),
        (2, 1, 1, 3),
    ]
