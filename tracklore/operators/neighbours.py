"""Exact k-nearest-neighbour search for low-dimensional data.

A k-d tree built on a bounded sample partitions the space into cells of similar size. Spark groups
the points by cell and runs a local search in each. This gives every point a search radius that
must contain any closer neighbour; a second shuffle sends the point only to the other cells within
that radius. Oversized cells are salted into buckets (``room``), and each bucket's incoming queries
are salted into batches (``shift``), so the sample affects only speed and task memory stays bounded.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
)

from tracklore.operators import kd_tree
from tracklore.operators.joins import skew_join
from tracklore.operators.layout import repartition_by_keys
from tracklore.operators.ordering import first_n_per_group
from tracklore.storage.scratch import pin

# Use enough cells to keep all cores busy, while each cell must fit in one task's memory.
_CELLS_PER_CORE = 4
_CELL_SIZE_BOUNDS = (2_000, 500_000)

# Together these bound the size of the sample used to choose the split points.
_SAMPLE_PER_CELL = 32
_MAX_CELLS = 8_192


def _to_vector_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["vector"])).reshape(table.num_rows, -1)


def _build_partition_tree(
    points_df: DataFrame, size: int, cell_size: int
) -> kd_tree.Tree:
    """Build a k-d tree from a bounded sample of the points. Its leaves define the cells."""
    sample_size = _SAMPLE_PER_CELL * min(size // cell_size + 1, _MAX_CELLS)
    sample = (
        points_df.select("vector")
        .sample(sample_size / max(size, sample_size), seed=0)
        .toArrow()
    )
    if sample.num_rows == 0:
        return np.arange(1)
    return kd_tree.build_tree(
        _to_vector_matrix(sample), np.arange(sample.num_rows), _SAMPLE_PER_CELL * 3 // 2
    )


def _assign_to_cells(points_df: DataFrame, tree: kd_tree.Tree) -> DataFrame:
    """Return one row per point and ``cell`` that contains the point or is within its ``radius``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            assignments = list(
                kd_tree.find_leaves_in_radius(
                    tree, _to_vector_matrix(batch), batch["radius"].to_numpy()
                )
            )
            cell_ids = np.concatenate(
                [np.full(len(indices), leaf[0]) for leaf, indices in assignments]
            )
            assigned_batch = batch.take(
                np.concatenate([indices for _, indices in assignments])
            )
            yield assigned_batch.append_column("cell", pa.array(cell_ids, pa.int64()))

    return points_df.mapInArrow(
        assign_batches, points_df.withColumn("cell", lit(0).cast("bigint")).schema
    )


def _salt_groups(
    df: DataFrame, keys: list[str], salt_col: str, target_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each group into buckets of up to about ``target_size`` rows.

    Returns the rows with ``salt_col`` added, and a DataFrame of every group's salt values.
    """
    bucket_counts_df = df.groupBy(*keys).agg(
        ceil(count("*") / target_size).alias("parts")
    )
    salted_df = skew_join(df, bucket_counts_df, keys).withColumn(
        salt_col, expr(f"pmod(xxhash64('{salt_col}', id), parts)")
    )
    return salted_df.drop("parts"), bucket_counts_df.selectExpr(
        *keys, f"explode(sequence(0, parts - 1)) AS {salt_col}"
    )


def _neighbours_in_cell(
    queries: pa.Table, radius: np.ndarray, points: pa.Table, k: int
) -> pa.Array:
    """Return each query's k nearest points within its radius, as ``neighbour`` and exact ``distance``."""
    query_vectors = _to_vector_matrix(queries)
    point_vectors = _to_vector_matrix(points)
    neighbours = kd_tree.search(query_vectors, radius, point_vectors, k)
    query_indices = np.nonzero(neighbours >= 0)[0]
    point_indices = neighbours[neighbours >= 0]
    distances = np.linalg.norm(
        query_vectors[query_indices] - point_vectors[point_indices], axis=1
    )
    pairs = pa.StructArray.from_arrays(
        [points["id"].combine_chunks().take(point_indices), pa.array(distances)],
        ["neighbour", "distance"],
    )
    return pa.ListArray.from_arrays(
        np.r_[0, (neighbours >= 0).sum(axis=1).cumsum()], pairs
    )


def _candidates(points_df: DataFrame, k: int, cell_size: int | None) -> DataFrame:
    """Return ``id``, ``neighbour`` and ``distance`` rows that include each point's k nearest neighbours."""
    id_type = points_df.schema["id"].dataType.simpleString()
    result_schema = (
        f"id {id_type}, found array<struct<neighbour: {id_type}, distance: double>>"
    )
    bucket_keys = ["cell", "room"]
    batch_keys = ["cell", "room", "shift"]

    def search_local(points: pa.Table) -> pa.Table:
        # Request k + 1 neighbours because each point matches itself.
        neighbours = _neighbours_in_cell(
            points, np.full(len(points), np.inf), points, k + 1
        )
        vectors = points["vector"].cast(pa.list_(pa.float64()))
        return pa.table(
            {
                "id": points["id"],
                "found": neighbours,
                "vector": vectors,
                **{key: points[key] for key in bucket_keys},
            }
        )

    def search_remote(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return pa.table({})
        neighbours = _neighbours_in_cell(
            queries, queries["radius"].to_numpy(), points, k
        )
        return pa.table({"id": queries["id"], "found": neighbours})

    num_points = points_df.count()
    balanced_cell_size = num_points // (
        _CELLS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism
    )
    cell_size = cell_size or int(np.clip(balanced_cell_size, *_CELL_SIZE_BOUNDS))
    tree = _build_partition_tree(points_df, num_points, cell_size)
    salted_df, buckets_df = _salt_groups(
        pin(_assign_to_cells(points_df.withColumn("radius", lit(0.0)), tree)),
        ["cell"],
        "room",
        2 * cell_size,
    )
    local_schema = f"{result_schema}, vector array<double>, cell bigint, room bigint"
    local_results = pin(
        repartition_by_keys(salted_df, *bucket_keys)
        .groupBy(*bucket_keys)
        .applyInArrow(search_local, local_schema)
    )

    radius_expr = (
        f"if(size(found) > {k}, array_max(found.distance), double('inf')) AS radius"
    )
    queries_df = _assign_to_cells(
        local_results.selectExpr(
            "id", "vector", radius_expr, "struct(cell, room) AS home"
        ),
        tree,
    )
    queries_df = (
        skew_join(queries_df, buckets_df, "cell")
        .filter("struct(cell, room) != home")
        .drop("home")
    )
    queries_df, batches_df = _salt_groups(
        pin(queries_df), bucket_keys, "shift", 4 * cell_size
    )
    replicated_points_df = skew_join(
        local_results.select("id", "vector", *bucket_keys), batches_df, bucket_keys
    )
    remote_results = (
        repartition_by_keys(queries_df, *batch_keys)
        .groupBy(*batch_keys)
        .cogroup(replicated_points_df.groupBy(*batch_keys))
    )
    remote_results = remote_results.applyInArrow(search_remote, result_schema)
    candidates_df = local_results.select("id", "found").unionByName(remote_results)
    return candidates_df.select("id", inline("found")).filter("id != neighbour")


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int,
    cell_size: int | None = None,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows: rank ``place``, ``neighbour_id`` and Euclidean ``distance``.

    No split can separate identical points, so only ``k + 1`` duplicates of a point are searched.
    Any remaining duplicates use those as their neighbours, at distance 0.
    """
    vector = array(*[col(name).cast("double") + 0.0 for name in features])
    points_df = df.select(col(id_col).alias("id"), vector.alias("vector"))
    capped_df = pin(first_n_per_group(points_df, ["vector"], ["id"], k + 1, "copy"))
    hot_vectors_df = capped_df.filter(col("copy") > k).select("vector")
    duplicate_ids_df = (
        capped_df.join(hot_vectors_df, "vector")
        .groupBy("vector")
        .agg(collect_list("id").alias("ids"))
    )
    duplicate_pairs_df = (
        skew_join(points_df, duplicate_ids_df, "vector")
        .filter("NOT array_contains(ids, id)")
        .selectExpr("id", "explode(ids) AS neighbour", "0D AS distance")
    )
    pairs_df = _candidates(capped_df.drop("copy"), k, cell_size).unionByName(
        duplicate_pairs_df
    )
    return first_n_per_group(pairs_df, ["id"], ["distance", "neighbour"], k).selectExpr(
        f"id AS {id_col}", "place", "neighbour AS neighbour_id", "distance"
    )
