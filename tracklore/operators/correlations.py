"""Pearson correlations from co-moments. Each partition is reduced to a few small matrices."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tracklore.functions.text import sql_name, sql_text


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [a, b] describes feature a over rows where a and b are both present."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Moments":
        """Compute moments from an array with one row per feature, treating NaN as missing."""
        present = ~np.isnan(values)
        means = np.nansum(values, axis=1, keepdims=True) / present.sum(
            axis=1, keepdims=True
        ).clip(1)
        centred = np.where(present, values - means, 0)
        indicators = present.T.astype(float)
        counts = indicators.T @ indicators
        shift = centred @ indicators / counts.clip(1)
        squares = centred**2 @ indicators - counts * shift**2
        products = centred @ centred.T - counts * shift * shift.T
        low, high = (
            np.column_stack(
                [
                    ufunc.reduce(values, axis=1, where=mask, initial=np.nan)
                    for mask in present
                ]
            )
            for ufunc in (np.fmin, np.fmax)
        )
        return cls(counts, means + shift, squares, products, low, high)

    def merge(self, other: "_Moments") -> "_Moments":
        counts = self.rows + other.rows
        delta = other.mean - self.mean
        other_weight = other.rows / counts.clip(1)
        return _Moments(
            counts,
            self.mean + delta * other_weight,
            self.squares + other.squares + delta * delta * self.rows * other_weight,
            self.products + other.products + delta * delta.T * self.rows * other_weight,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )


def _partial_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute moments per partition and feature pair a <= b, with a's in ``x`` and b's in ``y``."""
    num_features = len(features)
    moments_schema = ", ".join(f"{name}: double" for name in _Moments._fields)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _Moments.of(np.zeros((num_features, 0)))
        for batch in batches:
            moments = moments.merge(
                _Moments.of(
                    np.stack(
                        [column.to_numpy(zero_copy_only=False) for column in batch]
                    )
                )
            )
        a, b = np.triu_indices(num_features)
        x, y = (
            pa.StructArray.from_arrays(
                [pa.array(matrix[indices], from_pandas=True) for matrix in moments],
                moments._fields,
            )
            for indices in ((a, b), (b, a))
        )
        yield pa.record_batch({"a": a, "b": b, "x": x, "y": y})

    values = df.selectExpr(*[f"CAST({sql_name(name)} AS DOUBLE)" for name in features])
    # An all-null row keeps every pair in the result even if the input has no partitions.
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["CAST(NULL AS DOUBLE)"] * num_features
    )
    return values.union(null_row).mapInArrow(
        aggregate_partition,
        f"a long, b long, x struct<{moments_schema}>, y struct<{moments_schema}>",
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of features.

    Each pair uses the ``row_count`` rows where both features are present. The correlation is null
    if either feature is constant over those rows.
    """
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"{side}_gap": col(f"{side}.mean")
        - try_divide(
            F.sum(expr(f"{side}.mean * x.rows")).over(pair_window),
            F.sum("x.rows").over(pair_window),
        )
        for side in "xy"
    }
    # Rounding can give a constant column a tiny variance, so compare its exact min and max instead.
    denominator = " * ".join(
        f"if(min({side}.low) < max({side}.high), sqrt(sum({side}.squares + x.rows * pow({side}_gap, 2))), NULL)"
        for side in "xy"
    )
    coefficient = (
        f"try_divide(sum(x.products + x.rows * x_gap * y_gap), {denominator}) AS r"
    )
    feature_names = f"array({', '.join(map(sql_text, features))})"
    return (
        _partial_moments(df, features)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(expr(coefficient), expr("bigint(sum(x.rows)) AS row_count"))
        .selectExpr("*", "explode(array_distinct(array(a, b))) AS first")
        .selectExpr(
            f"{feature_names}[first] AS feature_a",
            f"{feature_names}[a + b - first] AS feature_b",
            "if(a = b OR abs(r) > 1, sign(r), r) AS correlation",
            "row_count",
        )
    )
