"""Aggregations for histograms, density curves and scatter plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.statistics import (
    count_values,
    feature_means,
    unpivot_features,
    sample_stddev,
)


def _value_bounds(column: str) -> Column:
    """Aggregate a column to its min and max, padding each by 0.5 if they are equal."""
    low = F.min(column).cast("double")
    high = F.max(column).cast("double")
    margin = when(low == high, 0.5).otherwise(0.0)
    return struct((low - margin).alias("low"), (high + margin).alias("high"))


def _bin_index(value: Column, bounds: Column, bins: int) -> Column:
    """Return a value's zero-based equal-width bin index. The last bin includes the upper bound."""
    position = bins * (value - bounds["low"]) / (bounds["high"] - bounds["low"])
    return least(floor(position), lit(bins - 1)).cast("int")


def _explode_range(size: int) -> Column:
    return explode(sequence(lit(0), lit(size - 1)))


def _sum_with_empty_cells(counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Sum ``weight`` into ``row_count`` per cell, filling empty cells with 0."""
    padded = counts.unionByName(cells.withColumn("weight", lit(0)))
    return padded.groupBy(*cells.columns).agg(F.sum("weight").alias("row_count"))


def multi_histogram(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram over each feature's own range, including empty bins."""
    counts = count_values(unpivot_features(df, features), ["feature"])
    feature_bounds = counts.groupBy("feature").agg(_value_bounds("value").alias("span"))
    bounds, bin_no = col("span"), col("bin_no")
    # Safe to broadcast: there is only one row per feature.
    binned = counts.join(broadcast(feature_bounds), "feature").select(
        "feature",
        "span",
        _bin_index(col("value"), bounds, bins).alias("bin_no"),
        "weight",
    )
    all_bins = feature_bounds.withColumn("bin_no", _explode_range(bins))

    def bin_edge(index: Column) -> Column:
        return bounds["low"] + index * (bounds["high"] - bounds["low"]) / bins

    return _sum_with_empty_cells(binned, all_bins).select(
        "feature",
        "bin_no",
        bin_edge(bin_no).alias("bin_low"),
        bin_edge(bin_no + 1).alias("bin_high"),
        "row_count",
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram of one column, including empty bins."""
    return multi_histogram(df, [column], bins).drop("feature")


def density_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Compute a 2D histogram on a square grid of ``(<x>_bin, <y>_bin)`` cells, including empty ones."""
    points = drop_null_keys(df, [x, y]).groupBy(x, y).agg(count("*").alias("weight"))
    axis_bounds = points.agg(
        struct(_value_bounds(x).alias(x), _value_bounds(y).alias(y)).alias("spans")
    )
    binned = points.withColumn("spans", axis_bounds.scalar()).select(
        *[
            _bin_index(col(axis), col("spans")[axis], bins).alias(f"{axis}_bin")
            for axis in (x, y)
        ],
        "weight",
    )
    all_cells = (
        axis_bounds.filter(col("spans")[x]["low"].isNotNull())
        .select(_explode_range(bins).alias(f"{x}_bin"))
        .withColumn(f"{y}_bin", _explode_range(bins))
    )
    return _sum_with_empty_cells(binned, all_cells)


def kernel_density(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points over the column's range.

    Each distinct value is evaluated once, weighted by its count. A constant column returns no rows.
    """
    counts = count_values(unpivot_features(df, [column]), ["feature"])
    kde_params = (
        counts.join(feature_means(counts), "feature")
        .groupBy("feature")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (sample_stddev() * F.pow(F.sum("weight"), -0.2)).alias("bandwidth"),
        )
        .filter("low < high")
    )
    z = (col("x") - col("value")) / col("bandwidth")
    kernel = exp(-z * z / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        counts.join(broadcast(kde_params), "feature")
        .withColumn("point_no", _explode_range(num_points))
        .withColumn("x", expr(f"low + point_no * (high - low) / {num_points - 1}"))
        .groupBy("point_no", "x")
        .agg((F.sum(kernel * col("weight")) / F.sum("weight")).alias("density"))
    )
