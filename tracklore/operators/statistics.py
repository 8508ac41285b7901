"""Exact summary statistics for numeric columns.

Spark's built-in exact ``percentile`` holds every distinct value of a group in one task. Here values
are counted first, then ranked by a distributed running total, and each quantile is interpolated
between the two values on either side of its rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, when

from tracklore.functions.text import sql_name, sql_text
from tracklore.operators.cleaning import drop_null_keys, nan_to_null
from tracklore.operators.joins import skew_join
from tracklore.operators.numbering import SortedPartitions
from tracklore.operators.profiling import aggregate_to_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box-plot fences lie this many interquartile ranges below Q1 and above Q3. The tolerance prevents
# floating-point error from classifying a value exactly on a fence as an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value``, dropping nulls and NaN."""
    cast_exprs = [
        f"CAST({sql_name(name)} AS DOUBLE) AS {sql_name(name)}" for name in features
    ]
    long_df = df.selectExpr(*keep, *cast_exprs).unpivot(
        list(keep), None, "feature", "value"
    )
    return long_df.na.drop(subset=["value"])


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count the rows per group and distinct ``value``, returning the count as ``weight``."""
    double_value = col(value_col).cast("double").alias("value")
    return (
        drop_null_keys(df, [value_col])
        .groupBy(*keys, double_value)
        .agg(count("*").alias("weight"))
    )


def feature_means(counts_df: DataFrame) -> DataFrame:
    """Return each ``feature``'s ``mean``, marked for broadcast as it has one row per original column."""
    return broadcast(
        counts_df.groupBy("feature").agg(
            expr("sum(value * weight) / sum(weight) AS mean")
        )
    )


def sample_stddev() -> Column:
    """Return a sample standard deviation aggregate over value counts joined with ``feature_means``."""
    return expr(
        "sqrt(try_divide(sum(weight * (value - mean) * (value - mean)), sum(weight) - 1))"
    )


def _with_cumulative_counts(
    partitions: SortedPartitions, keys: Sequence[str]
) -> DataFrame:
    return partitions.with_running_total(
        keys, col("weight"), running="up_to", total="total"
    )


def _quantile(name: str, probability: float) -> Column:
    """Return an aggregate over cumulative counts that interpolates at position probability * (n - 1)."""
    position = f"{probability!r}D * (total - 1)"
    lower = f"max(value) FILTER (WHERE up_to - weight <= floor({position}))"
    upper = f"max(value) FILTER (WHERE up_to - weight <= ceil({position}))"
    interpolated = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})").alias(name)


def _quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    return [_quantile(name, probability) for name, probability in probabilities.items()]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per entry in ``probabilities``."""
    partitions = SortedPartitions(count_values(df, keys, value_col), [*keys, "value"])
    return (
        _with_cumulative_counts(partitions, keys)
        .groupBy(*keys)
        .agg(*_quantiles(probabilities))
    )


def describe_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    counts_df = count_values(unpivot_features(df, features), ["feature"])
    partitions = SortedPartitions(counts_df, ["feature", "value"])
    summary_df = (
        _with_cumulative_counts(partitions, ["feature"])
        .join(feature_means(partitions.rows), "feature")
        .groupBy("feature")
        .agg(
            F.sum("weight").alias("value_count"),
            F.max("mean").alias("mean"),
            sample_stddev().alias("stddev"),
            F.min("value").alias("min_value"),
            *_quantiles(QUARTILES),
            F.max("value").alias("max_value"),
        )
    )
    feature_names_df = df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    return feature_names_df.join(broadcast(summary_df), "feature", "left").na.fill(
        {"value_count": 0}
    )


def box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute box-plot statistics per non-null group: quartiles, whiskers and outlier count."""
    partitions = SortedPartitions(
        count_values(drop_null_keys(df, keys), keys, value_col), [*keys, "value"]
    )
    quartiles_df = (
        _with_cumulative_counts(partitions, keys)
        .groupBy(*keys)
        .agg(*_quantiles(QUARTILES))
    )
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER + FENCE_TOLERANCE
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        skew_join(partitions.rows, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("row_count"),
            *[F.max(quartile).alias(quartile) for quartile in QUARTILES],
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
        )
    )


def cohort_means(
    df: DataFrame, features: Sequence[str], cohorts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per feature, with its mean for each named cohort."""
    flagged_df = nan_to_null(df).withColumns(
        {f"_in_{name}": condition for name, condition in cohorts.items()}
    )
    row_exprs = [
        [sql_text(feature)]
        + [f"avg({sql_name(feature)}) FILTER (WHERE _in_{name})" for name in cohorts]
        for feature in features
    ]
    return aggregate_to_rows(flagged_df, ["feature", *cohorts], row_exprs)
