import math

import numpy as np
import pytest

from tests.rows import collect_column
from tracklore.operators import sketches

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def df(spark):
    return spark.range(0, 60_000, numPartitions=7).selectExpr(
        "id * 1000003 AS row",
        "CASE WHEN id < 3 THEN 'tiny' WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id % 7) END AS key",
        """CASE WHEN id % 10 = 0 THEN '' WHEN id % 10 < 3 THEN string(id % 97)
                WHEN id % 10 < 8 THEN string(id) END AS name""",
        "double(pmod(hash(id), 1000)) AS value",
    )


def test_approx_distinct_counts_are_within_tolerance(df):
    pdf = df.toPandas()
    estimates = sketches.approx_distinct_counts(df, "key", {"name": "names"}).collect()
    assert len(estimates) == pdf["key"].nunique() + 1
    for key, row_count, distinct_count in estimates:
        group = pdf if key is None else pdf[pdf["key"] == key]
        assert row_count == len(group)
        assert distinct_count == pytest.approx(group["name"].nunique(), rel=0.03)


def test_approx_quartiles_are_input_values_within_rank_tolerance(df):
    non_null_df = df.na.drop(subset=["key"])
    groups = non_null_df.toPandas().groupby("key")["value"]
    for row in sketches.approx_quartiles(non_null_df, ["key"], ["value"]).collect():
        values = groups.get_group(row.key).to_numpy()
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3)
        ):
            assert quartile in values
            assert (values < quartile).mean() <= probability + 0.01 and (
                values <= quartile
            ).mean() >= probability - 0.01


def test_frequent_values_match_exact_counts(df):
    pdf = df.toPandas()
    non_null_counts = pdf.count()
    expected = {
        (column, value, count, non_null_counts[column])
        for column in ("key", "name")
        for value, count in pdf[column].value_counts().items()
        if count >= 0.002 * non_null_counts[column]
    }
    assert (
        set(map(tuple, sketches.frequent_values(df, ["key", "name"], 0.002).collect()))
        == expected
    )


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(df):
    non_null_df = df.na.drop(subset=["key"])
    sample_df = sketches.stratified_sample(non_null_df, "key", "row", one_in=20)
    samples_by_key = sample_df.toPandas().groupby("key")
    for key, group in non_null_df.toPandas().groupby("key"):
        sample = samples_by_key.get_group(key)
        assert len(sample) == math.ceil(len(group) / 20) and set(
            sample["group_rows"]
        ) == {len(group)}
        assert abs(sample["row"].mean() - group["row"].mean()) <= 5 * group[
            "row"
        ].std() / np.sqrt(len(sample))
    assert collect_column(
        sketches.stratified_sample(non_null_df.repartition(3), "key", "row", 20), "row"
    ) == collect_column(sample_df, "row")
