import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.rows import collect_column, create_df
from tracklore.operators import correlations, distributions, statistics

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = np.random.default_rng(2)
DISTRIBUTIONS = {
    "smooth": RNG.normal(1e6, 1, 1001),
    "heavy": RNG.pareto(1.5, 1001),
    "tied": RNG.choice([0.0, 0.0, 1.0, 7.0], 1001),
    "constant": np.full(1001, 0.1),
}


@pytest.fixture
def df(spark):
    rows = [
        *np.column_stack(list(DISTRIBUTIONS.values())).tolist(),
        [None] * 4,
        [np.nan] * 4,
    ]
    return create_df(
        spark, ", ".join(f"{name} double" for name in DISTRIBUTIONS), rows
    ).repartition(5)


def test_describe_numeric_matches_numpy(df):
    expected = [
        (
            name,
            len(v),
            *map(
                float,
                [v.mean(), v.std(ddof=1), *np.quantile(v, [0, 0.25, 0.5, 0.75, 1])],
            ),
        )
        for name, v in DISTRIBUTIONS.items()
    ]
    assert_same_rows(
        statistics.describe_numeric(df, list(DISTRIBUTIONS)).collect(), expected
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], ("x", 0, *[None] * 7)),
        ([5], ("x", 1, 5.0, None, *[5.0] * 5)),
        ([4, 2, 1, 3], ("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)),
    ],
)
def test_describe_numeric_handles_empty_and_small_inputs(spark, values, expected):
    df = create_df(spark, "x int", [(value,) for value in values])
    assert_same_rows(statistics.describe_numeric(df, ["x"]).collect(), [expected])


def test_exact_quantiles_per_group_match_numpy(df):
    probabilities = {"least": 0.0, "third": 1 / 3, "most": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                DISTRIBUTIONS["heavy"][DISTRIBUTIONS["tied"] == key],
                list(probabilities.values()),
            ).tolist(),
        )
        for key in (0.0, 1.0, 7.0)
    ]
    assert_same_rows(
        statistics.exact_quantiles(df, ["tied"], "heavy", probabilities).collect(),
        expected,
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    rows = [
        ("g", value) for value in (0.1, 0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.6, 0.61)
    ] + [(None, 9.0)]
    stats_df = statistics.box_stats(
        create_df(spark, "key string, x double", rows), ["key"], "x"
    )
    assert_same_rows(stats_df.collect(), [("g", 9, 0.1, 0.2, 0.3, 0.1, 0.6, 1)])


def test_correlations_match_numpy_and_are_null_for_constant_columns(df):
    for row in correlations.correlation_matrix(df, list(DISTRIBUTIONS)).collect():
        if "constant" in (row.feature_a, row.feature_b):
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(
                np.corrcoef(DISTRIBUTIONS[row.feature_a], DISTRIBUTIONS[row.feature_b])[
                    0, 1
                ]
            )


def test_correlations_use_pairwise_complete_rows_like_pandas(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    pdf = (
        pd.DataFrame(DISTRIBUTIONS)
        .drop(columns="constant")
        .mask(np.random.default_rng(3).random((1001, 3)) < 0.3)
    )
    pdf["flat_where_heavy"] = np.where(pdf.heavy.isna(), pdf.index, 0.5)
    actual = correlations.correlation_matrix(
        spark.createDataFrame(pdf).repartition(5), list(pdf)
    ).collect()
    assert len(actual) == 16
    for a, b, correlation, row_count in actual:
        assert (np.nan if correlation is None else correlation) == pytest.approx(
            pdf.corr()[a][b], nan_ok=True
        )
        assert row_count == len(pdf[[a, b]].dropna())


def test_empty_cohort_has_null_mean(df):
    means_df = statistics.cohort_means(
        df, ["heavy"], {"some": col("tied") == 7, "none": col("tied") < 0}
    )
    assert_same_rows(
        means_df.collect(),
        [
            (
                "heavy",
                float(DISTRIBUTIONS["heavy"][DISTRIBUTIONS["tied"] == 7].mean()),
                None,
            )
        ],
    )


@pytest.mark.parametrize("name", ["heavy", "tied", "constant"])
def test_histogram_matches_numpy(df, name):
    counts, edges = np.histogram(DISTRIBUTIONS[name], bins=25)
    expected = zip(range(25), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    assert_same_rows(distributions.histogram(df, name, 25).collect(), expected)


def test_density_grid_matches_numpy(df):
    counts, _, _ = np.histogram2d(
        DISTRIBUTIONS["smooth"], DISTRIBUTIONS["heavy"], bins=6
    )
    expected = [(x, y, int(count)) for (x, y), count in np.ndenumerate(counts)]
    assert_same_rows(
        distributions.density_grid(df, "smooth", "heavy", 6).collect(), expected
    )


def test_kernel_density_matches_exact_gaussian_kde(df):
    values = DISTRIBUTIONS["tied"]
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    scaled_distances = (np.linspace(0, 7, 20)[:, None] - values) / bandwidth
    expected = np.exp(-(scaled_distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert collect_column(
        distributions.kernel_density(df, "tied", 20), "density", "point_no"
    ) == pytest.approx(expected)
    assert distributions.kernel_density(df, "constant").isEmpty()
