import pytest

from tests.rows import evaluate_column_function
from tracklore.functions import labels
from tracklore.rules import Bin, BinScheme

CASES = [
    (labels.duration_minutes, "bigint", {59_999: 0, 60_000: 1, 179_999: 2, -1: -1}),
    (labels.duration_seconds, "bigint", {1: 0.001, 215_834: 215.834}),
    (
        labels.duration_label,
        "bigint",
        {149_999: "Short", 150_000: "Medium", 300_000: "Medium", 300_001: "Long"},
    ),
    (
        labels.popularity_tier,
        "double",
        {30: "Niche", 30.5: "Popular", 31: "Moderate", 70: "Moderate", 71: "Popular"},
    ),
    (
        labels.inferred_mood,
        "double",
        {0.3: "Melancholic", 0.305: "Upbeat", 0.31: "Neutral", 0.6: "Neutral"},
    ),
    (labels.inferred_mood, "double", {0.601: "Upbeat", 0.0: "Melancholic"}),
    (labels.likely_live, "double", {0.8: False, 0.801: True}),
]


@pytest.mark.parametrize("function, kind, expected", CASES)
def test_boundary_values(spark, function, kind, expected):
    assert evaluate_column_function(spark, function, kind, [*expected, None]) == [
        *expected.values(),
        None,
    ]


def test_custom_bin_scheme_can_close_gaps_between_bins(spark):
    bin_scheme = BinScheme((Bin("low", 0, 0.3), Bin("middle", 0.3, 0.6)), "high")
    actual = evaluate_column_function(
        spark,
        lambda value: labels.bucket_label(value, bin_scheme),
        "double",
        [0.3, 0.305, 0.7],
    )
    assert actual == ["low", "middle", "high"]
