import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_corpus, with_conflicting_columns
from tracklore.llm.mixing import (
    MixingTarget,
    choose_exponent,
    mix_sources,
    plan_mixture,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([3.0, 1.0, 1.0])


def expected_weights(target: MixingTarget) -> np.ndarray:
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** choose_exponent(
        SIZES, SOURCES, target
    )
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    uncapped_weights = expected_weights(MixingTarget(entropy=0.8, max_epochs=1000))
    assert -(uncapped_weights @ np.log(uncapped_weights)) == pytest.approx(
        0.8 * np.log(5)
    )
    capped_weights = expected_weights(MixingTarget(entropy=0.8, max_epochs=3))
    assert capped_weights[0] * (SIZES @ SOURCES) / SIZES[0] == pytest.approx(3)
    assert choose_exponent(SIZES, SOURCES, MixingTarget(entropy=0)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        choose_exponent(SIZES, SOURCES, MixingTarget(budget=10**6))


def test_sampling_fills_source_quotas_evenly_and_deterministically(spark):
    rng = random.Random(0)
    sources = ["hot"] * 2000 + ["mid"] * 300 + [None] * 60
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    docs = create_corpus(spark, rows, "doc_id long, source string, size int")
    target = MixingTarget(0.9, 10, budget=40_000)
    samples = plan_mixture(docs, target, col("size")).collect()
    assert set(plan_mixture(docs.repartition(5), target, col("size")).collect()) == set(
        samples
    )
    for source, weight in {(row.source, row.weight) for row in samples}:
        source_samples = [row for row in samples if row.source == source]
        doc_counts = Counter(row.doc_id for row in source_samples)
        repeats = [
            doc_counts[doc_id] for doc_id, doc_source, _ in rows if doc_source == source
        ]
        assert max(repeats) - min(repeats) <= 1
        assert sum(row.n_tokens for row in source_samples) == pytest.approx(
            40_000 * weight, abs=21
        )
        assert sum(
            row.n_tokens for row in source_samples if row.position < 0.25
        ) == pytest.approx(10_000 * weight, abs=21)
    null_source_samples = sorted(
        (row for row in samples if row.source is None), key=lambda row: row.position
    )
    assert [row.block for row in null_source_samples if row.epoch == 0] != [
        row.block for row in null_source_samples if row.epoch == 1
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, "twice", None),
        (3, "twice", None),
    ]
    rows.append((4, "long " * 300_000, "b"))
    docs = with_conflicting_columns(
        create_corpus(spark, [*rows, (5, " ", "wordless")], DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_sources(docs, MixingTarget(entropy=0, budget=2 * 300_004))
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows * 2)
    assert mix_sources(create_corpus(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
