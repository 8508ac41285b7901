from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, struct

from tests.llm.corpora import (
    TextGenerator,
    create_corpus,
    spaced_words,
    with_conflicting_columns,
)
from tracklore.llm import near_duplicates
from tracklore.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tracklore.llm.postings import tiled_self_join


def brute_force_near_duplicates(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for words in map(spaced_words, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_connected_components_match_brute_force(spark):
    generator = TextGenerator(1)
    texts = [None, "", " \n", " ", "One two", "one\tTWO", "one two three", "É", "é"]
    for _ in range(12):
        base = generator.text(120)
        texts += [
            generator.edited(base, generator.random.randint(0, 4)) for _ in range(12)
        ]
    chained_text = generator.text(100)
    shared_prefix = generator.text(150)
    for _ in range(30):
        texts += [
            chained_text := generator.edited(chained_text, 2),
            f"{shared_prefix} {generator.text(generator.random.randint(12, 40))}",
        ]
    generator.random.shuffle(texts)
    result_df = find_near_duplicates(
        create_corpus(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert sorted(result_df.collect()) == brute_force_near_duplicates(texts, 4)


def test_large_components_avoid_all_pairs_comparison(spark, monkeypatch):
    generator = TextGenerator(2)
    pair_counts = []
    original_confirm = near_duplicates._confirmed
    base = generator.text(200)
    bases = [base, generator.edited(base, 8)]

    def confirm_spy(candidates_df, *args):
        pair_counts.append(
            candidates_df.select("entry.doc_id", "other.doc_id").distinct().count()
        )
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    docs = create_corpus(
        spark, [generator.edited(bases[doc_id % 2], 1) for doc_id in range(1200)]
    )
    assert Counter(
        row.component_id for row in find_near_duplicates(docs).collect()
    ) == {0: 600, 1: 600}
    assert sum(pair_counts) < 20 * 1200


def test_tiled_self_join_emits_each_posting_pair_once(spark):
    postings = spark.range(90).select(
        (col("id") % 2).alias("token"), struct("id").alias("entry")
    )
    pairs_df = tiled_self_join(
        postings.filter("entry.id < 40"), postings, expr("entry.id < other.id"), side=7
    )
    expected = [
        (left_id, right_id)
        for left_id in range(40)
        for right_id in range(left_id + 2, 90, 2)
    ]
    assert sorted(pairs_df.select("entry.id", "other.id").collect()) == expected


def test_collision_threshold_respects_false_negative_rate():
    assert SimilarityConfig().least_collisions == 79
    assert SimilarityConfig(threshold=1).least_collisions == 128
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(3)
    prefix = generator.text(30_000)
    long_text, same_prefix_text = (
        f"{prefix} {generator.text(100_000)}" for _ in range(2)
    )
    retained_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "same"),
        (None, "same"),
        (4, "same"),
        (6, long_text),
        (8, same_prefix_text),
    ]
    dropped_rows = [
        (4, "same"),
        (5, "Same"),
        (5, "linked by its id"),
        (7, generator.edited(long_text, 50)),
    ]
    docs = with_conflicting_columns(create_corpus(spark, retained_rows + dropped_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        retained_rows
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus(spark, [])).isEmpty()
