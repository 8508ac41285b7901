from collections import Counter
from itertools import combinations

from tests.llm.corpora import TextGenerator, create_corpus, with_conflicting_columns
from tracklore.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tracklore.llm.queries import benchmark_contamination, read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def test_finds_items_of_any_length_at_expected_offsets(spark):
    generator = TextGenerator(1)
    items = [
        f"q{length} {generator.text(length - 1)}"
        for length in [*range(1, 70), 255, 256, 700]
    ]
    texts = [
        f"{generator.text(i * 300)} “{item.upper()}”, {generator.text(i % 3)}"
        for i, item in enumerate(items)
    ]
    docs = create_corpus(spark, [*texts, generator.text(50_000)])
    benchmark = create_corpus(spark, items, BENCHMARK_SCHEMA)
    expected = [
        [(item_id, item_id * 300, len(item.split()), 1.0)]
        for item_id, item in enumerate(items)
    ]
    for config in SearchConfig(), SearchConfig(items_per_pass=30):
        assert [
            row.matches
            for row in sorted(find_contamination(docs, benchmark, config).collect())
        ] == [*expected, []]


def test_matches_lightly_edited_items_but_not_truncated_or_reordered_items(spark):
    generator = TextGenerator(2)
    items = [generator.text(generator.random.randint(70, 120)) for _ in range(100)]
    edited = [
        f"{generator.text(30)} {generator.edited(item, 1)} {generator.text(30)}"
        for item in items
    ]
    truncated = [f"{item[: len(item) // 2]} {generator.text(90)}" for item in items]
    reordered = [" ".join(sorted(item.split())) for item in items]
    rows = find_contamination(
        create_corpus(spark, edited + truncated + reordered),
        create_corpus(spark, items, BENCHMARK_SCHEMA),
    ).collect()
    assert [row.doc_id for row in rows if row.contaminated] == list(range(100))
    assert all(0.8 <= match.similarity < 1 for row in rows for match in row.matches)


def find_best_passage(
    item_words: list[str], doc_words: list[str]
) -> tuple[int, int, float]:
    """Return the start, length and similarity of the best passage by brute force. Ties go to the earliest."""

    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(zip(*(words[offset:] for offset in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    item_weights = compute_shingle_weights(item_words)
    passages = []
    for start, end in combinations(range(len(doc_words) + 1), 2):
        passage_weights = compute_shingle_weights(doc_words[start:end])
        passages.append(
            (
                start,
                end - start,
                (item_weights & passage_weights).total()
                / (item_weights | passage_weights).total(),
            )
        )
    return max(passages, key=lambda passage: passage[-1])


def test_passages_longer_or_shorter_than_item_match_brute_force_scores(spark):
    # The benchmark item and its corrupted variants are synthetic.
    generator = TextGenerator(3)
    item = generator.words(56)
    item[40:40] = item[10:18]
    with_insertion = [*item[:30], "extra", *item[30:]]
    with_deletion = item[:30] + item[31:]
    with_repetition = item[:18] + item[12:]
    variants = [
        with_insertion,
        with_deletion,
        with_repetition,
        item[:-5],
        item[5:],
        item[:8] + item,
    ]
    texts = [
        *variants,
        *(
            [*generator.words(12), *variant, *generator.words(12)]
            for variant in variants
        ),
    ]
    result_df = find_contamination(
        create_corpus(spark, map(" ".join, texts)),
        create_corpus(spark, [" ".join(item)], BENCHMARK_SCHEMA),
    )
    assert [row.matches for row in sorted(result_df.collect())] == [
        [(0, *find_best_passage(item, text))] for text in texts
    ]


def test_handles_edge_case_rows(spark):
    item = "what is the colour of the third moon"
    benchmark = create_corpus(
        spark,
        [(None, item), (None, item), (1, None), (2, ""), (3, "?")],
        BENCHMARK_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "what is the colour"),
        (4, "of the third moon"),
    ]
    contaminated_rows = [
        (None, item),
        (5, f"{item} {item}"),
        (5, f"{item} {item}"),
        (6, f"{'long ' * 400_000}{item}"),
    ]
    docs = with_conflicting_columns(
        create_corpus(spark, clean_rows + contaminated_rows)
    )
    match_offsets = [
        [match.first_word for match in row.matches]
        for row in find_contamination(docs, benchmark).collect()
    ]
    assert match_offsets == [[], [], [], [], [0], [0], [0], [400_000]]
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[:4]
    assert (
        drop_contaminated(docs, create_corpus(spark, [], BENCHMARK_SCHEMA)).count() == 8
    )
    assert drop_contaminated(create_corpus(spark, []), benchmark).isEmpty()


def test_flags_every_document_containing_an_exact_match(spark, tables):
    docs, items = (
        read_table(spark, tables("sf0.01"), name).collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, tables("sf0.01")).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
