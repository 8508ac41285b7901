from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import TextGenerator, create_corpus, with_conflicting_columns
from tracklore.llm.execution import store, stored_briefly
from tracklore.llm.line_dedup import remove_similar_lines


def brute_force_line_dedup(texts: list[str], threshold: str) -> list[tuple]:
    seen_word_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if words := set(line.lower().split()):
                if any(
                    len(words & other) >= Fraction(threshold) * len(words | other)
                    for other in seen_word_sets
                ):
                    removed.append(index)
                seen_word_sets.append(words)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, cleaned_text, len(lines), removed))
    return results


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removed_lines_match_brute_force(spark, threshold):
    generator, lines = TextGenerator(1, words=400), [
        "",
        " ",
        "\t",
        "Mixed CASE",
        "case\tmixed  case\r",
    ]
    rng = generator.random
    for size in [1, 2, 4, 5, 9, 10, 20, 45, 250] * 4:
        base = rng.sample(generator.vocabulary, size)
        for _ in range(10):
            retained_words = rng.sample(base, size - rng.randint(0, size // 4))
            lines.append(
                " ".join(
                    retained_words + generator.words(rng.randint(0, 1 + size // 8))
                )
            )
    # Add skew: one line repeats a few words many times, and many other lines share those words.
    lines += [
        "p q r s t " * 20_000,
        *(" ".join(rng.sample("pqrst", rng.randint(1, 5))) for _ in range(30)),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result_df = remove_similar_lines(create_corpus(spark, texts), float(threshold))
    assert sorted(result_df.collect()) == brute_force_line_dedup(texts, threshold)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(60_000)))
    expected = {
        (None, "first of all"): "first of all",
        (1, None): None,
        (2, ""): "",
        (3, "all of first"): "",
        (4, "again\n\nagain\nend"): "again\n\nend",
        (4, "another text\nunder this id"): "another text\nunder this id",
        (5, long_text): long_text,
        (6, f"own\n{long_text} and more"): "own",
    }
    rows = [*expected, (4, "again\n\nagain\nend")]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    cleaned_df = remove_similar_lines(docs)
    assert cleaned_df.columns == docs.columns
    assert Counter(row[:2] for row in cleaned_df.collect()) == Counter(
        (row[0], expected[row]) for row in rows
    )


def test_handles_empty_input(spark):
    assert remove_similar_lines(create_corpus(spark, [])).isEmpty()


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    def store_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    plans = []
    monkeypatch.setattr("tracklore.llm.line_dedup.store", store_spy)
    cleaned_df = store_spy(
        remove_similar_lines(
            create_corpus(spark, ["ΟΔΟΣ İZ a b", "οδοσ\viz a b c\nown"])
        )
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == ["ΟΔΟΣ İZ a b", "own"]
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_word_frequencies_are_not_inlined_in_plans_or_copied_per_row(
    spark, monkeypatch
):
    def store_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    plans = []
    monkeypatch.setattr("tracklore.llm.line_dedup.store", store_spy)
    cleaned_df = remove_similar_lines(
        create_corpus(spark, ["a b c d", "a b c d e\nown"])
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == ["a b c d", "own"]
    assert max(map(len, plans)) < 100_000
    [ranking_plan] = [plan for plan in plans if "Subquery" in plan]
    assert "AS classes" not in ranking_plan


def test_texts_are_tokenized_once_without_python_udfs(spark, monkeypatch):
    def with_plan_capture(func):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return func(df, *args)

        return wrapper

    plans = []
    monkeypatch.setattr("tracklore.llm.line_dedup.store", with_plan_capture(store))
    monkeypatch.setattr(
        "tracklore.llm.line_dedup.stored_briefly",
        with_plan_capture(stored_briefly),
        raising=False,
    )
    texts = ["a b c d", "a b c d e\nown\nD C B A"]
    assert sorted(
        remove_similar_lines(store(create_corpus(spark, texts))).collect()
    ) == brute_force_line_dedup(texts, "0.8")
    assert sum("text#" in plan and "lower(" in plan for plan in plans) == 1
    assert not any("AS all_masks" in plan for plan in plans)
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_finds_all_matches_across_long_and_short_posting_lists(spark, monkeypatch):
    monkeypatch.setattr("tracklore.llm.line_dedup._SHORT_LIST", 30)
    generator = TextGenerator(2, words=60)
    rng = generator.random
    lines = [
        " ".join(
            rng.sample("pqrstuvwxyz", rng.randint(1, 11))
            + rng.sample(generator.vocabulary, rng.randint(0, 2))
        )
        for _ in range(300)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    assert sorted(
        remove_similar_lines(create_corpus(spark, texts)).collect()
    ) == brute_force_line_dedup(texts, "0.8")
