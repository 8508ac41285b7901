import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_corpus,
    spaced_words,
    with_conflicting_columns,
)
from tracklore.llm.kernels.ngram_trie import KneserNeySmoothing
from tracklore.llm.lm_scoring import ShardingConfig, score_texts, train_ngram_model

END_TOKEN = b""


def trigrams(text: str | None) -> list[tuple]:
    tokens = [END_TOKEN, END_TOKEN, *spaced_words(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    """Dictionary-based trigram model with the same smoothing and rounding as the distributed model."""

    def __init__(self, texts: list[str | None], smoothing: KneserNeySmoothing):
        self.smoothing = smoothing
        self.after = defaultdict(Counter)
        all_trigrams = [trigram for text in texts for trigram in trigrams(text)]
        self.counts = Counter(word for _, _, word in all_trigrams)
        for (prev2, prev1, word), count in Counter(all_trigrams).items():
            self.after[prev2, prev1][word] = count
            self.after[prev1][word] += 1

    def base(self, word: bytes) -> float:
        return (self.counts[word] + 1) / (self.counts.total() + len(self.counts) + 1)

    def cost(self, prev2: bytes, prev1: bytes, word: bytes) -> int:
        probability = self.base(word)
        cost = round(-20 * math.log10(probability))
        for context, discount in zip([prev1, (prev2, prev1)], self.smoothing):
            if next_counts := self.after.get(context):
                total = next_counts.total() + self.smoothing.strength
                weight = (self.smoothing.strength + discount * len(next_counts)) / total
                probability = (
                    max(next_counts[word] - discount, 0) / total + weight * probability
                )
                ngram_cost = round(-20 * math.log10(probability))
                backoff_cost = cost + round(-20 * math.log10(weight))
                cost = ngram_cost if next_counts[word] > discount else backoff_cost
        return cost

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        words = [word for _, _, word in trigrams(text)]
        base_score = sum(
            count * math.log10(self.base(word))
            for word, count in Counter(words).items()
        )
        score = (
            -sum(
                count * self.cost(*trigram)
                for trigram, count in Counter(trigrams(text)).items()
            )
            / 20
        )
        return (
            doc_id,
            len(words),
            sum(word in self.counts for word in words),
            pytest.approx(base_score),
            pytest.approx(score),
        )


def generate_phrase_texts(generator: TextGenerator, count: int) -> list[str]:
    """Generate texts from recurring phrases, so that context helps predict the next word."""
    phrases = [generator.text(4) for _ in range(150)]
    return [
        " ".join([*generator.random.choices(phrases, k=10), generator.text(5)])
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "smoothing", [KneserNeySmoothing(), KneserNeySmoothing(0.7, 0.8, 0.5)]
)
def test_scores_match_reference_model(spark, tmp_path, smoothing):
    texts = [
        *generate_phrase_texts(TextGenerator(1), 200),
        None,
        "",
        "Never\tSEEN words",
    ]
    model = train_ngram_model(
        create_corpus(spark, texts[50:202]),
        str(tmp_path),
        ShardingConfig(shard_tokens=1500),
        smoothing,
    )
    reference = ReferenceNgramModel(texts[50:202], smoothing)
    assert len(list(tmp_path.iterdir())) == len(model.files) > 3
    assert sorted(score_texts(create_corpus(spark, texts), model).collect()) == [
        reference.row(*row) for row in enumerate(texts)
    ]


def test_split_roots_and_rare_words_preserve_counts_and_beat_unigram_baseline(spark):
    texts = [
        text.replace(" ", " the ", 20)
        for text in generate_phrase_texts(TextGenerator(2), 400)
    ]
    config = ShardingConfig(shard_tokens=3000, frequent_words=20, root_tokens=300)
    model = train_ngram_model(create_corpus(spark, texts[50:]), layout=config)
    reference = ReferenceNgramModel(texts[50:], KneserNeySmoothing())
    held_out = sorted(score_texts(create_corpus(spark, texts[:50]), model).collect())
    assert [row[:4] for row in held_out] == [
        reference.row(*row)[:4] for row in enumerate(texts[:50])
    ]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )
    assert max(model.loads) < 2 * np.mean(model.loads) < reference.counts[b"the"]


@pytest.mark.parametrize(
    "root_tokens, smoothing",
    [(3, KneserNeySmoothing()), (200, KneserNeySmoothing(0.7, 1.0, 0.5))],
)
def test_splitting_words_across_trie_roots_preserves_scores(
    spark, root_tokens, smoothing
):
    texts = [
        "the unseen the",
        *(
            text.replace(" ", " the ", 20)
            for text in generate_phrase_texts(TextGenerator(3), 200)
        ),
        "",
        "the",
    ]
    config = ShardingConfig(shard_tokens=1000, root_tokens=root_tokens)
    reference = ReferenceNgramModel(texts[50:], smoothing)
    model = train_ngram_model(
        create_corpus(spark, texts[50:]), layout=config, smoothing=smoothing
    )
    assert sorted(score_texts(create_corpus(spark, texts), model).collect()) == [
        reference.row(*row) for row in enumerate(texts)
    ]


@pytest.mark.parametrize("frequent_words", [0, 20])
def test_words_outside_broadcast_table_keep_exact_probabilities(spark, frequent_words):
    texts = ["never seen words", *generate_phrase_texts(TextGenerator(4), 200), ""]
    config = ShardingConfig(
        shard_tokens=2000, frequent_words=frequent_words, root_tokens=300
    )
    model = train_ngram_model(create_corpus(spark, texts[50:]), layout=config)
    reference = ReferenceNgramModel(texts[50:], KneserNeySmoothing())
    assert sorted(score_texts(create_corpus(spark, texts), model).collect()) == [
        reference.row(*row) for row in enumerate(texts)
    ]


def test_singleton_trigram_improves_score(spark):
    model = train_ngram_model(create_corpus(spark, ["a b c", "d b e"]))
    seen, recombined = sorted(
        score_texts(create_corpus(spark, ["a b c", "a b e"]), model).collect()
    )
    assert (
        seen.base_score == pytest.approx(recombined.base_score)
        and seen.score > recombined.score
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "b a"),
        (3, "b a"),
        (3, "c"),
        (4, "a b c " * 100_000 + "end"),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    model = train_ngram_model(docs)
    reference = ReferenceNgramModel([text for _, text in rows], KneserNeySmoothing())
    scored_df = score_texts(docs, model).orderBy(
        "doc_id", "n_tokens", ascending=[True, False]
    )
    assert scored_df.collect() == [reference.row(*row) for row in rows]
    assert score_texts(create_corpus(spark, []), model).isEmpty()


def test_empty_training_corpus_gives_empty_vocabulary(spark):
    assert score_texts(
        create_corpus(spark, ["a b"]), train_ngram_model(create_corpus(spark, []))
    ).collect() == [(0, 3, 0, 0, 0)]
