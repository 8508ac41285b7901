import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import TextGenerator, create_corpus, with_conflicting_columns
from tracklore.llm import toxicity
from tracklore.llm.queries import document_toxicity, read_table
from tracklore.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words stand in for real insults.
INSULTS = ["grimblewort", "snarfhead", "zlotch", "quaggard"]


def generate_toxic_text(
    generator: TextGenerator, length: int, insults: list[str] = INSULTS
) -> str:
    words = generator.words(length) + generator.random.choices(insults, k=2)
    generator.random.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    texts = [
        generator.text(100) if doc_id % 4 else generate_toxic_text(generator, 100)
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(602)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(create_corpus(spark, [*texts, None, ""]))
    return train_toxicity_model(
        docs,
        create_corpus(spark, labels, LABELS_SCHEMA),
        TrainingConfig(steps_per_phase=40),
    )


def test_generalizes_to_unseen_texts_and_spellings(model):
    generator = TextGenerator(1)
    generator.random.seed(2)
    clean_texts = [generator.text(300) for _ in range(100)]
    toxic_texts = [
        generate_toxic_text(generator, 300, insults)
        for insults in (INSULTS, ["GRIMBLEWORTS!", "snarfheaded"]) * 50
    ]
    assert (
        model.score(pa.array(clean_texts + toxic_texts)).to_numpy() >= 0.5
    ).tolist() == [False] * 100 + [True] * 100


def test_windows_cover_every_word_position(model):
    words = TextGenerator(1).words(100)
    texts = [
        " ".join([*words[:position], INSULTS[0], *words[position:]])
        for position in range(101)
    ]
    assert model.score(pa.array(texts)).to_numpy().min() >= 0.5


def test_handles_edge_case_rows(spark, model):
    long_text = TextGenerator(1).text(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, long_text),
        (None, "zlotch"),
        (5, "zlotch"),
        (5, "zlotch"),
    ]
    docs = with_conflicting_columns(
        create_corpus(spark, [*rows, (6, f"{long_text} quaggard")])
    )
    actual = score_toxicity(docs, model).collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert drop_toxic(docs, model).collect() == docs.collect()[:4]
    assert drop_toxic(create_corpus(spark, []), model).isEmpty()


def test_model_trained_without_labels_scores_zero(spark):
    untrained_model = train_toxicity_model(
        create_corpus(spark, []), create_corpus(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score(pa.array(["zlotch"])).to_pylist() == [0]


def test_training_sample_respects_per_class_limits(spark):
    docs = create_corpus(
        spark, [f"{doc_id:03} " * (1 if doc_id % 2 else 25) for doc_id in range(200)]
    )
    labels = create_corpus(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    sample = toxicity._sample_training_data(
        docs, labels, TrainingConfig(texts_per_class=20, bytes_per_class=550)
    )
    assert sorted(sample["toxic"].to_pylist()) == [False] * 5 + [True] * 20


def test_held_out_accuracy(spark, tables):
    scored_df = document_toxicity(spark, tables("sf0.1")).filter("held_out")
    rows = (
        scored_df.join(read_table(spark, tables("sf0.1"), "labels"), "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    is_toxic, predicted = np.array(rows, bool).T
    assert predicted[is_toxic].mean() > 0.9 and predicted[~is_toxic].mean() < 0.02


def test_training_releases_memory_after_fit(spark, monkeypatch):
    calls = []
    monkeypatch.setattr("tracklore.llm.toxicity.fit", lambda *_: calls.append("fit"))
    monkeypatch.setattr(
        "tracklore.llm.toxicity.release_memory", lambda: calls.append("release")
    )
    df = spark.range(2).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "id AS toxic"
    )
    train_toxicity_model(df.drop("toxic"), df.drop("text"))
    assert calls == ["fit", "release"]
