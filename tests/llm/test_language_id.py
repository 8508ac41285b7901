from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_corpus,
    tokenizer_file,
    with_conflicting_columns,
)
from tracklore.llm.kernels.lattice import Lattice, PieceTrie
from tracklore.llm.language_id import (
    identify_languages,
    read_pieces,
    train_language_model,
)
from tracklore.llm.queries import document_languages, read_table

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
TEXT_GENERATORS = {
    "aa": TextGenerator(1),
    "bb": TextGenerator(2, "sch ung ei ß ach ber"),
    "cc": TextGenerator(3, "го да ми ло 語 の"),
}


def enumerate_segmentations(word: bytes, pieces: list[bytes]):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_forward_backward_matches_brute_force_enumeration():
    trie = PieceTrie(
        [b" a", b" ab", b"ab", b"ba", b"aba", b"bb", b"a b", "éa".encode()]
    )
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T
    words = ["a", "abab", "bbbabaéa", "xyz", "b"]
    word_counts = np.array([3, 1, 2, 5, 1])
    likelihoods, piece_counts = [], Counter()
    for word, count in zip(words, word_counts):
        segmentations = list(enumerate_segmentations(b" " + word.encode(), trie.pieces))
        segmentation_probs = np.array(
            [probabilities[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(segmentation_probs.sum(axis=0))
        for segmentation, posterior in zip(
            segmentations, segmentation_probs[:, 0] / segmentation_probs[:, 0].sum()
        ):
            for piece_id in segmentation:
                piece_counts[piece_id] += count * posterior
    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(trie.pieces))]
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), word_counts
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generator.text(80), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(10)
    ]
    rows += [(None, None, "aa"), (1, "unlabelled words", None), (2, "?!", "wordless")]
    return train_language_model(
        create_corpus(spark, rows, LABELLED_DOCS_SCHEMA),
        read_pieces(tokenizer_file("piece_bpe_32k.model")),
    )


def test_handles_edge_case_rows(spark, model):
    short_text = TEXT_GENERATORS["cc"].text(4)
    mixed_language_text = (
        f"{TEXT_GENERATORS['aa'].text(20_000)} {TEXT_GENERATORS['bb'].text(200_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, short_text),
        (4, short_text),
        (4, short_text),
        (5, mixed_language_text),
    ]
    rows.append((6, "schung" * 20_000))
    predictions = identify_languages(
        with_conflicting_columns(create_corpus(spark, rows)), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "cc",
        "bb",
        "bb",
    ]
    assert [round(row.score) for row in predictions] == [0, 0, 0, 1, 1, 1, 1, 1]
    assert {row.prediction for row in predictions} == {"mine"}
    assert identify_languages(create_corpus(spark, []), model).isEmpty()


def test_ties_resolve_to_first_language(model):
    tied_model = replace(
        model, log_probabilities=np.repeat(model.log_probabilities[:, :1], 3, axis=1)
    )
    assert tied_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "aa", "score": pytest.approx(1 / 3)}
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    untrained_model = train_language_model(
        create_corpus(spark, [], LABELLED_DOCS_SCHEMA), [b"ab"], iterations=1
    )
    assert (
        identify_languages(create_corpus(spark, ["word"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, tables):
    predictions_df = document_languages(spark, tables("sf0.01")).join(
        read_table(spark, tables("sf0.01")), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) > 0.95
