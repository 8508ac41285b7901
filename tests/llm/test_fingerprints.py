from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import TextGenerator, create_corpus, with_conflicting_columns
from tracklore.llm.fingerprints import (
    Syncmers,
    extract_closed_syncmers,
    fingerprint_documents,
    jaccard_similarity,
    find_shared_passages,
)


@pytest.mark.parametrize("k, s", [(40, 9), (6, 2), (4, 3)])
def test_closed_syncmers_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    texts = [
        TextGenerator(1, "ba dö 語 ke").text(1500),
        "a" * 100,
        "ab" * 60,
        "x" * k,
        "abc",
    ]
    encoded = [text.encode() for text in texts]
    smers = {
        (text[start : start + s],) for text in encoded for start in range(len(text))
    }
    hash_by_smer = dict(
        create_corpus(spark, smers, "part binary")
        .select("part", F.hash("part"))
        .collect()
    )
    expected = []
    for doc_id, text in enumerate(encoded):
        for start in range(len(text) - k + 1):
            smer_hashes = [
                hash_by_smer[text[offset : offset + s]]
                for offset in range(start, start + k - s + 1)
            ]
            if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
                expected.append((doc_id, start))
    actual = sorted(
        extract_closed_syncmers(
            create_corpus(spark, texts), shape=Syncmers(k, s)
        ).collect()
    )
    assert [row[:2] for row in actual] == expected
    assert len({row.anchor for row in actual}) == len(
        {encoded[doc_id][start : start + k] for doc_id, start in expected}
    )
    assert (
        max(next_row.position - row.position for row, next_row in pairwise(actual))
        <= k - s
    )


def test_finds_shared_passage_at_expected_offsets(spark):
    generator = TextGenerator(2)
    passage = generator.text(400)
    prefix = generator.text(100)
    texts = [
        f"{passage}\n{generator.text(200)}",
        f"{prefix}\t{passage}\t{generator.text(100)}",
        generator.text(600),
    ]
    fingerprints_df = fingerprint_documents(create_corpus(spark, texts))
    (match,) = find_shared_passages(
        create_corpus(spark, [(0, 1), (0, 2)], "doc_id long, other_id long"),
        fingerprints_df,
    ).collect()
    assert (match.other_id, match.other_start - match.start) == (1, len(prefix) + 1)
    assert match.start <= 31 and len(passage) - 31 <= match.end <= len(passage)
    first_doc_anchors = lit(fingerprints_df.filter("doc_id = 0").first().anchors)
    similarities = [
        row[0]
        for row in fingerprints_df.orderBy("doc_id")
        .select(jaccard_similarity("anchors", first_doc_anchors))
        .collect()
    ]
    assert similarities == [1, pytest.approx(0.5, abs=0.1), 0]


def test_handles_edge_case_rows(spark):
    text = TextGenerator(3).text(50)
    long_text = TextGenerator(4).text(150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "tiny"),
        (None, text),
        (4, text),
        (4, text),
        (5, long_text),
        (6, f"{long_text} {text}"),
    ]
    fingerprints = {
        row.doc_id: row
        for row in fingerprint_documents(
            with_conflicting_columns(create_corpus(spark, rows))
        ).collect()
    }
    assert fingerprints[1][1:] == fingerprints[2][1:] != fingerprints[3][
        1:
    ] and fingerprints[3].positions == [-1]
    assert fingerprints[None][1:] == fingerprints[4][1:]
    assert (
        fingerprints[6].anchors[: len(fingerprints[5].anchors)]
        == fingerprints[5].anchors
    )
    assert (
        fingerprints[6].anchors[-len(fingerprints[4].anchors) :]
        == fingerprints[4].anchors
    )
    assert (
        fingerprint_documents(
            create_corpus(spark, [(7, text), (7, text), (7, "tiny")])
        ).count()
        == 2
    )
    assert fingerprint_documents(create_corpus(spark, [])).isEmpty()
