from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    create_corpus,
    tokenizer_file,
    with_conflicting_columns,
)
from tracklore.llm.queries import document_token_counts, read_table
from tracklore.llm.token_counts import CachedTokenCounter, count_tokens

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0'.,!<|7٣é語😀",
    "  ",
    "\n\n",
    "the",
    "s",
    "'ll",
    "re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def length(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(byte_bpe):
    return CachedTokenCounter(
        Path(byte_bpe).read_text(), pa.array([" the", ".", "\n"]), cache_size=20
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(
            st.text(),
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        ),
        min_size=1,
    )
)
def test_both_cache_tiers_match_tokenizer_counts(counter, length, texts):
    assert counter(pa.array(texts)).to_pylist() == list(map(length, texts))


def test_handles_edge_case_rows(spark, byte_bpe, length):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, TextGenerator(1).text(700_000)),
    ]
    rows.append((5, "z" * 50_000))
    actual = count_tokens(
        with_conflicting_columns(create_corpus(spark, rows)), byte_bpe, table_size=50
    ).collect()
    assert [row.n_tokens for row in actual] == [length(text) for _, text in rows]
    assert count_tokens(create_corpus(spark, []), byte_bpe).isEmpty()


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError):
        count_tokens(
            create_corpus(spark, ["text"]), tokenizer_file("word_bpe_49k.json")
        )


def test_counts_document_tokens_without_shuffle(spark, tables, length):
    counts_df = document_token_counts(spark, tables("sf0.001"))
    reference_by_id = {
        row.doc_id: (row.text, length(row.text))
        for row in read_table(spark, tables("sf0.001")).collect()
    }
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, (text, n_tokens) in reference_by_id.items()
    ]
    assert sorted(counts_df.collect()) == sorted(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
