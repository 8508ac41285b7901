import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tracklore.llm.kernels.arrays import HashTable
from tracklore.llm.kernels.elias_fano import EliasFano
from tracklore.llm.kernels.packing import pack, unpack
from tracklore.llm.kernels.recurrent import ForwardPass, init_weights
from tracklore.llm.kernels.simhash import HammingIndex, SlidingSimHash
from tracklore.llm.kernels.texts import (
    split_alphanumeric_words,
    iter_chunks,
    hash_ngrams,
    hash_strings,
    split_lowercase_words,
)

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
non_negative_ints = st.one_of(st.integers(0, 300), st.integers(0, 2**62))


@property_test_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aZÄ\0"), min_size=1))
def test_split_lowercase_words_splits_on_ascii_whitespace_only(texts):
    words = split_lowercase_words(pa.array(["skipped", *texts])[1:])
    actual = [
        words.tokens[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        [word.decode() for word in corpora.spaced_words(text)] for text in texts
    ]


def test_split_alphanumeric_words_lowercases_and_strips_punctuation():
    assert split_alphanumeric_words(
        pa.array(["«Été», it's 42—ΟΚ!", "..."])
    ).tokens.to_pylist() == ["été", "it", "s", "42", "οκ"]


@property_test_settings
@given(st.lists(st.text("a\0b", max_size=40), min_size=1))
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


def test_iter_chunks_limits_chunk_size_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "x" * 99, "ef"])
    assert [chunk.to_pylist() for chunk in iter_chunks(texts, 4)] == [
        ["ab", "", "cd"],
        ["x" * 99],
        ["ef"],
    ]


@property_test_settings
@given(
    st.dictionaries(non_negative_ints, st.integers(0, 1000)),
    st.lists(non_negative_ints),
)
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    table = HashTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    keys = [*entries, *extra_keys]
    assert table.lookup(np.array(keys, np.uint64)).tolist() == [
        entries.get(key, HashTable.MISSING) for key in keys
    ]


@property_test_settings
@given(
    st.lists(non_negative_ints, min_size=1, max_size=300), st.lists(non_negative_ints)
)
def test_elias_fano_round_trip_and_successor_search(values, extra_targets):
    values, targets = np.array(sorted(values)), np.array(values + extra_targets)
    encoded = EliasFano.encode(values)
    indices, is_exact_match = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_per_value_is_bounded():
    values = np.sort(np.random.default_rng(0).integers(0, 2**10 * 50_000, 50_000))
    assert (
        sum(array.nbytes for array in EliasFano.encode(values).arrays) * 8 / len(values)
        < 10 + 5.1
    )


@property_test_settings
@given(st.lists(st.lists(non_negative_ints), min_size=1, max_size=5))
def test_pack_unpack_round_trip(columns):
    assert [
        column.tolist()
        for column in unpack(pack(*(np.array(values, np.int64) for values in columns)))
    ] == columns


@pytest.mark.parametrize("size", [2, 14, 255, 300, 2000])
def test_sliding_simhash_matches_per_window_majority_vote(size):
    words = np.random.default_rng(size).integers(0, 5, 1500).astype(np.uint64)
    bits = np.unpackbits(hash_ngrams(words, 2).view(np.uint8)).reshape(-1, 64)
    votes = np.array(
        [
            bits[start : start + size - 1].sum(axis=0)
            for start in range(len(words) - size + 1)
        ]
    )
    assert (
        SlidingSimHash(words, size).windows(size).tolist()
        == np.packbits(2 * votes >= size).view(np.uint64).tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = rng.random((3000, 64)) < rng.uniform(0, 0.25, (3000, 1))
    queries = rng.choice(fingerprints, 3000) ^ np.packbits(noise).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(np.ones(4))
    baseline = ForwardPass(weights, inputs, mask).logits.sum()
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits.sum() - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)
