"""Chunk, tokenize and hash Arrow string arrays without creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklore.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    expand_groups,
    mix64,
    sliding_uint64_view,
    sizes_to_offsets,
    reduce_groups,
)

LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``strings_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**15
) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size, replacing nulls with empty strings.

    A text longer than ``max_bytes`` is yielded unsplit as its own chunk.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    offsets, start = strings_to_bytes(texts)[1], 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, num_rows)
        start += num_rows


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed over all of its bytes."""
    data, offsets = strings_to_bytes(strings)
    blocks = sliding_uint64_view(np.pad(data, (0, 8)))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_rows = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_rows] - 1) // 8
    rows, positions = expand_groups(tail_block_counts)
    rows = long_rows[rows]
    byte_offsets = 8 * (positions + 1)
    tail_blocks = (
        blocks[starts[rows] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[rows] - byte_offsets, 8)]
    )
    hashes[long_rows] += reduce_groups(
        np.add,
        mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(tail_block_counts),
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of every window of ``n`` consecutive hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = mix64(ngram_hashes ^ hashes[offset : offset + num_ngrams])
    return ngram_hashes


class TokenizedTexts(NamedTuple):
    """The flattened tokens of several texts and the offsets that delimit each text."""

    tokens: pa.Array
    offsets: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index among them."""
        encoded = self.tokens.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        TokenizedTexts(tokens, offsets)
        if non_empty.all()
        else TokenizedTexts(
            tokens.filter(non_empty), sizes_to_offsets(non_empty)[offsets]
        )
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def _split_on_ascii_punctuation(texts: pa.Array) -> TokenizedTexts:
    data, offsets = strings_to_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
    )
    return split_words(
        bytes_to_strings(
            data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets
        ).cast(pa.string())
    )


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters, marks and digits, treating punctuation as a delimiter."""
    # Every step copies the texts, so process them in small chunks to limit memory use.
    chunks = [
        _split_on_ascii_punctuation(chunk) for chunk in iter_chunks(texts, 2**19)
    ] or [_split_on_ascii_punctuation(texts)]
    token_counts = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    return TokenizedTexts(
        pa.concat_arrays([chunk.tokens for chunk in chunks]),
        sizes_to_offsets(token_counts),
    )
