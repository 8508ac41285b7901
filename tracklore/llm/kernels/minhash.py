"""Word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tracklore.llm.kernels.arrays import (
    expand_groups,
    mix64,
    sizes_to_offsets,
    reduce_groups,
)
from tracklore.llm.kernels.texts import hash_ngrams, hash_strings, split_lowercase_words

# Bits kept per signature coordinate (b-bit MinHash), stored as bit planes of 64 coordinates each.
SKETCH_BITS = 8
BITMAP_WORDS = 32
SIGNATURE_TYPE = (
    "n_shingles long, digest struct<low: long, high: long>, signature array<long>"
)


def profile_type(coordinates: int) -> str:
    """Return the DDL schema of the ``profiles`` output.

    The sketch and bitmap are structs because Spark reads struct fields much faster than array
    elements in a join's inner loop.
    """
    word_counts = coordinates * SKETCH_BITS // 64, BITMAP_WORDS
    sketch_fields, bitmap_fields = (
        ", ".join(f"w{i}: long" for i in range(num_words)) for num_words in word_counts
    )
    return f"shingles array<long>, size long, sketch struct<{sketch_fields}>, bitmap struct<{bitmap_fields}>"


def _fields(matrix: np.ndarray) -> pa.StructArray:
    columns = matrix.reshape(len(matrix), -1).view(np.int64).T
    return pa.StructArray.from_arrays(
        list(columns), [f"w{i}" for i in range(len(columns))]
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].size)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_lowercase_words(texts)
    # Pad each text so that shingles never cross text boundaries and a text shorter than the width yields one shingle.
    padded_hashes = np.insert(
        hash_strings(words.tokens), np.repeat(words.offsets[1:], width - 1), 0
    )
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_ids, positions = expand_groups(shingle_counts)
    shingles = hash_ngrams(padded_hashes, width)[
        words.offsets[text_ids] + text_ids * (width - 1) + positions
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = positions == 0
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, coordinates: int
) -> np.ndarray:
    """Compute MinHash signatures, hashing each minimum with its coordinate so that the value identifies both."""
    multipliers = mix64(np.arange(coordinates, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.stack(
        [
            reduce_groups(np.minimum, shingles * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return mix64(min_hashes ^ multipliers)


def signatures(texts: pa.Array, width: int, coordinates: int) -> pa.StructArray:
    """Return each text's count of distinct ``width``-word shingles, their 128-bit digest and MinHash signature."""
    shingles, offsets = _shingle_sets(texts, width)
    checksums = [
        reduce_groups(np.add, values, offsets).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]
    digest = pa.StructArray.from_arrays(checksums, ["low", "high"])
    columns = [
        np.diff(offsets),
        digest,
        _rows(_compute_signatures(shingles, offsets, coordinates)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def profiles(texts: pa.Array, width: int, coordinates: int) -> pa.StructArray:
    """Return each text's 64-bit shingle hashes, shingle count, signature sketch and bitmap.

    Each shingle toggles one bit of the bitmap, so the Hamming distance between two bitmaps is a
    lower bound on the size of the symmetric difference of their shingle sets.
    """
    shingles, offsets = _shingle_sets(texts, width)
    sizes = np.diff(offsets)
    num_bits = 64 * BITMAP_WORDS
    low_bytes = _compute_signatures(shingles, offsets, coordinates).astype(np.uint8)
    bit_planes = [
        np.packbits(low_bytes >> bit & 1, axis=1).view(np.uint64)
        for bit in range(SKETCH_BITS)
    ]
    bit_indices = np.repeat(np.arange(len(texts)) * num_bits, sizes) + (
        shingles % np.uint64(num_bits)
    ).view(np.int64)
    parity_bits = np.zeros(len(texts) * num_bits, np.uint8)
    np.bitwise_xor.at(parity_bits, bit_indices, np.uint8(1))
    bitmaps = np.packbits(parity_bits).view(np.uint64).reshape(len(texts), -1)
    columns = [
        _to_list_array(shingles, offsets),
        sizes,
        _fields(np.stack(bit_planes, axis=2)),
        _fields(bitmaps),
    ]
    return pa.StructArray.from_arrays(columns, ["shingles", "size", "sketch", "bitmap"])
