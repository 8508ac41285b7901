"""Split texts at boundaries where a byte-level BPE tokenizer is guaranteed to split them too.

Such a tokenizer first splits a text into pre-tokens: words and numbers with their leading space,
runs of punctuation, and whitespace. No token crosses these boundaries, so the pieces can be counted
independently. This module only splits where the boundary does not depend on the class of a non-ASCII
character. A piece that still contains several pre-tokens is split by the tokenizer during encoding.
"""

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklore.llm.kernels.texts import (
    TokenizedTexts,
    strings_to_bytes,
    bytes_to_strings,
)

_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE, _BLANK, _BREAK, _UNSURE = range(8)
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _UNSURE if byte in _WHITE_SPACE_LEAD_BYTES else _VISIBLE
    chars_by_class = {
        _LETTER: string.ascii_letters,
        _DIGIT: string.digits,
        _APOSTROPHE: "'",
        _SIGN: string.punctuation,
        _BLANK: " ",
        _BREAK: "\t\n\r",
    }
    return next(
        (
            byte_class
            for byte_class, chars in chars_by_class.items()
            if chr(byte) in chars
        ),
        _UNSURE,
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _split_pretokens(texts: pa.Array) -> TokenizedTexts:
    data, offsets = strings_to_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    before_word = (right <= _VISIBLE) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (left != right) & (left <= _SIGN) & (right <= _SIGN)
    is_boundary[1:-1] |= (left <= _DIGIT) & (right == _APOSTROPHE)
    # Split the last whitespace character before a word from its run. Only a space is attached to the word.
    break_before_word = (left == _BREAK) & before_word
    is_boundary[1:-1] |= break_before_word
    is_boundary[:-2] |= break_before_word | (left == _BLANK) & before_word
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts(
        bytes_to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def pretokenize(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the pre-tokenized texts without their special tokens, and the number of special tokens in each text."""
    if not special_tokens:
        return _split_pretokens(texts), np.zeros(len(texts), np.int64)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    segments = pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
    pieces = _split_pretokens(segments.flatten())
    segment_offsets = segments.offsets.to_numpy()
    return (
        TokenizedTexts(pieces.tokens, pieces.offsets[segment_offsets]),
        np.diff(segment_offsets) - 1,
    )
