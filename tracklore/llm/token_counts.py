"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of the counts of its pre-tokens. Frequent pre-tokens are encoded
once and broadcast as a compact hash table. The rest go through a per-worker cache, and only cache
misses reach the tokenizer. Looking up pre-token lengths never requires a shuffle.
"""

import json
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tracklore.llm.execution import MEGABYTE, map_text_chunks, tree_aggregate_texts
from tracklore.llm.kernels.arrays import HashTable, reduce_groups
from tracklore.llm.kernels.pretokens import pretokenize
from tracklore.llm.kernels.texts import hash_strings

_CHUNK_BYTES = 4 * MEGABYTE
_SUMMARY_SCHEMA = pa.schema([("piece", pa.large_string()), ("count", pa.int64())])
# Longer pre-tokens fall back to the worker cache, which bounds the byte size of a frequency summary.
_MAX_FREQUENT_PIECE_LENGTH = 64


def _special_strings(tokenizer_config: dict) -> list[str]:
    """Return the tokenizer's added tokens. Raise ``ValueError`` if its pre-tokenization is unsupported."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    added_tokens = tokenizer_config.get("added_tokens", [])
    if (
        tokenizer_config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Token counts need a byte-level tokenizer that neither normalises nor pads its input"
        )
    return [token["content"] for token in added_tokens]


def _merge_summaries(first: pa.Table, second: pa.Table, size: int) -> pa.Table:
    merged = (
        pa.concat_tables([first, second])
        .group_by("piece", use_threads=False)
        .aggregate([("count", "sum")])
    )
    merged = pa.table([merged["piece"], merged["count_sum"]], schema=_SUMMARY_SCHEMA)
    return merged.take(np.argsort(-merged["count"].to_numpy(), kind="stable")[:size])


def _find_frequent_pieces(
    docs: DataFrame, special_tokens: list[str], size: int
) -> pa.Array:
    """Return an approximation of the ``size`` most frequent pre-tokens in the corpus."""

    def count_pieces(texts: pa.Array) -> pa.Table:
        pieces, counts = (
            pretokenize(texts, special_tokens)[0].tokens.value_counts().flatten()
        )
        is_short = pc.less_equal(pc.binary_length(pieces), _MAX_FREQUENT_PIECE_LENGTH)
        return pa.table([pieces, counts], schema=_SUMMARY_SCHEMA).filter(is_short)

    summary = tree_aggregate_texts(
        docs,
        count_pieces,
        partial(_merge_summaries, size=size),
        _SUMMARY_SCHEMA.empty_table(),
        _CHUNK_BYTES,
    )
    return summary["piece"].combine_chunks()


def _encoded_lengths(tokenizer: Tokenizer, pieces: pa.Array) -> list[int]:
    return [
        len(tokenizer.encode(piece, add_special_tokens=False))
        for piece in pieces.to_pylist()
    ]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachedTokenCounter:
    """Count tokens using a static lookup table with a fallback cache, both keyed by 64-bit pre-token hash."""

    def __init__(self, tokenizer_json: str, frequent_pieces: pa.Array, cache_size: int):
        self._definition = tokenizer_json
        self._special_strings = _special_strings(json.loads(tokenizer_json))
        self._table = HashTable(
            hash_strings(frequent_pieces),
            np.array(
                _encoded_lengths(_load_tokenizer(tokenizer_json), frequent_pieces)
            ),
        )
        self._cache: dict[int, int] = {}
        self._cache_size = cache_size

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _through_cache(self, pieces: pa.Array, keys: np.ndarray) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(key, HashTable.MISSING) for key in keys.tolist()], np.int64
        )
        is_cache_miss = lengths == HashTable.MISSING
        lengths[is_cache_miss] = _encoded_lengths(
            self._tokenizer, pieces.filter(is_cache_miss)
        )
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        self._cache.update(zip(keys.tolist(), lengths.tolist()))
        return lengths

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, special_token_counts = pretokenize(texts, self._special_strings)
        unique_pieces, inverse_indices = pieces.distinct()
        keys = hash_strings(unique_pieces)
        lengths = self._table.lookup(keys).astype(np.int64)
        is_table_miss = lengths == HashTable.MISSING
        lengths[is_table_miss] = self._through_cache(
            unique_pieces.filter(is_table_miss), keys[is_table_miss]
        )
        return pa.array(
            reduce_groups(np.add, lengths[inverse_indices], pieces.offsets)
            + special_token_counts
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 2**16,
    cache_size: int = 2**18,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under a byte-level BPE tokenizer.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. No BOS or
    EOS token is added, and a special token inside a text counts as one token. ``table_size`` and
    ``cache_size`` are measured in pre-tokens; they affect performance but never the counts.

    Rows are counted independently, including duplicates and rows with a null id. Null and empty
    texts have 0 tokens, and long texts are not truncated. Empty input gives empty output. An
    existing ``n_tokens`` column is overwritten; all others are preserved.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    frequent_pieces = _find_frequent_pieces(
        docs, _special_strings(json.loads(tokenizer_json)), table_size
    )
    counter = CachedTokenCounter(tokenizer_json, frequent_pieces, cache_size)
    return docs.withColumn(
        "n_tokens", map_text_chunks(docs.sparkSession, counter, "long", _CHUNK_BYTES)
    )
