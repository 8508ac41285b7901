"""Document fingerprinting with closed syncmers, using only Spark built-in functions.

A k-mer is a substring of k bytes. It is a closed syncmer if the s-mer with the lowest hash inside
it is at its start or end. Selection depends only on the k-mer itself, so a passage yields the same
anchors wherever it occurs. About 2 in k - s + 1 k-mers are selected, and every passage of
2k - s - 1 bytes contains at least one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    size,
    xxhash64,
)

from tracklore.functions.text import as_column
from tracklore.llm.execution import text_or_empty
from tracklore.operators.joins import skew_join

# Long texts are split into overlapping tiles of this many k-mers to bound the row size.
_TILE_SIZE = 4096
# Comparing this many s-mers individually rejects most k-mers before the full minimum is computed.
_QUICK_CHECKS = 8
_FIRST_TILE_POSITION = -1


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer (anchor) length and the s-mer length, in UTF-8 bytes."""

    k: int = 40
    s: int = 9

    def __post_init__(self):
        if not 1 <= self.s < self.k:
            raise ValueError("Syncmers need 1 <= s < k")


def _anchor_rows(docs_df: DataFrame, keys: Sequence[str], shape: Syncmers) -> DataFrame:
    """Return one row per closed syncmer, plus one at ``_FIRST_TILE_POSITION`` with the hash of the first tile."""
    k = shape.k
    s = shape.s
    last_offset = shape.k - shape.s
    texts_df = docs_df.select(*keys, text_or_empty().cast("binary").alias("_bytes"))
    tiles_df = texts_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(_bytes) - {k}, 0), {_TILE_SIZE})) AS _start",
    )
    tiles_df = tiles_df.selectExpr(
        *keys, "_start", f"substring(_bytes, _start + 1, {_TILE_SIZE + k - 1}) AS _tile"
    )
    # Bind the tile to a lambda variable: referencing the column directly would copy the whole tile for every s-mer.
    hashes_body = f"transform(sequence(1, greatest(length(held) - {s - 1}, 1)), i -> hash(substring(held, i, {s})))"
    smer_hashes = f"transform(array(_tile), held -> {hashes_body})[0]"
    positions = f"sequence(if(_start = 0, {_FIRST_TILE_POSITION}, 0), greatest(length(_tile) - {k}, {_FIRST_TILE_POSITION}))"
    kmers_df = tiles_df.selectExpr("*", f"{smer_hashes} AS _inner").selectExpr(
        "*", f"explode({positions}) AS _at"
    )
    min_edge_hash = f"least(_inner[_at], _inner[_at + {last_offset}])"
    interior_hashes = [
        f"_inner[_at + {offset}]"
        for offset in range(1, min(last_offset, _QUICK_CHECKS + 1))
    ]
    is_closed = " AND ".join(
        f"{min_edge_hash} <= {other_hash}"
        for other_hash in [
            *interior_hashes,
            f"array_min(slice(_inner, _at + 1, {last_offset}))",
        ]
    )
    syncmers_df = kmers_df.filter(
        f"if(_at = {_FIRST_TILE_POSITION}, true, {is_closed})"
    )
    anchor_hash = f"xxhash64(if(_at = {_FIRST_TILE_POSITION}, _tile, substring(_tile, _at + 1, {k})))"
    return syncmers_df.selectExpr(
        *keys, "_start + _at AS position", f"{anchor_hash} AS anchor"
    )


def extract_closed_syncmers(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",), shape: Syncmers = Syncmers()
) -> DataFrame:
    """Explode each input row into one row per syncmer: the ``keys``, byte ``position`` and 64-bit ``anchor`` hash."""
    return _anchor_rows(docs_df, keys, shape).filter(
        col("position") != _FIRST_TILE_POSITION
    )


def fingerprint_documents(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",), shape: Syncmers = Syncmers()
) -> DataFrame:
    """Return each document's ``keys``, its 32-bit ``anchors`` in text order, and their byte ``positions``.

    Input already partitioned by a subset of the keys needs no shuffle; otherwise only anchors are shuffled.

    Texts are never truncated. A text too short to contain a syncmer is hashed as a single anchor at
    position -1; null text is treated as empty. If s-mers tie for the lowest hash, one at an edge suffices.
    Null keys are allowed. Rows with the same keys and text are deduplicated, while different texts with
    the same keys get one row each. Empty input gives empty output. Other columns are ignored.
    """
    packed_anchors = expr(
        "sort_array(collect_set(shiftleft(bigint(position), 32) | shiftrightunsigned(anchor, 32)))"
    )
    hashed_df = docs_df.withColumn("_text_hash", xxhash64(text_or_empty()))
    group_keys = [*keys, "_text_hash"]
    packed_df = (
        _anchor_rows(hashed_df, group_keys, shape)
        .groupBy(*group_keys)
        .agg(packed_anchors.alias("_packed"))
    )
    packed_df = packed_df.withColumn(
        "_packed", expr("slice(_packed, least(size(_packed), 2), size(_packed))")
    )
    return packed_df.selectExpr(
        *keys,
        "transform(_packed, entry -> int(shiftright(shiftleft(entry, 32), 32))) AS anchors",
        "transform(_packed, entry -> int(shiftright(entry, 32))) AS positions",
    )


def fingerprint_to_string(anchors: Column | str) -> Column:
    """Format a fingerprint as a space-separated string of its anchors, in order."""
    return array_join(as_column(anchors).cast("array<string>"), " ")


def jaccard_similarity(anchors: Column | str, other_anchors: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors, from 0 to 1."""
    return size(array_intersect(anchors, other_anchors)) / size(
        array_union(anchors, other_anchors)
    )


def find_shared_passages(
    pairs_df: DataFrame, fingerprints_df: DataFrame, shape: Syncmers = Syncmers()
) -> DataFrame:
    """Find the passages shared by each (``doc_id``, ``other_id``) pair, using only their fingerprints.

    Shared anchors with the same relative offset between the two texts form a passage, reported as ``start``
    and ``end`` bytes, ``other_start`` and ``n_anchors``. If an anchor repeats in the other text, only its
    first occurrence is used, which keeps the cost linear.
    """
    pairs_df, pair_keys = pairs_df.select("doc_id", "other_id").distinct(), [
        "doc_id",
        "other_id",
    ]

    def explode_anchors(id_col: str) -> DataFrame:
        zipped_df = fingerprints_df.select(
            col("doc_id").alias(id_col), arrays_zip("anchors", "positions").alias("all")
        )
        anchors_df = skew_join(pairs_df, zipped_df, id_col).select(
            *pair_keys, inline("all").alias("anchor", "position")
        )
        return anchors_df.filter(col("position") != _FIRST_TILE_POSITION)

    other_anchors_df = (
        explode_anchors("other_id")
        .groupBy(*pair_keys, "anchor")
        .agg(F.min("position").alias("other"))
    )
    shared_anchors_df = explode_anchors("doc_id").join(
        other_anchors_df, [*pair_keys, "anchor"]
    )
    passages_df = shared_anchors_df.groupBy(
        *pair_keys, expr("other - position AS shift")
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + shape.k).alias("end"),
        F.min("other").alias("other_start"),
        count("*").alias("n_anchors"),
    )
    return passages_df.drop("shift")
