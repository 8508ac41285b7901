"""Near-duplicate document clustering using an inverted-index join on MinHash coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its (coordinate, value) pairs and apply prefix filtering: two documents
   that collide in enough coordinates must collide in one of their rarest few, the prefix. Long
   posting lists outside the prefix are skipped; their collisions are counted from the signatures.
3. Compare each prefix posting list with its leader (its most central document). This connects a
   cluster of near duplicates of any size with one comparison per member.
4. Run a tiled self-join on the remaining postings, skipping pairs that are already connected.
   A shingle bitmap filter with no false negatives prunes the many pairs just below the threshold.

Every edge is verified against the two full shingle sets. Shingles are stored as 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from tracklore.llm.execution import MEGABYTE, broadcast_if_small, map_text_chunks, store
from tracklore.llm.kernels import minhash
from tracklore.llm.postings import tiled_self_join
from tracklore.operators.graphs import connected_components
from tracklore.operators.joins import skew_join
from tracklore.operators.ordering import keep_first

_CHUNK_BYTES = MEGABYTE // 2
# Processing one posting in a leader pass costs about as much as this many comparisons in the tiled join.
_COMPARISONS_PER_POSTING = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The false negative probability is at most ``miss_rate`` for a pair
    exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.coordinates <= 0
            or self.coordinates % 64
        ):
            raise ValueError(
                "Needed are a positive shingle size, a threshold in (0, 1] and coordinates in 64s"
            )
        if self.least_collisions < 1:
            raise ValueError(
                "This threshold needs more coordinates to keep to the miss rate"
            )

    @property
    def least_collisions(self) -> int:
        """The number of matching coordinates required, set as high as ``miss_rate`` allows."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def collide(self, one: str, other: str) -> Column:
        """Check whether two profiles' sketches match in enough coordinates. Sketches never undercount matches."""
        mismatch_masks = []
        for first_plane in range(
            0, self.coordinates // 64 * minhash.SKETCH_BITS, minhash.SKETCH_BITS
        ):
            planes = range(first_plane, first_plane + minhash.SKETCH_BITS)
            mismatch_masks.append(
                " | ".join(
                    f"({one}.sketch.w{plane} ^ {other}.sketch.w{plane})"
                    for plane in planes
                )
            )
        mismatch_count = " + ".join(f"bit_count({mask})" for mask in mismatch_masks)
        return expr(
            f"{self.coordinates} - ({mismatch_count}) >= {self.least_collisions}"
        )

    def allows(self, symmetric_diff_size: str, one: str, other: str) -> Column:
        """Check whether two profiles meet the Jaccard threshold, given the size of their symmetric difference."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return expr(
            f"({symmetric_diff_size}) * {denominator + numerator}L <= ({one}.size + {other}.size) * {denominator - numerator}L"
        )


def _build_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return the prefix (rarest shared tokens) and centrality of each document with enough shared tokens."""
    postings = signatures.select("doc_id", explode("signature").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_postings = skew_join(postings, shared_tokens.hint("shuffle_hash"), "token")
    tokens_by_frequency = sort_array(collect_set(struct("frequency", "token")))["token"]
    doc_tokens = shared_postings.groupBy("doc_id").agg(
        tokens_by_frequency.alias("tokens"), F.sum("frequency").alias("centrality")
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_collisions + 1)
    return doc_tokens.filter(size("tokens") >= min_collisions).select(
        "doc_id", "centrality", prefix.alias("prefix")
    )


def _confirmed(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``entry``, ``other``) pairs that pass the sketch filter and the exact Jaccard check."""
    pairs = (
        candidates.select("entry", "other")
        .distinct()
        .selectExpr("*", "entry.doc_id AS src", "other.doc_id AS dst")
    )
    # Join the leader's shingles last, when its many pairs are large enough to be detected as skew and split.
    pairs = skew_join(
        pairs,
        profiles.selectExpr("doc_id AS src", "struct(shingles, size, sketch) AS a"),
        "src",
    )
    pairs = skew_join(
        pairs,
        profiles.selectExpr("doc_id AS dst", "struct(shingles, size, sketch) AS b"),
        "dst",
    )
    is_similar = similarity.allows(
        "a.size + b.size - 2L * size(array_intersect(a.shingles, b.shingles))", "a", "b"
    )
    return pairs.filter(similarity.collide("a", "b") & is_similar).drop("a", "b")


def _label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in the edges with the lowest id in its connected component as ``label``."""
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return connected_components(nodes, edges).selectExpr(
        "node AS doc_id", "group_id AS label"
    )


def _find_unresolved_posting_lists(postings: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge each label into its most central matching leader's, and return the lists that still have multiple labels.

    Documents with the same label are known to be connected. ``settled`` marks a list's most frequent label.
    """
    label_updates = store(
        edges.groupBy("entry.label").agg(F.max("other")["label"].alias("moved"))
    )
    entry = col("entry").withField("label", coalesce("moved", "label")).alias("entry")
    relabelled = skew_join(
        postings.select("*", "entry.label"),
        broadcast_if_small(label_updates),
        "label",
        "left",
    )
    relabelled = relabelled.select("token", entry)
    label_counts = relabelled.groupBy("token", "entry.label").count()
    list_stats = label_counts.groupBy("token").agg(
        F.sum("count").alias("size"), F.max(struct("count", "label")).alias("top")
    )
    unresolved = skew_join(relabelled, list_stats.filter("top.count < size"), "token")
    return unresolved.selectExpr(
        "token", "entry", "size", "entry.label = top.label AS settled"
    )


def _find_remaining_candidate_pairs(
    postings: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs with different labels that pass all filters, emitting each only for its lowest shared token."""
    sorted_postings = sort_array(collect_list(struct("token", "settled")))
    doc_postings = postings.groupBy("entry.doc_id", "entry.label").agg(
        sorted_postings.alias("own")
    )
    with_profiles = doc_postings.join(profiles.drop("shingles"), "doc_id").select(
        "*", inline("own")
    )
    entry = struct(
        "doc_id",
        "label",
        "settled",
        "size",
        "sketch",
        "bitmap",
        col("own.token").alias("tokens"),
    )
    postings = store(with_profiles.select("token", entry.alias("entry")))
    hamming_distance = " + ".join(
        f"bit_count(entry.bitmap.w{i} ^ other.bitmap.w{i})"
        for i in range(minhash.BITMAP_WORDS)
    )
    is_candidate = (
        expr(
            "entry.label != other.label AND (other.settled OR entry.doc_id > other.doc_id)"
        )
        & similarity.collide("entry", "other")
        & similarity.allows(hamming_distance, "entry", "other")
        & expr("token = array_min(array_intersect(entry.tokens, other.tokens))")
    )
    candidates = tiled_self_join(
        postings.filter("NOT entry.settled"), postings, is_candidate
    )
    return candidates.select(
        struct("entry.doc_id").alias("entry"), struct("other.doc_id").alias("other")
    )


def _find_spanning_edges(
    prefixes: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that give the same components as comparing all pairs within each prefix posting list."""
    postings = prefixes.selectExpr(
        "explode(prefix) AS token",
        "struct(centrality, doc_id, doc_id AS label) AS entry",
        "false AS settled",
    )
    pass_cost = _COMPARISONS_PER_POSTING * postings.count()
    comparisons = math.inf
    edge_dfs = []
    while True:
        leaders = store(
            postings.filter("NOT settled")
            .groupBy("token")
            .agg(F.max("entry").alias("other"))
        )
        # This pass compares each leader with its whole posting list, so the leader can be dropped from it.
        followers = skew_join(postings, leaders, "token").filter("entry != other")
        edge_dfs.append(
            store(
                _confirmed(
                    followers.filter("entry.label != other.label"), profiles, similarity
                )
            )
        )
        postings = store(_find_unresolved_posting_lists(followers, edge_dfs[-1]))
        prev_comparisons = comparisons
        comparisons = postings.filter("NOT settled").agg(F.sum("size")).first()[0] or 0
        # Iterate only while a pass saves more comparisons than it costs.
        if comparisons <= pass_cost or prev_comparisons - comparisons <= pass_cost:
            break
    edge_dfs.append(
        store(
            _confirmed(
                _find_remaining_candidate_pairs(postings, profiles, similarity),
                profiles,
                similarity,
            )
        )
    )
    return reduce(DataFrame.union, (edges.select("src", "dst") for edges in edge_dfs))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the lowest id in the document's connected component, and ``kept`` is true
    for the document with that id.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text shorter
    than the shingle size forms a single shingle. Null texts and texts without words match nothing.
    Rows with a null id also match nothing; they get a null component and are kept. Rows that share
    an id are treated as one document with the matches of all its texts, and each gets an output
    row. Empty input gives empty output. Other columns are ignored.
    """

    def apply_kernel(
        df: DataFrame, kernel: Callable[..., pa.Array], result_type: str
    ) -> DataFrame:
        compute = partial(
            kernel, width=similarity.shingle_words, coordinates=similarity.coordinates
        )
        results = df.select(
            "doc_id",
            map_text_chunks(
                docs.sparkSession, compute, result_type, _CHUNK_BYTES
            ).alias("result"),
        )
        return store(results.select("doc_id", "result.*"))

    signatures = apply_kernel(docs, minhash.signatures, minhash.SIGNATURE_TYPE)
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = valid_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    exact_duplicates = skew_join(
        valid_signatures, id_ranges.filter("first < last"), "digest"
    ).filter("doc_id != first")
    exact_duplicates = store(exact_duplicates.select("doc_id", "digest", "first"))
    deduplicated = valid_signatures.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )

    prefixes = store(_build_prefixes(deduplicated, similarity.least_collisions))
    candidate_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(prefixes.select("doc_id")), "doc_id", "left_semi"
    )
    profiles = apply_kernel(
        candidate_docs, minhash.profiles, minhash.profile_type(similarity.coordinates)
    )
    edges = _find_spanning_edges(prefixes, profiles, similarity).union(
        exact_duplicates.select("doc_id", "first")
    )

    labelled = skew_join(
        signatures.select("doc_id", "n_shingles"),
        _label_connected_components(edges),
        "doc_id",
        "left",
    )
    component_id = coalesce("label", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Rows that share an id are deduplicated to the first in text order. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = store(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = join_docs(flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_first(join_docs(repeated_ids, "left_semi"), ["doc_id"], ["text"])
    )
