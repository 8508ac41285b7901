"""Temperature-based source mixing: flatten the token distribution across sources, then sample to a token budget.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional
to size). Its documents are hashed into blocks, the blocks are reshuffled each epoch, and the
resulting stream is truncated when the source's token quota is reached.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tracklore.llm.execution import broadcast_if_small, store, text_or_empty
from tracklore.operators.cleaning import unique_column_name
from tracklore.operators.joins import skew_join

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixingTarget:
    """Constraints and sampling settings for a mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    No source is read more than ``max_epochs`` times; this limit takes precedence over ``entropy``.
    ``budget`` is the number of tokens to sample and defaults to the total in the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget is not None and self.budget <= 0)
        ):
            raise ValueError(
                "The entropy must lie between 0 and 1; epochs and budget must be positive"
            )


def _bisect(predicate: Callable[[float], bool], sure: float, wished: float) -> float:
    """Find the value closest to ``wished`` that satisfies a monotonic predicate known to be true at ``sure``."""
    if predicate(wished):
        return wished
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (sure + wished) / 2
        sure, wished = (midpoint, wished) if predicate(midpoint) else (sure, midpoint)
    return sure


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixingTarget
) -> float:
    """Choose the mixing exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    total_tokens = sizes @ source_counts
    budget = target.budget or total_tokens
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget:.0f} tokens cannot be drawn from {total_tokens:.0f} in {target.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_min_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target.entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= target.max_epochs

    return _bisect(
        is_within_max_epochs,
        sure=1.0,
        wished=_bisect(meets_min_entropy, sure=0.0, wished=1.0),
    )


def _compute_quotas(records: DataFrame, target: MixingTarget) -> DataFrame:
    """Compute the size, weight, token quota and block count of each source that has tokens."""
    # Using sqrt(n) blocks for n documents keeps both the block count and the block size small.
    totals = records.groupBy("origin").agg(
        F.sum("n_tokens").alias("size"), ceil(sqrt(count("*"))).alias("blocks")
    )
    totals = store(totals.filter("size > 0"))
    # Safe to collect for any number of sources: n tokens produce fewer than sqrt(2n) distinct sizes.
    sizes, source_counts = (
        np.array(sorted(totals.groupBy("size").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent = choose_exponent(sizes, source_counts, target) if len(sizes) else 1.0
    weight = F.pow("size", exponent) / float(sizes**exponent @ source_counts)
    quota = F.round(weight * float(target.budget or sizes @ source_counts)).cast("long")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    ).filter("quota > 0")


def _exclusive_running_total(
    value_col: str, partition_by: list[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def plan_mixture(
    docs: DataFrame, target: MixingTarget = MixingTarget(), tokens: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled, without the text.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``exponent``, the source's ``weight``, the
    zero-based ``epoch``, ``block``, and a ``position`` between 0 and 1. When sorted by position, every
    contiguous range follows the target weights. Each source meets its quota to within half a document.
    ``tokens`` gives a document's token count and defaults to its word count, with no limit on text length.

    Null and empty texts count as zero tokens and are sampled with their block, but sources with no
    tokens are excluded. A null source or id is treated like any other value. Rows with the same source
    and id are merged into one document, and their token counts are summed. Ordering ties go to the
    lower id. Empty input gives an empty plan. Other columns are ignored.
    """
    tokens = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if tokens is None
        else coalesce(tokens, lit(0))
    )
    # Wrap the source in a struct to make it a null-safe join key.
    records = docs.select(
        struct("source").alias("origin"), "doc_id", tokens.alias("n_tokens")
    )
    records = store(
        records.groupBy("origin", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    )

    def seeded_hash(salt: str, *columns: str) -> Column:
        return xxhash64(lit(target.seed), lit(salt), *columns)

    bucketed = skew_join(records, _compute_quotas(records, target), "origin")
    bucketed = bucketed.withColumn(
        "block", pmod(seeded_hash("deal", "doc_id"), col("blocks"))
    )
    blocks = bucketed.groupBy("origin", "block", "size", "quota").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epoch_blocks = blocks.withColumn(
        "epoch", explode(expr("sequence(0, int((quota - 1) div size))"))
    )
    offset_in_epoch = _exclusive_running_total(
        "tokens",
        ["origin", "epoch"],
        seeded_hash("visit", "origin", "epoch", "block"),
        "block",
    )
    epoch_blocks = epoch_blocks.withColumn(
        "start", col("epoch") * col("size") + offset_in_epoch
    ).filter("start <= quota")

    offset_in_block = _exclusive_running_total(
        "n_tokens", ["origin", "block"], seeded_hash("order", "doc_id"), "doc_id"
    )
    block_starts = epoch_blocks.select("origin", "block", "epoch", "start")
    sampled = bucketed.withColumn("offset", offset_in_block).join(
        block_starts, ["origin", "block"]
    )
    sampled = sampled.withColumn(
        "position", expr("(start + offset + n_tokens / 2) / quota")
    ).filter("position <= 1")
    return sampled.select(
        "doc_id",
        "origin.source",
        "n_tokens",
        "exponent",
        "weight",
        "epoch",
        "block",
        "position",
    )


def mix_sources(
    docs: DataFrame, target: MixingTarget = MixingTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once for every time ``plan_mixture`` samples it."""
    key_col = unique_column_name(docs, "document")
    count_col = unique_column_name(docs, "draws")
    join_key = struct(xxhash64("source").alias("source"), "doc_id")
    sample_counts = (
        plan_mixture(docs, target, tokens)
        .groupBy(join_key.alias(key_col))
        .agg(count("*").alias(count_col))
    )
    sampled = skew_join(
        docs.withColumn(key_col, join_key),
        broadcast_if_small(store(sample_counts)),
        key_col,
    )
    return sampled.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        key_col, count_col
    )
