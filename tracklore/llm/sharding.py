"""Weighted rendezvous hashing: stable sharding that moves few records when shards are added or removed.

Each (key, shard) pair gets a hash score scaled by the shard's weight, and the key is assigned to
the highest-scoring shard. Scores are independent of other shards, so adding a shard only moves
records into it, and lowering a shard's weight, even to zero, only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    lit,
    log,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tracklore.functions.text import as_column, sql_name
from tracklore.llm.execution import get_shuffle_partitions
from tracklore.operators.cleaning import unique_column_name

_FRACTION_BITS = 52


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into ``weights``. Keys are cast to string, so 7 and "7" share a shard."""
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all zero")
    key_str = as_column(key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_value = shiftrightunsigned(xxhash64(key_str, shard), 64 - _FRACTION_BITS)
        return struct(
            (weight / -log((hash_value + 0.5) / 2**_FRACTION_BITS)).alias("bid"),
            shard.alias("shard"),
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the ``identity`` columns (by default, all hashable columns), which
    shuffles each shard reproducibly. To avoid numbering a whole shard or hot key in one task, the
    hash is split into range buckets that are numbered independently, and a first pass over only
    those columns computes each bucket's offset. The input is read twice and must be deterministic.

    Records with a null key go to the same shard. Duplicate rows are kept and get adjacent slots.
    Text is passed through unchanged, whether null, empty or long. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    if identity is None:
        identity = [
            name
            for name, dtype in records.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    hash_col, bucket_col, offset_col = (
        unique_column_name(records, name) for name in ("draw", "part", "first_slot")
    )
    key_column = col(sql_name(key))
    bucket_bits = (4 * get_shuffle_partitions(records.sparkSession)).bit_length()
    sharded = records.withColumns(
        {
            "shard": shard_for_key(key_column, weights),
            hash_col: xxhash64(key_column, *map(sql_name, identity)),
        }
    )
    hash_range = shiftrightunsigned(hash_col, 64 - bucket_bits)
    sharded = sharded.withColumn(
        bucket_col, shiftleft(col("shard").cast("long"), bucket_bits) + hash_range
    )

    running_count = F.sum(count("*")).over(
        Window.partitionBy(shiftright(bucket_col, bucket_bits)).orderBy(bucket_col)
    )
    bucket_offsets = sharded.groupBy(bucket_col).agg(
        (running_count - count("*")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(hash_col, key_column.cast("string"))
    )
    numbered = sharded.withColumn("slot", row_number).join(bucket_offsets, bucket_col)
    return numbered.withColumn("slot", col(offset_col) + col("slot") - 1).drop(
        hash_col, bucket_col, offset_col
    )
