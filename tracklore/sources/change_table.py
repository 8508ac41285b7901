"""A merge-on-read table that appends changed rows, so write cost scales with the batch size."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from tracklore.operators.joins import skew_join
from tracklore.operators.literals import empty_table
from tracklore.operators.ordering import Order, keep_first
from tracklore.storage.files import Location
from tracklore.storage.versions import get_current_version, publish_version

_PART_NAME_PATTERN = re.compile(r"(?P<last>\d{20})-(?P<tier>\d\d)-(?P<first>\d{20})")

_BUCKET, _BUCKETS = "_bucket", 16_384
# A longer IN list prunes little data and is slow to plan. Omitting the filter does not change results.
_MAX_FILTER_BUCKETS = 1_024
# Small row groups and pages let predicate pushdown skip most of a file that is sorted by bucket.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.row.count.limit": 1_000,
}


class _Part(NamedTuple):
    """A directory of changes from batches ``first`` to ``last``, compacted ``tier`` times."""

    last: int
    tier: int
    first: int
    path: str


class ChangeTable:
    """A table of changed rows, stored as one Parquet directory (part) per batch.

    The current row for each key is the first when ordered by ``precedence``.

    Compaction is tiered: once ``compact_every`` parts accumulate in a tier, they are merged into one
    part in the next tier. This keeps write amplification logarithmic and the number of parts to read
    small. If ``lookup_by`` is set, rows are sorted by a hash bucket of those columns so that ``lookup``
    can skip irrelevant data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Order,
        compact_every: int = 16,
        lookup_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.schema = schema
        self.keys = keys
        self.precedence = precedence
        self.compact_every = compact_every
        self.lookup_by = list(lookup_by)

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded by compaction, newest first."""
        parts = []
        for match in filter(
            None, map(_PART_NAME_PATTERN.fullmatch, reversed(self.folder.names()))
        ):
            last_batch, tier, first_batch = map(int, match.groups())
            if (not parts or last_batch < parts[-1].first) and (
                path := get_current_version(self.folder / match[0])
            ):
                parts.append(_Part(last_batch, tier, first_batch, path))
        return parts

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.lookup_by), lit(_BUCKETS)).alias(_BUCKET)

    def _write(
        self, df: DataFrame, last_batch: int, tier: int, first_batch: int
    ) -> _Part:
        df = df.selectExpr(*self.schema.names)
        options = {}
        if self.lookup_by:
            df = (
                df.select("*", self._bucket())
                .hint("rebalance", _BUCKET)
                .sortWithinPartitions(_BUCKET)
            )
            options = _FINE_GRAINED_PARQUET_OPTIONS
        part_dir = self.folder / f"{last_batch:020d}-{tier:02d}-{first_batch:020d}"
        return _Part(
            last_batch,
            tier,
            first_batch,
            publish_version(part_dir, df.write.options(**options).parquet),
        )

    def _rows_of(self, parts: Sequence[_Part]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(_BUCKET, IntegerType())])
        if not parts:
            return empty_table(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(
            *[part.path for part in parts]
        )

    def _compact(self, parts: list[_Part]) -> None:
        while (
            len(newest := parts[: self.compact_every]) == self.compact_every
            and newest[0].tier >= newest[-1].tier
        ):
            df = keep_first(self._rows_of(newest), self.keys, self.precedence)
            parts[: self.compact_every] = [
                self._write(df, newest[0].last, newest[0].tier + 1, newest[-1].first)
            ]

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        parts = self._live_parts()
        return parts[0].last if parts else None

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of changed rows and return them. Batch IDs must increase or repeat the last ID.

        Only earlier batches are compacted, so rows superseded by this batch remain readable while it
        is being processed.
        """
        parts = self._live_parts()
        if parts and parts[0].last < batch_id:
            self._compact(parts)
        return self._rows_of([self._write(changes_df, batch_id, 0, batch_id)]).drop(
            _BUCKET
        )

    def stored_rows(self) -> DataFrame:
        """Return all stored rows, including superseded ones. Unlike ``read``, this needs no shuffle."""
        return self._rows_of(self._live_parts()).drop(_BUCKET)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows matching ``keys_df`` on ``lookup_by``. Small lookups read only their buckets."""
        buckets = keys_df.agg(collect_set(self._bucket())).first()[0]
        candidates = self._rows_of(self._live_parts())
        if len(buckets) <= _MAX_FILTER_BUCKETS:
            candidates = candidates.filter(
                f"{_BUCKET} IN ({', '.join(map(str, buckets or [-1]))})"
            )
        return skew_join(
            candidates.drop(_BUCKET),
            keys_df.select(*self.lookup_by),
            self.lookup_by,
            "left_semi",
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return keep_first(self.stored_rows(), self.keys, self.precedence)
