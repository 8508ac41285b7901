"""Finds passages of benchmark items in documents, verbatim or slightly changed.

Windows of the items' sizes slide over every word of every document, and each gets a SimHash. A
multi-index returns all item fingerprints within a Hamming radius, and the exact weighted-shingle
similarity between the item and the best passage around the window decides, whatever its length. The
corpus is read once and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, sort_array

from tracklore.llm.execution import MEGABYTE, per_text, store, text_or_empty
from tracklore.llm.kernels.arrays import offsets_of
from tracklore.llm.kernels.simhash import HammingIndex, SlidingSimHash
from tracklore.llm.kernels.texts import bare_words, hash_runs, hash_strings
from tracklore.operators.cleaning import unused_name

_CHUNK_BYTES = MEGABYTE
_WINDOWS_AT_ONCE = 2**13
_MATCHES = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class Search:
    """What counts as a passage of an item, and how large one broadcast index may be.

    A passage matches if its shingles of ``shingle_words`` words have a weighted Jaccard similarity of
    ``threshold`` or more with the item's. A verbatim passage is always found, and a changed one if a
    fingerprint stays within ``radius`` of 64 bits. A benchmark beyond ``items_per_pass`` items or
    ``characters_per_pass`` characters is searched in several passes, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    items_per_pass: int = 10_000
    characters_per_pass: int = 4_000_000


def window_size(item_words: int) -> int:
    """The item's size cut to three binary digits, so that items within a fifth share their windows."""
    dropped = max(item_words.bit_length() - 3, 0)
    return item_words >> dropped << dropped


def _best_run(
    own: np.ndarray,
    own_weight: int,
    shingles: np.ndarray,
    weights: np.ndarray,
    longest: int,
) -> tuple[float, int, int]:
    """The similarity, start and end of the first run of up to ``longest`` shingles that is most like ``own``."""
    own = np.sort(own)
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    twins = np.arange(len(order)) - (
        np.searchsorted(own, ordered, "right") - np.searchsorted(own, ordered)
    )
    # A shingle that the item has m times is shared by the runs that start after its m-th earlier occurrence.
    shared_after = np.empty_like(order)
    shared_after[order] = np.where(
        twins >= np.searchsorted(ordered, ordered), order[np.maximum(twins, 0)], -1
    )
    # Any other start gains by moving one shingle to the left or to the right.
    starts = np.intersect1d(
        shared_after + 1, np.flatnonzero(shared_after < np.arange(len(order)))
    )
    best = -math.inf, 0, 0
    for start in starts.tolist():
        run = slice(start, start + longest)
        common = np.cumsum(weights[run] * (shared_after[run] < start))
        similarities = common / (own_weight + np.cumsum(weights[run]) - common)
        if similarities[last := int(similarities.argmax())] > best[0]:
            best = float(similarities[last]), start, start + last + 1
    return best


class _HashedWords:
    """The words of several texts as hashes and byte lengths."""

    def __init__(self, texts: pa.Array):
        words = bare_words(texts)
        self.hashes = hash_strings(words.tokens)
        self.offsets = words.offsets
        self._lengths = pc.binary_length(words.tokens).to_numpy()

    def shingles(
        self, start: int, end: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and weights. A shingle weighs the bytes of its words, so runs of short, common words count little."""
        before = offsets_of(self._lengths[start:end])
        return (
            hash_runs(self.hashes[start:end], width),
            before[width:] - before[:-width],
        )


class BenchmarkIndex:
    """The fingerprints of the first and the last window of each item, by window size."""

    def __init__(self, items: list[Row], search: Search):
        self._search = search
        self._ids = [item.item_id for item in items]
        self._items = _HashedWords(
            pa.array([item.text for item in items], pa.large_string())
        )
        windows = defaultdict(list)
        for item, words in enumerate(
            np.split(self._items.hashes, self._items.offsets[1:-1])
        ):
            if size := window_size(len(words)):
                fingerprints = SlidingSimHash(words, size).windows(size)
                windows[size] += [
                    (fingerprints[start], item, start)
                    for start in {0, len(words) - size}
                ]
        self._sizes = {}
        for size, entries in windows.items():
            fingerprints, owners, starts = map(np.array, zip(*entries))
            self._sizes[size] = (
                HammingIndex(fingerprints, search.radius),
                owners,
                starts,
            )

    def _candidates(self, texts: _HashedWords) -> set[tuple[int, int, int]]:
        """The text, the item and the word where the item would start, for each window near an item's.

        A text that is shorter than the windows is one window itself.
        """
        found = set()
        longest = max(self._sizes, default=1)
        lengths = np.diff(texts.offsets)
        for first in range(0, len(texts.hashes), _WINDOWS_AT_ONCE):
            sliding = SlidingSimHash(
                texts.hashes[first : first + _WINDOWS_AT_ONCE + longest - 1], longest
            )
            short = np.arange(
                *np.searchsorted(texts.offsets[:-1], [first, first + _WINDOWS_AT_ONCE])
            )
            short = short[(lengths[short] > 1) & (lengths[short] < longest)]
            whole = sliding.spans(texts.offsets[short] - first, lengths[short])
            places = np.append(
                texts.offsets[short], first + np.arange(_WINDOWS_AT_ONCE)
            )
            for size, (index, owners, starts) in self._sizes.items():
                hits, stored = index.search(
                    np.append(whole, sliding.windows(size)[:_WINDOWS_AT_ONCE])
                )
                windows = places[hits]
                rows = np.searchsorted(texts.offsets, windows, "right") - 1
                within = (hits < len(short)) == (
                    windows + size > texts.offsets[rows + 1]
                )
                found.update(
                    zip(
                        *(
                            part[within].tolist()
                            for part in (rows, owners[stored], windows - starts[stored])
                        )
                    )
                )
        return found

    def _passages(
        self, item: int, texts: _HashedWords, row: int, starts: list[int]
    ) -> Iterator[tuple]:
        """The best passage around each cluster of an item's sorted candidates in a text, if it matches."""
        first, last = self._items.offsets[item : item + 2].tolist()
        item_words = last - first
        threshold = self._search.threshold
        width = min(self._search.shingle_words, item_words)
        own, weights = self._items.shingles(first, last, width)
        first, last = texts.offsets[row : row + 2].tolist()
        # A passage of more words outweighs the item too far to match, even at one byte a word.
        reach = (
            math.ceil(weights.sum() / (threshold * width)) + width
            if threshold > 0
            else last - first
        )
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 2 * reach) + 1
        ):
            left = max(int(cluster[0]) - reach, first)
            right = min(int(cluster[-1]) + item_words + reach, last)
            similarity, start, end = _best_run(
                own, weights.sum(), *texts.shingles(left, right, width), reach
            )
            if similarity >= threshold:
                yield self._ids[
                    item
                ], left + start - first, end - start + width - 1, similarity

    def __call__(self, chunk: pa.Array) -> pa.Array:
        """For each text, the best passage of every item that matches."""
        texts = _HashedWords(chunk)
        best = [[] for _ in range(len(chunk))]
        for (row, item), candidates in groupby(
            sorted(self._candidates(texts)), itemgetter(0, 1)
        ):
            if passages := list(
                self._passages(item, texts, row, [start for _, _, start in candidates])
            ):
                best[row].append(max(passages, key=itemgetter(-1)))
        return pa.array(best, pa.list_(_MATCH))


def _parts(benchmark: DataFrame, search: Search) -> Iterator[list[Row]]:
    """The distinct items in parts of bounded size; there is always at least one part."""
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    part, characters = [], 0
    for item in items.repartition(
        items.count() // search.items_per_pass + 1
    ).toLocalIterator():
        if (
            len(part) >= search.items_per_pass
            or characters >= search.characters_per_pass
        ):
            yield part
            part, characters = [], 0
        part.append(item)
        characters += len(item.text)
    yield part


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, search: Search, name: str
) -> DataFrame:
    for number, items in enumerate(_parts(benchmark, search)):
        found = per_text(
            docs.sparkSession, BenchmarkIndex(items, search), _MATCHES, _CHUNK_BYTES
        )
        docs = (
            store(docs).withColumn(name, concat(name, found))
            if number
            else docs.withColumn(name, found)
        )
    return docs.withColumn(name, sort_array(name))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Add ``matches``, the best passage of each item found in the text, and the flag ``contaminated``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case, punctuation and spacing are
    ignored. A match gives the item, the passage's ``first_word`` from 0, its ``n_words`` and its
    ``similarity``; of equally good passages the first is named.

    Texts of any length are searched whole. Null and empty texts match nothing, on either side, and
    so does an empty benchmark. Repeated items count once, and a null item id is reported as it is.
    Every row is judged by itself, also a repeated one or one without an id. An empty table stays
    empty. Columns named like the two results are replaced and all others kept.
    """
    return _with_matches(docs, benchmark, search, "matches").withColumn(
        "contaminated", F.size("matches") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, with their columns unchanged."""
    matches = unused_name(docs, "matches")
    return (
        _with_matches(docs, benchmark, search, matches)
        .filter(F.size(matches) == 0)
        .drop(matches)
    )
