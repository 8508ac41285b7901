"""Map words to the codes and root keys used by the n-gram model.

A frequent word is encoded as its rank, which compresses well, and any other word as a hash. The upper
32 bits of a root key determine its shard, and the lowest bit flags whether the word is frequent.
"""

import numpy as np

from tracklore.llm.kernels.arrays import HashTable, mix64

ROOT_KEYS, CODES = 2**62, 2**32
END_TOKEN_HASH = np.uint64(0)
_LOW_BITS = 30


class Vocabulary:
    """Frequent words ordered by rank, with the total (``tokens``) and distinct (``types``) word counts.

    The top ``split_words`` words are salted across several roots. ``end`` is the code of the end token.
    """

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        num_tokens: int,
        num_types: int,
        root_tokens: int,
    ):
        self.tokens = num_tokens
        self.types = num_types
        self._size = len(words)
        self._ranks = HashTable(words, np.arange(len(words)))
        # The last entry of each array is the default for all rare words.
        self._counts = np.append(counts, 0)
        self._roots = np.maximum(-(-self._counts // root_tokens), 1).astype(np.uint64)
        self.split_words, self.end = (
            np.count_nonzero(self._roots > 1),
            self.codes(np.array([END_TOKEN_HASH]))[0],
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given training counts."""
        return (counts + 1) / (self.tokens + self.types + 1)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the training count of each frequent word, or 0 for any other word."""
        return self._counts[np.minimum(codes, self._size)]

    def codes(self, token_hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.lookup(token_hashes)
        hash_buckets = (token_hashes % np.uint64(CODES - self._size)).view(np.int64)
        return np.where(ranks != HashTable.MISSING, ranks, self._size + hash_buckets)

    def codes_of(self, roots: np.ndarray) -> np.ndarray:
        return np.where(roots & 1, (roots & 2**_LOW_BITS - 1) >> 1, roots >> _LOW_BITS)

    def roots(
        self,
        codes: np.ndarray,
        neighbor_codes: np.ndarray,
        hashes: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return each word's root key, salted by its neighbor. ``hashes`` disambiguates rare words whose codes collide."""
        salts = (
            mix64(neighbor_codes.view(np.uint64))
            % self._roots[np.minimum(codes, self._size)]
        )
        shard_keys = (
            mix64(salts << np.uint64(32) | codes.view(np.uint64)) >> np.uint64(32)
        ).view(np.int64)
        rare_roots = codes << _LOW_BITS | hashes & 2**_LOW_BITS - 2
        return np.where(
            codes < self._size, shard_keys << _LOW_BITS | codes << 1 | 1, rare_roots
        )

    def trigrams(
        self, token_hashes: np.ndarray, by_context: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the root key, earlier word code and last word code of the trigram ending at each token.

        The end token of one text serves as the context for the next. The root of a split word is salted
        by the following word, or by the preceding word if ``by_context`` is set.
        """
        codes = self.codes(token_hashes)
        middle_hashes = np.roll(token_hashes, 1)
        middle_codes = np.roll(codes, 1)
        earlier_codes = np.where(
            middle_hashes == END_TOKEN_HASH, middle_codes, np.roll(middle_codes, 1)
        )
        high_bits = (middle_hashes >> np.uint64(32)).view(np.int64)
        return (
            self.roots(middle_codes, earlier_codes if by_context else codes, high_bits),
            earlier_codes,
            codes,
        )
