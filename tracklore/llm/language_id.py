"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own probability distribution over one fixed subword vocabulary. The likelihood
of a text is summed over all segmentations of its words using the forward algorithm, so no language
is favored by a particular tokenization. The probabilities are fitted by expectation-maximization
(EM), run as Spark jobs over the corpus word counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tracklore.llm.execution import (
    MEGABYTE,
    CachedBroadcast,
    map_text_chunks,
    store,
    text_or_empty,
)
from tracklore.llm.kernels.arrays import reduce_groups
from tracklore.llm.kernels.lattice import Lattice, PieceTrie
from tracklore.llm.kernels.texts import split_alphanumeric_words, iter_chunks
from tracklore.operators.cleaning import unique_column_name
from tracklore.operators.layout import repartition_by_keys

UNDETERMINED = "und"
# Limits the size of the broadcast model, which stores one value per (piece, language) pair.
MAX_LANGUAGES = 500

_CHUNK_BYTES = 8 * MEGABYTE
_LATTICE_BYTES = 2**16
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. ``log_probabilities`` has a row per piece and a column per language, sorted by name."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language, marginalized over all segmentations."""
        words = split_alphanumeric_words(texts)
        distinct_words, word_ids = words.distinct()
        lattices = (
            Lattice(self.trie, chunk)
            for chunk in iter_chunks(distinct_words, _LATTICE_BYTES)
        )
        chunk_scores = [
            lattice.log_likelihoods(self.log_probabilities) for lattice in lattices
        ]
        word_scores = np.concatenate([self.log_probabilities[:0], *chunk_scores])
        text_scores = [
            reduce_groups(np.add, column.astype(float)[word_ids], words.offsets)
            for column in word_scores.T
        ]
        return np.stack(text_scores, axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_likelihoods = self.log_likelihoods(texts)[has_letter]
            language_ids[has_letter] = log_likelihoods.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def read_pieces(model_path: str) -> list[bytes]:
    """Read the lowercased pieces of a SentencePiece model, excluding control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = model.is_control, model.is_unknown, model.is_byte
    piece_ids = (
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    )
    return [
        model.id_to_piece(piece_id)
        .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        .lower()
        .encode()
        for piece_id in piece_ids
    ]


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _word_counts(labeled_df: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                words, counts = (
                    split_alphanumeric_words(texts)
                    .tokens.cast(pa.string())
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "word": words,
                        "count": counts,
                    }
                )

    partial_counts_df = labeled_df.mapInArrow(
        count_words, "lang string, word string, count long"
    )
    return partial_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(
    word_counts_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    broadcast_model = CachedBroadcast(word_counts_df.sparkSession, model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.get()
        counts = np.zeros(local_model.log_probabilities.shape)
        for language, batch in _split_by_language(batches):
            language_id = local_model.languages.index(language)
            frequencies = batch["count"].to_numpy()
            log_probabilities = local_model.log_probabilities[:, language_id].astype(
                float
            )
            for words in iter_chunks(batch["word"], _LATTICE_BYTES):
                chunk_frequencies, frequencies = np.split(frequencies, [len(words)])
                counts[:, language_id] += Lattice(
                    local_model.trie, words
                ).expected_counts(log_probabilities, chunk_frequencies)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, count double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def train_language_model(
    docs_df: DataFrame, pieces: list[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. A language whose texts contain no words is omitted from the model.
    """
    labeled_df = docs_df.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    word_counts_df = store(
        repartition_by_keys(_word_counts(labeled_df.filter("lang IS NOT NULL")), "word")
    )
    languages = sorted(
        row.lang
        for row in word_counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    trie = PieceTrie(pieces)
    uniform_log_probs = np.full(
        (len(trie.pieces), len(languages)), -np.log(len(trie.pieces)), np.float32
    )
    model = LanguageModel(trie, languages, uniform_log_probs)
    for _ in range(iterations):
        counts = _expected_piece_counts(word_counts_df, model) + _PSEUDO_COUNT
        model = replace(
            model,
            log_probabilities=np.log(counts / counts.sum(axis=0)).astype(np.float32),
        )
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its probability.

    Texts that are null, empty or contain no letters get ``und`` and a score of 0, as do all texts if
    the model has no languages. Ties are broken alphabetically by language. Each row is classified
    from its text alone, regardless of length, including duplicate rows and rows without an ID. Empty
    input produces empty output. Existing ``lang_pred`` and ``score`` columns are overwritten, and all
    other columns are preserved.
    """
    temp_col = unique_column_name(docs_df, "prediction")
    prediction = map_text_chunks(
        docs_df.sparkSession,
        model.predict,
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
    output_cols = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    return (
        docs_df.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)
    )
