"""A corpus-wide trigram language model, stored as Elias-Fano tries in memory-mapped files.

The model grows with the corpus, so it is never broadcast. It is sharded by the middle word of each
trigram. Training groups trigrams first by context and then by their final bigram, after which one
task smooths and writes each shard. For scoring, each chunk of texts sends every shard one compressed
request containing its trigrams and receives one partial sum per text.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tracklore.llm.execution import (
    MEGABYTE,
    CachedBroadcast,
    get_shuffle_partitions,
    store,
    stored_briefly,
    text_or_empty,
)
from tracklore.llm.kernels.arrays import (
    sizes_to_offsets,
    reduce_groups,
    run_length_encode,
)
from tracklore.llm.kernels.ngram_trie import (
    COST_UNITS_PER_LOG10,
    Contexts,
    NgramTrie,
    KneserNeySmoothing,
    SplitWordCounts,
    Successors,
    Trigrams,
    probability_to_cost,
    shard_for_roots,
)
from tracklore.llm.kernels.packing import pack, unpack
from tracklore.llm.kernels.texts import iter_chunks, hash_strings, split_lowercase_words
from tracklore.llm.kernels.vocabulary import CODES, END_TOKEN_HASH, Vocabulary
from tracklore.storage.files import Location
from tracklore.storage.scratch import create_scratch_folder

_CHUNK_BYTES = 6 * MEGABYTE
_REQUEST_BATCH_BYTES = 3 * MEGABYTE
# Shards are built in at most this many waves, so only part of their input is duplicated on disk at a time.
_TASK_WAVES = 4
_MESSAGE_SCHEMA = "shard long, message binary"
# Marks messages that bypass the shards: a chunk's ids and local sums, or a shard's contribution to the corpus totals.
_HEADER_SHARD_ID = -1
_TEXT_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "cost": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how a model is sharded. They do not affect scores.

    Each shard is built from about ``shard_tokens`` tokens. Up to ``frequent_words`` words are broadcast
    with their counts; a rarer word's count is read from the shard that holds its root. A word with more
    than ``root_tokens`` occurrences is split across several roots, keyed by the next word, so no single
    shard holds every successor of a hot key like "the". Smoothing still uses the counts from all its roots.
    """

    shard_tokens: int = 1_000_000
    frequent_words: int = 2**18
    root_tokens: int = 100_000


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token appended to each text, and the offsets of the texts."""
    words = split_lowercase_words(texts)
    return np.insert(
        hash_strings(words.tokens), words.offsets[1:], END_TOKEN_HASH
    ), words.offsets + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the vocabulary, plus each shard's file and training token count.

    ``split_costs`` and ``start_cost`` are the backoff costs for each split word and for the start of a text.
    """

    vocabulary: Vocabulary
    files: list[str]
    loads: list[int]
    split_costs: np.ndarray
    start_cost: int


def _build_vocabulary(texts: DataFrame, layout: ShardingConfig) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], 2 * _CHUNK_BYTES):
                tokens, _ = _hash_tokens(chunk)
                yield pa.record_batch(
                    pc.value_counts(tokens.view(np.int64)).flatten(), ["word", "n"]
                )

    word_counts = store(
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Safe to collect: n tokens produce fewer than sqrt(2n) distinct counts.
    histogram = sorted(word_counts.groupBy("n").count().collect(), reverse=True)
    ranks = accumulate(num_words for _, num_words in histogram)
    max_rare_count = next(
        (n for (n, _), rank in zip(histogram, ranks) if rank > layout.frequent_words), 0
    )
    # Always keep the end token: rare-word counts are sent with contexts, and a bigram that ends a text is not a context.
    is_kept = (col("n") > max_rare_count) | (col("word") == int(END_TOKEN_HASH))
    frequent = (
        word_counts.filter(is_kept)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    num_tokens = sum(n * num_words for n, num_words in histogram)
    num_types = sum(num_words for _, num_words in histogram)
    word_hashes = frequent["word"].to_numpy().view(np.uint64)
    return Vocabulary(
        word_hashes, frequent["n"].to_numpy(), num_tokens, num_types, layout.root_tokens
    )


def _merge_trigram_counts(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Trigrams:
    """Sum the trigram counts in the messages, merging whenever enough are buffered."""
    parts = [Trigrams(*np.zeros((5, 0), np.int64))]
    num_buffered = 0
    for batch in batches:
        for message in batch["message"]:
            parts.append(Trigrams(*unpack(message.as_py())))
            num_buffered += len(parts[-1].words)
            if num_buffered > max(1.5 * shard_tokens, len(parts[0].words)):
                parts, num_buffered = [Trigrams.merged(parts)], 0
    return Trigrams.merged(parts)


def _partition_by_shard(
    roots: np.ndarray, num_shards: int, *columns: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Partition the columns by the shard of each row's root, yielding the partitions in shard order."""
    shard_ids = shard_for_roots(roots, num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise(
        sizes_to_offsets(np.bincount(shard_ids, minlength=num_shards))
    ):
        yield [column[order[start:end]] for column in columns]


def _build_context_messages(
    trigram_counts: Trigrams,
    vocabulary: Vocabulary,
    smoothing: KneserNeySmoothing,
    num_shards: int,
) -> Iterator[tuple[int, bytes]]:
    """Aggregate complete contexts, then route each trigram to its final bigram's shard and each context to its own."""
    context_keys, context_indices = np.unique(
        np.repeat(np.arange(len(trigram_counts.roots)), trigram_counts.sizes) * CODES
        + trigram_counts.earlier,
        return_inverse=True,
    )
    totals = np.bincount(context_indices, trigram_counts.tags).astype(np.int64)
    type_counts = np.bincount(context_indices)
    codes = vocabulary.codes_of(trigram_counts.roots)
    root_indices = context_keys // CODES
    costs = probability_to_cost(
        smoothing.weights(totals, type_counts, smoothing.trigram_discount)
    )
    rare_counts = np.where(
        trigram_counts.roots % 2,
        0,
        reduce_groups(
            np.add, trigram_counts.tags, sizes_to_offsets(trigram_counts.sizes)
        ),
    )
    columns = (
        context_keys & CODES - 1,
        codes[root_indices],
        costs,
        rare_counts[root_indices],
    )
    # Contexts and bigrams are the same word pairs, except for the start of a text and bigrams that end a text.
    is_start = codes[root_indices] == vocabulary.end
    contexts = Contexts(*(column[~is_start] for column in columns))
    middle_codes = np.repeat(codes, trigram_counts.sizes)
    split_word_sums = [
        np.bincount(
            words[words < vocabulary.split_words], minlength=vocabulary.split_words
        )
        for words in (
            middle_codes,
            contexts.firsts,
            middle_codes[trigram_counts.words == vocabulary.end],
        )
    ]
    yield _HEADER_SHARD_ID, pack(
        np.concatenate([*split_word_sums, [costs[is_start].sum()]])
    )

    roots = vocabulary.roots(
        middle_codes,
        trigram_counts.words,
        np.repeat(trigram_counts.roots, trigram_counts.sizes),
    )
    trigram_partitions = _partition_by_shard(
        roots,
        num_shards,
        roots,
        *trigram_counts[2:],
        totals[context_indices],
        type_counts[context_indices],
    )
    context_partitions = _partition_by_shard(
        vocabulary.roots(contexts.firsts, contexts.seconds), num_shards, *contexts
    )
    for shard, ((shard_roots, *shard_trigrams), shard_contexts) in enumerate(
        zip(trigram_partitions, context_partitions)
    ):
        if len(shard_roots) or len(shard_contexts[0]):
            yield shard, pack(
                *run_length_encode(shard_roots), *shard_trigrams, *shard_contexts
            )


def _aggregate_corpus_totals(messages: DataFrame) -> tuple[SplitWordCounts, int]:
    """Return the split-word totals across all shards and the backoff cost for the start of a text."""
    partial_sums = messages.filter(col("shard") == _HEADER_SHARD_ID).rdd.map(
        lambda row: unpack(row.message)[0]
    )
    sums = partial_sums.treeReduce(np.add)
    totals, successor_counts, end_counts = np.split(sums[:-1], 3)
    return SplitWordCounts(totals, successor_counts + (end_counts > 0)), int(sums[-1])


def _decode_context_messages(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Successors, Contexts]:
    """Decode and concatenate the messages that ``_build_context_messages`` produced for one shard."""
    num_successor_fields = len(Successors._fields)
    parts = [
        unpack(message.as_py()) for batch in batches for message in batch["message"]
    ]
    columns = list(
        map(
            np.concatenate,
            zip(
                np.zeros((num_successor_fields + len(Contexts._fields), 0), np.int64),
                *parts,
            ),
        )
    )
    return Successors(*columns[:num_successor_fields]), Contexts(
        *columns[num_successor_fields:]
    )


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    layout: ShardingConfig = ShardingConfig(),
    smoothing: KneserNeySmoothing = KneserNeySmoothing(),
) -> NgramModel:
    """Train a trigram model on the full texts and write its shards to new files in ``folder``.

    The folder must exist and be accessible to all executors. It defaults to a scratch folder that lasts
    for the application's lifetime. Texts are tokenized as in ``score_texts``, and tokens are identified by
    64-bit hashes. Duplicate rows are counted each time; empty input gives a model with no known words.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    folder = Location(
        spark, folder or create_scratch_folder(spark, "ngrams")
    ).qualified()
    vocabulary = _build_vocabulary(texts, layout)
    vocabulary_bc = CachedBroadcast(spark, vocabulary)
    num_shards = vocabulary.tokens // layout.shard_tokens + 1

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                tokens, _ = _hash_tokens(chunk)
                trigrams = vocabulary_bc.get().trigrams(tokens, by_context=True)
                trigram_counts = Trigrams.counted(
                    *trigrams, np.ones(len(tokens), np.int64)
                )
                messages = [
                    {"shard": shard, "message": pack(*part)}
                    for shard, part in trigram_counts.by_shard(num_shards)
                ]
                yield pa.RecordBatch.from_pylist(messages)

    def aggregate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = _build_context_messages(
            _merge_trigram_counts(batches, layout.shard_tokens),
            vocabulary_bc.get(),
            smoothing,
            num_shards,
        )
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "message": message} for shard, message in messages]
        )

    def build_shard(
        first_shard: int,
        split_counts_bc: CachedBroadcast,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard, (
            successors,
            contexts,
        ) = first_shard + TaskContext.get().partitionId(), _decode_context_messages(
            batches
        )
        # Each task attempt writes its own file, and only files from successful attempts are referenced.
        uri = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as file:
            NgramTrie.build(
                successors,
                contexts,
                split_counts_bc.get(),
                vocabulary_bc.get(),
                smoothing,
            ).write(file)
        yield pa.record_batch(
            {"shard": [shard], "file": [uri], "load": [int(successors.counts.sum())]}
        )

    counts, shard_rows = (
        texts.mapInArrow(count_trigrams, _MESSAGE_SCHEMA).repartitionById(
            num_shards, expr("int(shard)")
        ),
        [],
    )
    with stored_briefly(
        counts.mapInArrow(aggregate_contexts, _MESSAGE_SCHEMA)
    ) as messages:
        split_counts, start_cost = _aggregate_corpus_totals(messages)
        split_counts_bc = CachedBroadcast(spark, split_counts)
        wave_size = max(
            -(-num_shards // _TASK_WAVES), spark.sparkContext.defaultParallelism
        )
        for start, end in pairwise([*range(0, num_shards, wave_size), num_shards]):
            wave = messages.filter(col("shard").between(start, end - 1))
            wave = wave.repartitionById(end - start, (col("shard") - start).cast("int"))
            shard_files = wave.mapInArrow(
                partial(build_shard, start, split_counts_bc),
                "shard long, file string, load long",
            )
            shard_rows += sorted(store(shard_files).collect())
    split_costs = probability_to_cost(
        smoothing.weights(*split_counts, smoothing.bigram_discount)
    )
    return NgramModel(
        vocabulary,
        [row.file for row in shard_rows],
        [row.load for row in shard_rows],
        split_costs,
        start_cost,
    )


def _open_trie(name: str) -> NgramTrie:
    """Open a shard file, memory-mapping it on a locally mounted filesystem and fetching it otherwise."""
    filesystem, path = fs.FileSystem.from_uri(name)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return NgramTrie.read(
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    )


def _build_shard_requests(
    model: NgramModel, doc_ids: pa.Array, texts: pa.Array
) -> list[tuple[int, bytes]]:
    """Build a chunk's per-shard requests and a header holding its sums over the frequent words."""
    tokens, offsets = _hash_tokens(texts)
    roots, earlier_codes, codes = model.vocabulary.trigrams(tokens)
    counts = model.vocabulary.counts(codes)
    lengths = np.diff(offsets)
    is_split = codes < len(model.split_costs)
    costs = np.where(
        counts, probability_to_cost(model.vocabulary.probabilities(counts)), 0
    )
    costs[is_split] += model.split_costs[codes[is_split]]
    costs[offsets[:-1]] += model.start_cost
    sums = [
        reduce_groups(np.add, values, offsets)
        for values in (np.minimum(counts, 1), np.log10(counts + 1), costs)
    ]
    header = (
        pa.record_batch([doc_ids, lengths, *sums], schema=_TEXT_SUMS_SCHEMA)
        .serialize()
        .to_pybytes()
    )
    trigrams = Trigrams.grouped(
        roots, earlier_codes, codes, np.repeat(np.arange(len(texts)), lengths)
    )
    return [
        (_HEADER_SHARD_ID, header),
        *((shard, pack(*part)) for shard, part in trigrams.by_shard(len(model.files))),
    ]


def _pack_sums_by_text(
    text_indices: np.ndarray, costs: np.ndarray, counts: np.ndarray
) -> bytes:
    present_texts = np.flatnonzero(np.bincount(text_indices))
    known_positions = np.flatnonzero(counts)
    num_known = np.bincount(
        text_indices[known_positions], minlength=present_texts[-1] + 1
    )
    log_counts = np.bincount(
        text_indices[known_positions],
        np.log10(counts[known_positions] + 1),
        len(num_known),
    ).astype(float)
    costs = np.bincount(text_indices, costs).astype(np.int64)
    sums = (
        np.maximum(costs, 0),
        np.maximum(-costs, 0),
        num_known,
        log_counts.view(np.int64),
    )
    return pack(present_texts, *(column[present_texts] for column in sums))


def _process_shard_requests(
    trie: NgramTrie, vocabulary: Vocabulary, requests: pa.Array
) -> Iterator[bytes]:
    """Yield one response per request, with each text's costs in this shard and its sums over the rare words.

    Each rare-word occurrence is counted once, as a root. Lookups are batched because requests share n-grams.
    """
    _, batch_sizes = run_length_encode(
        np.cumsum(pc.binary_length(requests)) // _REQUEST_BATCH_BYTES
    )
    for start, end in pairwise(sizes_to_offsets(batch_sizes)):
        parts = [
            Trigrams(*unpack(request)) for request in requests[start:end].to_pylist()
        ]
        trigrams = Trigrams(*map(np.concatenate, zip(*parts)))
        costs, counts = trie.query(trigrams)
        costs += np.repeat(
            np.where(
                trigrams.roots % 2,
                0,
                probability_to_cost(vocabulary.probabilities(counts)),
            ),
            trigrams.sizes,
        )
        counts = np.repeat(np.where(trigrams.roots % 2, 0, counts), trigrams.sizes)
        for part_start, part_end in pairwise(
            sizes_to_offsets([len(part.tags) for part in parts])
        ):
            yield _pack_sums_by_text(
                trigrams.tags[part_start:part_end],
                costs[part_start:part_end],
                counts[part_start:part_end],
            )


def _aggregate_shard_responses(messages: pa.Table) -> pa.Table:
    """Combine a chunk's header and shard responses into one row per text."""
    header, *responses = messages.sort_by("shard")["message"].to_pylist()
    header = pa.ipc.read_record_batch(pa.py_buffer(header), _TEXT_SUMS_SCHEMA)
    num_known, log_counts, costs = (
        np.array(header[name]) for name in ("n_known", "log_counts", "cost")
    )
    for (
        text_indices,
        positive_costs,
        negative_costs,
        shard_num_known,
        shard_log_counts,
    ) in map(unpack, responses):
        costs[text_indices] += positive_costs - negative_costs
        num_known[text_indices] += shard_num_known
        log_counts[text_indices] += shard_log_counts.view(float)
    return pa.table(
        [header["doc_id"], header["n_tokens"], num_known, log_counts, costs],
        _TEXT_SUMS_SCHEMA.names,
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. ``n_known``
    counts the tokens seen in training. ``score`` is the model's log10 probability of the whole text, and
    ``base_score`` is the same under a unigram baseline with add-one smoothing.

    A null or empty text consists of just the end token, and long texts are not truncated. Rows are scored
    independently, including duplicates and rows with a null id. Empty input gives empty output. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    model_bc = CachedBroadcast(docs.sparkSession, model)
    # Hot shards, and the shards of a small model, are spread across several tasks.
    load_fractions = (np.array(model.loads) + 1) / (sum(model.loads) + len(model.loads))
    tasks_per_shard = np.maximum(
        np.rint(
            load_fractions * max(get_shuffle_partitions(spark), len(load_fractions))
        ),
        1,
    ).astype(np.int64)
    task_offsets = sizes_to_offsets(tasks_per_shard)
    num_tasks = int(tasks_per_shard.sum())
    message_schema = "task long, chunk long, shard long, message binary"

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunk_index = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                shard_ids, messages = zip(
                    *_build_shard_requests(model_bc.get(), doc_ids[: len(texts)], texts)
                )
                shard_ids = np.array(shard_ids)
                round_robin_index = partition_id + chunk_index
                task_ids = np.where(
                    shard_ids == _HEADER_SHARD_ID,
                    round_robin_index % num_tasks,
                    task_offsets[shard_ids]
                    + round_robin_index % tasks_per_shard[shard_ids],
                )
                chunk_ids = np.full(len(shard_ids), partition_id * 2**32 + chunk_index)
                yield pa.record_batch(
                    {
                        "task": task_ids,
                        "chunk": chunk_ids,
                        "shard": shard_ids,
                        "message": pa.array(messages),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                chunk_index = chunk_index + 1

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model_bc.get()
        open_trie = cache(_open_trie)
        for batch in batches:
            is_header = pc.equal(batch["shard"], _HEADER_SHARD_ID)
            yield batch.filter(is_header)
            if len(shard_requests := batch.filter(pc.invert(is_header))):
                trie = open_trie(local_model.files[shard_requests["shard"][0].as_py()])
                responses = pa.array(
                    _process_shard_requests(
                        trie, local_model.vocabulary, shard_requests["message"]
                    ),
                    shard_requests["message"].type,
                )
                yield shard_requests.drop_columns("message").append_column(
                    batch.field("message"), responses
                )

    # Sort the rows so that a retried task produces identical chunks regardless of input order.
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    requests = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_requests, message_schema
    )
    responses = requests.repartitionById(num_tasks, expr("int(task)")).mapInArrow(
        serve_requests, message_schema
    )
    sums = responses.groupBy("chunk").applyInArrow(
        _aggregate_shard_responses,
        "doc_id long, n_tokens long, n_known long, log_counts double, cost long",
    )
    log_normalizer = math.log10(model.vocabulary.tokens + model.vocabulary.types + 1)
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        (-col("cost") / COST_UNITS_PER_LOG10).alias("score"),
    )
