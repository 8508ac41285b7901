"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words, ordered by ascending frequency. Similar lines must share a
word in their prefixes (their first few words), so only lines in the same posting list are compared.
Length, bitmap and positional filters prune most candidate pairs, and the rest are verified by
computing Jaccard similarity on the actual words. The filters produce no false negatives.

1. Deduplicate lines with identical word sets, keeping the first, and count the remaining words.
2. Prefilter posting lists that are guaranteed to be short with a self-join, which leaves few postings.
3. Compare the surviving postings and all long lists with the earliest few lines of each list, then
   compare lines that are still unmatched with the rest in a tiled self-join.

Only built-in Spark functions are used, so the executors do not need Python.
"""

from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklore.llm.execution import (
    broadcast_if_small,
    store,
    stored_briefly,
    text_or_empty,
)
from tracklore.llm.postings import tiled_self_join
from tracklore.operators.cleaning import unique_column_name
from tracklore.operators.joins import skew_join
from tracklore.operators.layout import force_shuffle_join
from tracklore.operators.ordering import first_n_per_group

# The filters identify a word by the high 32 bits of its hash. Words are counted in hash buckets (slots)
# selected by the high bits of that integer. A prefix join is exact under any fixed word order.
_HASH_BUCKET_BITS = 21
_SLOTS = 2**_HASH_BUCKET_BITS
_LOW_BITS = 32 - _HASH_BUCKET_BITS
# A posting list with fewer lines than this is small enough for a single task.
_SHORT_LIST = 2**14
# Short lists are prefiltered in batches, so only one batch of postings is on disk at a time.
_SCREENING_PARTS = 2
_NUM_LEADERS = 3
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2")
# Boundaries that split the 32-bit integer range evenly, one subrange per bitmap column.
_BITMAP_BOUNDARIES = [
    2**32 * part // len(_BITMAP_COLUMNS) - 2**31
    for part in range(1, len(_BITMAP_COLUMNS))
]
_FILTER_COLUMNS = ("size", *_BITMAP_COLUMNS)
# Normalize whitespace to spaces, since splitting on a single character avoids a regex. The two
# uppercase letters are those that ``lower`` does not map to the same single letter in every context.
_CHAR_REPLACEMENTS = {**dict.fromkeys("\t\v\f\r", " "), "İ": "i", "Σ": "σ"}
# Hashes have too high a cardinality for dictionary encoding; Parquet would build and then discard the dictionaries.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def _pieces(line_col: str) -> Column:
    """Split a line into lowercase words. Leading, trailing or repeated whitespace yields empty strings."""
    text = normalized = col(line_col)
    for old, new in _CHAR_REPLACEMENTS.items():
        normalized = replace(normalized, lit(old), lit(new))
    # Checking for a character is much cheaper than running a replacement that matches nothing.
    needs_normalization = reduce(or_, map(text.contains, _CHAR_REPLACEMENTS))
    return split(lower(when(needs_normalization, normalized).otherwise(text)), " ")


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it at every use."""
    return explode(array(value))


def _document_key() -> Column:
    """Return a key that identifies and orders documents, even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _build_word_sets(docs: DataFrame) -> DataFrame:
    """Return the id, location (``place``), word-set digest and 32-bit word hashes of each line that has words."""
    split_docs = docs.select(
        _document_key().alias("document"), split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "document", posexplode_outer("lines").alias("number", "line")
    )
    hashes = array_except(
        transform(_pieces("line"), lambda word: xxhash64(word)),
        array(xxhash64(lit(""))),
    )
    word_sets = lines.select(
        struct("document", "number").alias("place"), sort_array(hashes).alias("hashes")
    )
    word_sets = word_sets.select(
        "place", _evaluate_once(col("hashes")).alias("hashes")
    ).filter("size(hashes) > 0")
    return word_sets.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "place",
        "xxhash64(hashes) AS low",
        "xxhash64(1, hashes) AS high",
        "transform(hashes, word -> int(shiftright(word, 32))) AS words",
    )


def _find_exact_duplicates(word_sets: DataFrame) -> DataFrame:
    """Return all but the first line of each word set. ``is_later`` is false for that line's copies in duplicate rows."""
    duplicate_hashes = broadcast_if_small(
        store(word_sets.groupBy("low").count().filter("count > 1").select("low"))
    )
    candidates = skew_join(word_sets, duplicate_hashes, "low", "left_semi")
    first_occurrences = candidates.groupBy("low", "high").agg(
        F.min(struct("place", "line_id")).alias("first")
    )
    duplicates = skew_join(candidates, first_occurrences, ["low", "high"]).filter(
        "line_id != first.line_id"
    )
    return duplicates.selectExpr("line_id", "place", "place > first.place AS is_later")


def _build_token_order(word_sets: DataFrame) -> DataFrame:
    """Build a single-row mapping from word hashes to tokens that sort by ascending frequency.

    A token is a word hash with its slot bits replaced by the slot's frequency rank. ``masks`` holds the
    XOR mask that does this for each slot. Tokens below ``first_common`` have short posting lists.
    """
    words = word_sets.select(explode("words").alias("word"))
    # Add one extra row per slot so that every slot appears in the array.
    slots = words.selectExpr(f"shiftrightunsigned(word, {_LOW_BITS}) AS slot").union(
        word_sets.sparkSession.range(_SLOTS)
    )
    counts = (
        slots.groupBy("slot")
        .count()
        .selectExpr(f"sort_array(collect_list(count * {_SLOTS} + slot)) AS entries")
    )
    ranks = counts.select(posexplode("entries").alias("rank", "entry")).selectExpr(
        f"entry % {_SLOTS} AS slot",
        f"entry DIV {_SLOTS} - 1 AS count",
        f"rank - {_SLOTS // 2} AS signed_rank",
    )
    masks_by_slot_sql = f"sort_array(collect_list(slot * {_SLOTS} + pmod(slot ^ signed_rank, {_SLOTS})))"
    return ranks.selectExpr(
        f"transform({masks_by_slot_sql}, entry -> shiftleft(int(entry & {_SLOTS - 1}), {_LOW_BITS})) AS masks",
        f"shiftleft(count_if(count < {_SHORT_LIST}) - {_SLOTS // 2}, {_LOW_BITS}) AS first_common",
    )


def _with_bitmap(word_sets: DataFrame) -> DataFrame:
    """Add the bitmap columns. Each word flips one bit, so Hamming distance is at most the number of differing words."""
    bounds = [
        "0",
        *(
            f"int(array_position(cut_words, {boundary}))"
            for boundary in _BITMAP_BOUNDARIES
        ),
        "size(cut_words)",
    ]
    slices = [
        f"slice(cut_words, {start} + 1, {end} - {start})"
        for start, end in pairwise(bounds)
    ]
    slices_struct = struct(
        *(
            expr(slice_sql).alias(name)
            for slice_sql, name in zip(slices, _BITMAP_COLUMNS)
        )
    )
    sliced = word_sets.withColumn(
        "cut_words", sort_array(concat("words", lit(_BITMAP_BOUNDARIES)))
    ).withColumn("parts", _evaluate_once(slices_struct))
    flip_bit_sql = "(bits, word) -> bits ^ shiftleft(1L, word)"
    return sliced.selectExpr(
        *word_sets.columns,
        *(
            f"aggregate(parts.{name}, 0L, {flip_bit_sql}) AS {name}"
            for name in _BITMAP_COLUMNS
        ),
    )


def _build_line_summaries(
    word_sets: DataFrame, token_order: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the id, location, filter columns and prefix tokens of each line."""
    # Spark sorts an array much faster when its elements are non-nullable.
    token_sql = f"coalesce(word ^ masks[shiftrightunsigned(word, {_LOW_BITS})], 0)"
    # The outer lambda evaluates the scalar subquery once per line instead of once per word.
    tokens_sql = f"transform(array(all_masks), masks -> transform(words, word -> {token_sql}))[0]"
    prefix_length_sql = f"int(size(words) * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator}) + 1"
    prefix_sql = f"slice(sort_array({tokens_sql}), 1, {prefix_length_sql})"
    # Use a subquery because a literal array would be printed in every plan description, which Spark retains.
    lines = _with_bitmap(word_sets).withColumn(
        "all_masks", token_order.select("masks").scalar()
    )
    return lines.selectExpr(
        "line_id",
        "place",
        "size(words) AS size",
        *_BITMAP_COLUMNS,
        f"{prefix_sql} AS prefix",
    )


def _max_match_size_sql(threshold: Fraction) -> str:
    """Return SQL for the maximum size of a matching line when the first shared token is at ``position``."""
    num, denom = threshold.as_integer_ratio()
    return f"(size * {denom}L - position * {denom + num}L) DIV {num}"


def _position_from_reach_sql(threshold: Fraction) -> str:
    """Return SQL that recovers the token position from ``reach``, the maximum match size."""
    num, denom = threshold.as_integer_ratio()
    return f"int((size * {denom}L - reach * {num}L) DIV {denom + num})"


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Return the positional and bitmap filters for ``entry`` and ``other``; the former implies the length filter.

    The predicate assumes the current token is the first one the lines share, so a true match passes
    at that token. Most pairs fail the two simple comparisons before any arithmetic is evaluated.
    """
    num, denom = threshold.as_integer_ratio()
    hamming_distance_sql = " + ".join(
        f"bit_count(entry.{name} ^ other.{name})" for name in _BITMAP_COLUMNS
    )
    return expr(
        f"""other.size <= entry.reach AND entry.size <= other.reach
            AND ({hamming_distance_sql}) * {denom + num}L <= (entry.size + other.size) * {denom - num}L"""
    )


def _build_candidate_postings(
    summaries: DataFrame, first_common: int, threshold: Fraction
) -> DataFrame:
    """Build the prefix postings, dropping those in short lists that have no candidate match."""
    max_match_size = expr(_max_match_size_sql(threshold)).alias("reach")
    position = expr(_position_from_reach_sql(threshold)).alias("position")
    postings = summaries.select(
        "*", posexplode("prefix").alias("position", "token")
    ).select("*", max_match_size)
    # Non-nullable columns remove null checks from the join's inner loop and let both sides reuse one shuffle.
    postings = postings.selectExpr(
        *(
            f"nvl({name}, 0) AS {name}"
            for name in ("line_id", "reach", "token", *_FILTER_COLUMNS)
        )
    )
    join_condition = (
        expr("entry.token = other.token")
        & _passes_candidate_filters(threshold)
        & expr("entry.line_id != other.line_id")
    )

    def prefilter_batch(batch_index: int) -> DataFrame:
        short_lists = postings.filter(
            f"token < {first_common} AND pmod(token, {_SCREENING_PARTS}) = {batch_index}"
        )
        matched = short_lists.alias("entry").join(
            force_shuffle_join(short_lists.alias("other")), join_condition, "left_semi"
        )
        return store(matched.select("line_id", position))

    long_lists = postings.filter(f"token >= {first_common}").select("line_id", position)
    candidates = reduce(
        DataFrame.union, map(prefilter_batch, range(_SCREENING_PARTS)), long_lists
    ).groupBy("line_id")
    candidates = store(candidates.agg(collect_list("position").alias("positions")))
    candidate_summaries = summaries.join(
        broadcast_if_small(candidates.select("line_id")), "line_id", "left_semi"
    )
    candidate_postings = candidate_summaries.join(candidates, "line_id").withColumn(
        "position", explode("positions")
    )
    entry = struct(
        "place",
        max_match_size,
        *_FILTER_COLUMNS,
        expr("get(prefix, position - 1) AS previous"),
    )
    return candidate_postings.select(
        expr("prefix[position] AS token"), entry.alias("entry")
    )


def _verify_candidates(
    candidate_pairs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the locations of entries whose exact Jaccard similarity with the other line meets the threshold."""
    num, denom = threshold.as_integer_ratio()
    pairs = candidate_pairs.selectExpr(
        "entry.place", "other.place AS earlier"
    ).distinct()
    # Join the earlier line last, when its many pairs are large enough to be detected as skew and split.
    pairs = skew_join(
        skew_join(pairs, lines, "place"), lines.toDF("earlier", "other_line"), "earlier"
    )
    words = [
        array_except(_pieces(line_col), lit([""])).alias(line_col)
        for line_col in ("line", "other_line")
    ]
    overlap_sql = "size(array_intersect(words.line, words.other_line))"
    total_size_sql = "size(words.line) + size(words.other_line)"
    tokenized_pairs = pairs.select(
        "place", _evaluate_once(struct(*words)).alias("words")
    )
    return (
        tokenized_pairs.filter(
            f"{overlap_sql} * {denom + num}L >= ({total_size_sql}) * {num}L"
        )
        .select("place")
        .distinct()
    )


def _join_line_numbers(
    docs: DataFrame, locations: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join each document with its sorted line numbers from ``locations``, which should be materialized."""
    key_col = unique_column_name(docs, "document")
    line_numbers = locations.groupBy(col("place.document").alias(key_col))
    line_numbers = line_numbers.agg(
        sort_array(collect_set("place.number")).alias(output_col)
    )
    line_numbers = broadcast_if_small(line_numbers, 3 * locations.count())
    return skew_join(
        docs.withColumn(key_col, _document_key()), line_numbers, key_col, how
    ).drop(key_col)


def _get_lines_at(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the ``line`` at each ``place``. Only documents that contain a requested line are split."""
    matched_docs = _join_line_numbers(docs, locations, "numbers", "inner")
    matched_docs = matched_docs.select(
        _document_key().alias("document"), "numbers", split("text", "\n").alias("lines")
    )
    lines = matched_docs.withColumn("number", explode("numbers"))
    return lines.selectExpr(
        "struct(document, number) AS place", "lines[number] AS line"
    )


def _find_similar_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``place`` of each line that is similar to an earlier one."""
    with stored_briefly(_build_word_sets(docs), _NO_DICTIONARY_ENCODING) as word_sets:
        exact_duplicates = store(_find_exact_duplicates(word_sets.drop("words")))
        unique_sets = word_sets.join(
            broadcast_if_small(exact_duplicates.select("line_id")),
            "line_id",
            "left_anti",
        )
        token_order = store(_build_token_order(unique_sets))
        summaries = store(_build_line_summaries(unique_sets, token_order, threshold))

    postings = store(
        _build_candidate_postings(
            summaries, token_order.select("first_common").first()[0], threshold
        )
    )
    lines = store(_get_lines_at(docs, store(postings.select("entry.place").distinct())))

    # One earlier match is enough. The earliest lines of a posting list (its leaders) resolve a whole cluster
    # of near duplicates, so only lines that match no leader are compared with the rest of their lists.
    is_candidate = _passes_candidate_filters(threshold) & expr(
        "other.place < entry.place"
    )
    leaders = store(
        first_n_per_group(
            postings.toDF("token", "other"),
            ["token"],
            ["other.place"],
            _NUM_LEADERS,
            "nth",
        )
    )
    leader_matches = store(
        _verify_candidates(
            skew_join(postings, leaders, "token").filter(is_candidate), lines, threshold
        )
    )
    last_leaders = broadcast_if_small(
        leaders.filter(f"nth = {_NUM_LEADERS}").selectExpr(
            "token", "other.place AS cut"
        )
    )
    remaining = store(
        skew_join(postings, last_leaders, "token")
        .filter("entry.place > cut")
        .drop("cut")
    )
    unmatched = skew_join(
        remaining.select("*", "entry.place"),
        broadcast_if_small(leader_matches),
        "place",
        "left_anti",
    )
    not_yet_compared = expr("(entry.previous = other.previous) IS NOT TRUE")
    remaining_matches = _verify_candidates(
        tiled_self_join(unmatched, remaining, is_candidate & not_yet_compared),
        lines,
        threshold,
    )
    return (
        exact_duplicates.filter("is_later")
        .select("place")
        .union(leader_matches)
        .union(remaining_matches)
    )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds; words are lowercased and split on ASCII whitespace. A line is earlier
    if it has a lower ``doc_id`` or comes first in the same document, whether or not it is itself
    removed. Matching lines are dropped from ``text``. ``n_lines`` is the original line count, and
    ``removed_lines`` lists the zero-based indices of the dropped lines.

    All rows are kept, even if their text becomes empty. Lines without words are kept, null text stays
    null, and long texts and lines are not truncated. Null ids sort first, and ties are broken by a hash
    of the text. Rows with the same id and text are treated as one document and get the same result. Empty
    input gives empty output. Existing ``n_lines`` and ``removed_lines`` columns are overwritten; all others are kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    threshold_ratio = max(
        Fraction(threshold).limit_denominator(10**6), Fraction(1, 10**6)
    )
    lines_col = unique_column_name(docs, "lines")
    removed_col = unique_column_name(docs, "removed")
    flagged_docs = _join_line_numbers(
        docs,
        store(_find_similar_lines(docs.select("doc_id", "text"), threshold_ratio)),
        removed_col,
        "left",
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    output_columns = {
        "text": when(isnull(removed_col), col("text")).otherwise(deduplicated_text),
        "n_lines": when(text_or_empty() == "", 0).otherwise(size(lines_col)),
        "removed_lines": coalesce(removed_col, array().cast("array<int>")),
    }
    return (
        flagged_docs.withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(lines_col, removed_col)
    )
