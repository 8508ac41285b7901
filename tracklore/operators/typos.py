"""Find all string matches at edit distance 1 without pairwise comparisons.

Two strings differ by one insertion or substitution exactly when they share a wildcard pattern:
the prefix before the wildcard and the suffix after it. Patterns are generated for both sides, the
reference strings are counted per pattern, and matches are found with an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tracklore.operators.joins import skew_join
from tracklore.operators.layout import force_shuffle_join, repartition_by_keys
from tracklore.storage.scratch import pin

# SQL for the prefix and suffix around a wildcard at offset ``kept`` that spans ``removed`` characters.
_BEFORE = "left(text, kept)"
_AFTER = "substr(text, kept + removed + 1)"

# Represent each pattern as a 128-bit hash so that long strings do not increase the shuffle size.
_WILDCARD_HASH_EXPRS = {
    "high": f"xxhash64({_BEFORE}, {_AFTER})",
    "low": f"xxhash64(1, {_AFTER}, {_BEFORE})",
}


def _hash_halves(df: DataFrame, lengths_expr: str) -> DataFrame:
    """Hash each string's prefix and suffix, sized as the two halves of each length in ``lengths_expr``."""
    prefix_hash = "xxhash64(size, 'start', left(text, size DIV 2))"
    suffix_hash = "xxhash64(size, 'end', right(text, size - size DIV 2))"
    lengths_df = df.selectExpr("text", f"explode({lengths_expr}) AS size")
    return lengths_df.selectExpr(
        "text", f"explode(array({prefix_hash}, {suffix_hash})) AS half"
    )


def _filter_candidates(
    query_df: DataFrame, reference_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep strings that share a half with the other side, since a single edit leaves one half intact."""

    def semi_join_on_half(halves_df: DataFrame, other_df: DataFrame) -> DataFrame:
        return pin(
            skew_join(
                halves_df,
                force_shuffle_join(other_df.select("half").distinct()),
                "half",
                "left_semi",
            )
        )

    query_df = _hash_halves(
        pin(query_df), "sequence(length(text) - 1, length(text) + 1)"
    )
    reference_df = semi_join_on_half(
        _hash_halves(reference_df, "array(length(text))"), query_df
    )
    query_df = semi_join_on_half(query_df, reference_df)
    return tuple(
        repartition_by_keys(side.select("text"), "text").distinct()
        for side in (query_df, reference_df)
    )


def _generate_wildcard_patterns(df: DataFrame) -> DataFrame:
    """Generate a hashed wildcard pattern for every insertion and substitution position in each string."""
    return (
        df.selectExpr("text", "explode(sequence(0, length(text))) AS kept")
        .selectExpr("*", "explode(array(0, 1)) AS removed")
        .filter("kept + removed <= length(text)")
        .withColumns(
            {name: expr(hash_expr) for name, hash_expr in _WILDCARD_HASH_EXPRS.items()}
        )
    )


def _build_wildcard_index(reference_df: DataFrame) -> DataFrame:
    """Count the reference strings matching each pattern and find the smallest wildcard character.

    A doubled letter can be an insertion before or after the original; only the first is counted.
    """
    wildcard_char = "substr(text, kept + 1, 1)"
    return (
        _generate_wildcard_patterns(reference_df)
        .filter("removed = 1")
        .groupBy(*_WILDCARD_HASH_EXPRS)
        .agg(
            expr("count(*) AS as_replacement"),
            expr(
                f"count_if(kept = 0 OR {wildcard_char} != substr(text, kept, 1)) AS as_insertion"
            ),
            expr(f"min({wildcard_char}) AS filler"),
        )
    )


def find_one_edit_matches(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match query strings to reference strings at edit distance 1.

    Returns one row per matched query, with the lexicographically smallest ``match`` and the number
    of ``matches``. Both inputs must hold distinct values of ``text``. Queries with an exact match
    are excluded.
    """
    reference_df = pin(reference_df)
    query_df, reference_df = _filter_candidates(
        query_df.join(reference_df, "text", "left_anti"), reference_df
    )
    patterns_df = force_shuffle_join(_generate_wildcard_patterns(query_df))
    wildcard_matches_df = skew_join(
        patterns_df, _build_wildcard_index(reference_df), list(_WILDCARD_HASH_EXPRS)
    ).selectExpr(
        "text",
        f"{_BEFORE} || filler || {_AFTER} AS match",
        "if(removed = 1, as_replacement, as_insertion) AS matches",
    )
    deletions_df = patterns_df.filter("removed = 1").selectExpr(
        "text", f"{_BEFORE} || {_AFTER} AS match", "1L AS matches"
    )
    deletions_df = skew_join(
        deletions_df, reference_df.toDF("match"), "match", "left_semi"
    ).distinct()
    return (
        wildcard_matches_df.unionByName(deletions_df)
        .groupBy("text")
        .agg(F.min("match").alias("match"), F.sum("matches").alias("matches"))
    )
