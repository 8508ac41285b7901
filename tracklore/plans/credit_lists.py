"""Split credits into artist names, allowing for commas and ampersands within a name.

``A, B & Sons`` is one band, while ``A & B, songwriters`` are two people. The text alone is
ambiguous, so the separators that belong to a name are inferred from the whole dataset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    ltrim,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from tracklore.functions.text import spelling_key, strip_text
from tracklore.operators.joins import skew_join
from tracklore.storage.scratch import pin_as_table

_SEPARATOR_PATTERN = r"(?iU);|\s(?:featuring|feat\.)\s"
_AMBIGUOUS_SEPARATOR_LOOKAHEAD = "(?=[,&])"


def _credit_window():
    return Window.partitionBy("credit").orderBy("segment_no", "piece_no")


def _pieces(credits: DataFrame) -> DataFrame:
    """Tokenize credits at each separator, with spelling keys for the text ``before`` and ``after`` it."""
    return (
        credits.select(
            "*",
            posexplode(split("credit", _SEPARATOR_PATTERN)).alias(
                "segment_no", "segment"
            ),
        )
        .select(
            "*",
            posexplode(split("segment", _AMBIGUOUS_SEPARATOR_LOOKAHEAD)).alias(
                "piece_no", "piece"
            ),
        )
        .withColumn("after", spelling_key(ltrim("piece", lit(",&"))))
        .withColumn(
            "before", when(col("piece_no") > 0, lag("after").over(_credit_window()))
        )
        .filter("after != ''")
        .drop("segment")
    )


def _find_separators_within_names(tokens: DataFrame) -> DataFrame:
    """Find the commas and ampersands that are part of an artist name.

    A separator qualifies if it occurs in a profile name, or if it is an ampersand in the catalog,
    which delimits artists with commas. It also qualifies in a credit whose tracks mostly have one
    artist, unless the text before the separator is itself a profile name.
    """
    single_token_names = (
        tokens.filter("on_profile AND piece = credit")
        .selectExpr("after AS before")
        .distinct()
    )
    separators = tokens.filter("before != ''")
    confirmed = separators.filter("on_profile OR in_catalog AND piece LIKE '&%'")
    inferred = skew_join(
        separators.filter("solo_share > 0.5"), single_token_names, "before", "left_anti"
    )
    return (
        confirmed.unionByName(inferred)
        .selectExpr("before", "after", "true AS inside_name")
        .distinct()
    )


def split_credits(credits: DataFrame, profile_names: DataFrame) -> DataFrame:
    """Split each distinct ``credit`` into ``name`` rows, with position ``credit_no`` and name count ``artists``.

    ``credits`` must also have ``in_catalog``, which flags track credits, and ``artists``, the track's artist
    count where the lookup API provides one. ``profile_names`` has one ``name`` per row.
    """
    names_as_credits = profile_names.selectExpr("name AS credit", "true AS on_profile")
    credit_stats = (
        credits.unionByName(names_as_credits, allowMissingColumns=True)
        .groupBy("credit")
        .agg(
            expr("count(on_profile) > 0 AS on_profile"),
            expr("count_if(in_catalog) > 0 AS in_catalog"),
            expr("avg(int(artists = 1)) AS solo_share"),
        )
    )
    tokens = pin_as_table(_pieces(credit_stats))
    separators = skew_join(
        tokens.filter("before IS NOT NULL"),
        _find_separators_within_names(tokens),
        ["before", "after"],
        "left",
    )
    name = array_join(
        sort_array(collect_list(struct("piece_no", "piece")))["piece"], ""
    )
    return (
        separators.unionByName(
            tokens.filter("before IS NULL"), allowMissingColumns=True
        )
        .withColumn(
            "credit_no",
            count_if(isnull("inside_name")).over(_credit_window()).cast("int"),
        )
        .groupBy("credit", "credit_no")
        .agg(strip_text(ltrim(name, lit(",&"))).alias("name"))
        .withColumn("artists", F.max("credit_no").over(Window.partitionBy("credit")))
    )
