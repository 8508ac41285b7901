import sys

from tests.rows import evaluate_column_function
from tracklore.functions import text

SAMPLES = [
    "",
    " ",
    " A  b\t",
    " Ночь\u3000",
    "\x1cx\x85",
    "İSTANBUL",
    "ΟΔΟΣ",
    "É",
    "\u200bx",
    "🌙 ",
]


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_strip_text_and_normalize_key_match_python(spark):
    assert evaluate_column_function(spark, text.strip_text, "string", SAMPLES) == [
        s.strip() for s in SAMPLES
    ]
    assert evaluate_column_function(spark, text.normalize_key, "string", SAMPLES) == [
        s.lower().strip() for s in SAMPLES
    ]


def test_normalize_key_casts_to_string_and_preserves_null(spark):
    assert evaluate_column_function(
        spark, text.normalize_key, "bigint", [1999, None]
    ) == ["1999", None]


def test_first_token_splits_only_on_delimiter(spark):
    credits = ["Ana, Bo", "Ana;Bo", ",Ana", ""]
    assert evaluate_column_function(spark, text.first_token, "string", credits) == [
        "Ana",
        "Ana;Bo",
        "",
        "",
    ]


def test_split_credit_names_drops_duplicate_and_empty_names(spark):
    actual = evaluate_column_function(
        spark,
        lambda credit: text.split_credit_names(credit, "[;,]"),
        "string",
        ["Bo;; BO ,Ana", " "],
    )
    assert actual == [["bo", "ana"], []]


def test_spelling_variants_share_a_spelling_key(spark):
    spellings = [
        "Zoë Lind-Berg",
        " ZOË  lind berg ",
        "(Zoë Lind–Berg)",
        "Zoe Lind-Berg",
        None,
    ]
    base_key, *variant_keys, unaccented_key, null_key = evaluate_column_function(
        spark, text.spelling_key, "string", spellings
    )
    assert set(variant_keys) == {base_key}
    assert unaccented_key != base_key
    assert null_key is None


def test_sql_quoting_escapes_special_characters(spark):
    special_chars = "it's `a` \\ back"
    row = (
        spark.range(1)
        .selectExpr(f"{text.sql_text(special_chars)} AS {text.sql_name(special_chars)}")
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}
