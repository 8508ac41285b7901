"""Helpers for building small test corpora. All words, insults and benchmark items are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklore.operators.literals import create_literal_df

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = """score predicted lang_pred prediction n_tokens shard slot draw part first_slot matches contaminated
    document removed n_lines removed_lines draws kept token entry size position anchors _key_hash count label""".split()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def create_corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from row tuples or plain texts. Plain texts use their zero-based index as the id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_literal_df(spark, schema, rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


class TextGenerator:
    """Generate random text from a Zipf-weighted vocabulary built from the given syllables."""

    def __init__(
        self,
        seed: int,
        syllables: str = "ba do fi gu ke la mo ni pu re sa to",
        words: int = 3000,
    ):
        self.random = random.Random(seed)
        candidate_words = (
            "".join(self.random.choices(syllables.split(), k=self.random.randint(1, 4)))
            for _ in range(words)
        )
        self.vocabulary = list(dict.fromkeys(candidate_words))
        self._weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with ``num_edits`` randomly chosen words replaced by random tokens."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"x{self.random.getrandbits(40):x}"
        return " ".join(words)


def spaced_words(text: str | None) -> list[bytes]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()
