import random

import pytest

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tracklore.operators.typos import find_one_edit_matches


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def create_text_df(spark, values):
    return create_df(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("alphabet", ["ab", "a1:é🌙"])
def test_one_edit_matches_equal_brute_force(spark, alphabet):
    rng = random.Random(8)
    known, unknown = (
        {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(300)}
        for _ in "ab"
    )
    candidates = {
        text: [other for other in known if is_one_edit_apart(text, other)]
        for text in unknown - known
    }
    expected = [
        (text, min(matches), len(matches))
        for text, matches in candidates.items()
        if matches
    ]
    assert len(expected) > 20
    assert_same_rows(
        find_one_edit_matches(
            create_text_df(spark, unknown), create_text_df(spark, known)
        ).collect(),
        expected,
    )


def test_detects_typo_at_end_of_long_string(spark):
    long_text = "".join(random.Random(9).choices("abc", k=3000))
    matches_df = find_one_edit_matches(
        create_text_df(spark, [long_text + "x", long_text + "xy"]),
        create_text_df(spark, [long_text]),
    )
    assert_same_rows(matches_df.collect(), [(long_text + "x", long_text, 1)])
