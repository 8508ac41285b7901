"""Rules for extracting the artist from free-text award credits such as ``A, conductor; B, producer``.

Each rule returns null when it does not apply; an empty string counts as a match. The
patterns are anchored, so matching time is linear in the length of the credits.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from tracklore.functions.text import as_column, first_token, strip_text
from tracklore.rules import ARTIST_ROLES


def _regex_alternation(words: Sequence[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def credit_in_parentheses(credits: Column | str) -> Column:
    """Extract the text inside the first pair of parentheses that opens and closes on the same line."""
    parentheses_pattern = r"(?dm)^[^(\n]*+\(([^)\n]*+)\)"
    return get(regexp_extract_all(credits, lit(parentheses_pattern), 1), 0)


def credit_single_name(credits: Column | str) -> Column:
    """Return the credits unchanged if no comma or semicolon indicates a role or a second name."""
    credits = as_column(credits)
    return when(~credits.rlike("[;,]"), credits)


def credit_first_segment(
    credits: Column | str, roles: Sequence[str] = ARTIST_ROLES
) -> Column:
    """Return the trimmed text before the first semicolon if it contains no comma or role."""
    segment = strip_text(first_token(credits, ";"))
    return when(~lower(segment).rlike(_regex_alternation([",", *roles])), segment)


def credit_by_role(
    credits: Column | str, roles: Sequence[str] = ARTIST_ROLES
) -> Column:
    """Extract all names followed by a comma and one of ``roles``, joined with ``", "``."""
    name_role_pattern = (
        r"(?iU)(?:\G|(?<=;))([^;]+?),[\s\x1c-\x1f]*+" + _regex_alternation(roles)
    )
    credits = as_column(credits)
    names = transform(
        regexp_extract_all(credits, lit(name_role_pattern), 1), strip_text
    )
    return when(credits.rlike(name_role_pattern), array_join(names, ", "))


CREDIT_RULES = {
    "parentheses": credit_in_parentheses,
    "single_name": credit_single_name,
    "first_segment": credit_first_segment,
    "role": credit_by_role,
}


def credited_artist(credits: Column | str) -> Column:
    """Return the artist extracted by the first matching rule; later rules are not evaluated."""
    return coalesce(*[rule(credits) for rule in CREDIT_RULES.values()])


def deciding_rule(credits: Column | str) -> Column:
    """Return the name of the rule that ``credited_artist`` applies, or ``none`` if no rule matches."""
    rule_names = [
        when(rule(credits).isNotNull(), name) for name, rule in CREDIT_RULES.items()
    ]
    return coalesce(*rule_names, lit("none"))


def strip_roles(credits: Column | str) -> Column:
    """Replace roles, parentheses and line breaks with semicolons, leaving a delimited string of names.

    Text after a comma counts as a role if it is all lowercase or matches ``ARTIST_ROLES`` case-insensitively.
    """
    role_pattern = (
        r"(?U),\s*+(?:\p{Ll}[\p{Ll}/ -]*+|(?i)"
        + _regex_alternation(ARTIST_ROLES)
        + r")\s*+(?![^,;])"
    )
    return regexp_replace(translate(credits, "()\n", ";;;"), role_pattern, ";")
