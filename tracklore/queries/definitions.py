"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` are written for clarity, not for scale, and the tests compare each query
with the statement of the same name. A ``-- uses: a, b`` directive on the first line includes other
statements as CTEs. ``$white_space`` expands to all Unicode whitespace characters, and
``$artist_roles`` to a regex alternation of the artist roles.
"""

from importlib import resources

from tracklore.functions.text import WHITE_SPACE
from tracklore.rules import ARTIST_ROLES

_USES_DIRECTIVE = "-- uses:"


def _sql_file(name: str):
    return resources.files(__package__) / "sql" / f"{name}.sql"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as a name-to-SQL mapping in topological order."""
    first_line = statement.lstrip().partition("\n")[0]
    dependencies = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            sql = _sql_file(name).read_text(encoding="utf-8")
            dependencies |= {**_resolve_dependencies(sql), name: sql}
    return dependencies


def expand_dependencies(statement: str) -> str:
    """Inline dependencies as CTEs and substitute placeholders to produce self-contained SQL."""
    ctes = {**_resolve_dependencies(statement), "result": statement}
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    whitespace_expr = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    cte_sql = cte_sql.replace("$white_space", whitespace_expr).replace(
        "$artist_roles", "|".join(ARTIST_ROLES)
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"


def has_definition(name: str) -> bool:
    return _sql_file(name).is_file()


def get_query_sql(name: str) -> str:
    """Return the self-contained reference SQL for the named query."""
    return expand_dependencies(_sql_file(name).read_text(encoding="utf-8"))
