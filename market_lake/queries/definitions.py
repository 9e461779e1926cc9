"""Reference definitions of the queries, written in DuckDB SQL over the snapshot's tables.

The files in ``sql`` share no logic with the Spark code, and the tests compare the results of the
two implementations. A file declares its dependencies on other files in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    definitions = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            definitions |= _resolve_dependencies(dependency)
    return definitions | {name: sql}
