"""Assemble the SQL versions of the queries into standalone DuckDB statements.

A statement references source tables by name. It may also depend on other statements, which it
declares on its first line as ``-- uses: first, second``. An ``-- include: name`` directive is
replaced with the contents of that file.
"""

import re
from importlib import resources

_USES_PREFIX = "-- uses:"
_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)")


def _load_sql_file(name: str) -> tuple[list[str], str]:
    sql = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    sql = _INCLUDE_PATTERN.sub(lambda match: _load_sql_file(match[1])[1], sql)
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return [], sql
    return [
        dependency.strip()
        for dependency in first_line.removeprefix(_USES_PREFIX).split(",")
    ], body


def build_statement(name: str) -> str:
    """Build the named statement, with its transitive dependencies as common table expressions."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in cte_bodies:
            dependencies, body = _load_sql_file(cte_name)
            for dependency in dependencies:
                add_cte(dependency)
            cte_bodies[cte_name] = body

    add_cte(name)
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
