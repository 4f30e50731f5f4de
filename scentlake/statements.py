"""Reference SQL for the jobs, used to validate their results against a second engine.

Each NAME.sql is in the sql folder next to the job's code, and is written for DuckDB over views
named after the input tables. Its '-- uses:' line lists the statements it depends on.
"""

import re
from functools import cache
from pathlib import Path

from scentlake.functions.text import WHITE_SPACE

# {WS} expands to a string of all whitespace characters, and {S} to a regex matching one of them.
_PLACEHOLDERS = {
    "{WS}": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    + ")",
    "{S}": r"[\s\v\x{85}\p{Z}]",
}


@cache
def available() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = available()[name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def build_statement(name: str) -> str:
    """Build a self-contained query with all of its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    for placeholder, replacement in _PLACEHOLDERS.items():
        query = query.replace(placeholder, replacement)
    return query
