"""DuckDB reference queries (specs) for the jobs, stored in a ``sql`` directory next to the job code.

Specs favor obvious correctness over performance, and the tests compare each job's output with its
spec. A spec reads the source tables and any other specs listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_spec_names() -> list[str]:
    """Return the sorted names of all specs."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_spec(name: str) -> str:
    """Load the named spec with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as materialized CTEs."""
    definitions = _collect_definitions(query, {})
    if not definitions:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _collect_definitions(query: str, definitions: dict[str, str]) -> dict[str, str]:
    for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in dependencies.split(", "):
            if name not in definitions:
                _collect_definitions(_read_sql(name), definitions)[name] = _read_sql(
                    name
                )
    return definitions


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
