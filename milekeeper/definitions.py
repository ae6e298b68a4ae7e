"""Reference queries in DuckDB SQL that define each job's expected output, for use in tests.

Each query is stored in `sql/<name>.sql` next to its job. It can select from other queries, declared
in a `-- uses:` line, and call the cell parsing macros in `functions/sql/`, e.g. `$text(city)`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_MACROS_DIR = _PACKAGE_DIR / "functions" / "sql"


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load the queries in the package and `extra_folders` as self-contained SQL, keyed by name."""
    paths = [
        path
        for folder in (_PACKAGE_DIR, *extra_folders)
        for path in folder.rglob("*.sql")
    ]
    queries = {
        path.stem: path.read_text("utf-8")
        for path in paths
        if path.parent != _SQL_MACROS_DIR
    }
    return {
        name: _expand_macros(_build_query_with_ctes(name, queries)) for name in queries
    }


def _build_query_with_ctes(name: str, queries: dict[str, str]) -> str:
    ctes = [
        f"{dep} AS (\n{queries[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name, queries))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by its own name."""
    declared_deps = " ".join(re.findall(r"^-- uses:(.*)$", queries[name], re.MULTILINE))
    return [
        cte
        for dep in re.findall(r"\w+", declared_deps)
        for cte in _resolve_dependencies(dep, queries)
    ] + [name]


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        template = re.sub(
            r"--.*\n", "", (_SQL_MACROS_DIR / f"{match[1]}.sql").read_text("utf-8")
        )
        args = match[2].split(", ")
        return _expand_macros(
            re.sub(r"\$(\d)", lambda m: args[int(m[1]) - 1], template.strip())
        )

    return re.sub(r"\$([a-z_]+)\(((?:[^()]|\([^()]*\))*)\)", expand_call, sql)
