"""Reference implementations of the queries in plain DuckDB SQL, over views named after the source tables.

The statements are written for clarity, not for scale, and share no logic with the Spark jobs, so the
tests can compare their results. Each is stored in the ``sql`` folder of its query's package. A line
``-- uses: a, b`` includes other statements as common table expressions, and ``read_time(x)`` is a macro
that expands to the expression in ``read_time.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def statement(name: str) -> str:
    """Return the complete SQL for a query, with its dependencies included and macros expanded."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{_text(dependency)})"
        for dependency in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})" if ctes else _text(name)
    read_time_template = _text("read_time")
    return re.sub(
        r"read_time\(([\w.]+)\)",
        lambda match: read_time_template.replace("$text", match[1]),
        sql,
    )


def has_statement(name: str) -> bool:
    return _find_statement_path(name) is not None


def _find_statement_path(name: str) -> Path | None:
    return next(_PACKAGE_DIR.glob(f"**/sql/{name}.sql"), None)


def _text(name: str) -> str:
    path = _find_statement_path(name)
    if path is None:
        raise KeyError(f"There is no SQL for {name}")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )
