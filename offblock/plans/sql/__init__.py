"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

The queries favour readability over scalability: they use self-joins, unbounded windows and
brute-force checks of every point against every edge. They read the raw tables by name and return
naive UTC timestamps. A file can query other files as tables by listing them in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, package: str = __name__) -> str:
    """Load the named SQL file from ``package`` and inline its dependencies."""
    return inline_dependencies(_text(name, package))


def inline_dependencies(sql: str) -> str:
    """Inline a query's direct and transitive dependencies as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(sql))
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_text(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_text(name)), name)
    ]


def _text(name: str, package: str = __name__) -> str:
    return files(package).joinpath(f"{name}.sql").read_text()
