"""Reference SQL definitions of each job's output, used as documentation and as test oracles.

They live in the ``sql`` directory next to each job's code, use the DuckDB dialect, and favor
obvious correctness over scalability. A ``-- uses: a, b`` line declares a definition's
dependencies; with ``a as b``, definition ``a`` shadows table ``b`` from that point on.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition_names() -> list[str]:
    """List the names of all SQL definitions, for both jobs and their shared steps."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def definition(name: str) -> str:
    """Return a definition as a self-contained SQL statement over the input tables."""
    return expand_dependencies(_read_definition(name))


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(query) for entry in line.split(", ")
        ):
            name, _, alias = entry.partition(" as ")
            if (alias or name) not in dependencies:
                collect_dependencies(_read_definition(name))
                dependencies[alias or name] = _read_definition(name)

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _read_definition(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL definition of {name}")
