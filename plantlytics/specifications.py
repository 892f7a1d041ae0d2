"""Reference SQL queries that specify each job's expected output.

Each job has a ``<job>.sql`` file next to its code: a DuckDB query that produces the same result,
written for readability rather than scale. Tests compare the job's output against it. A file
declares its dependencies on other files in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_specifications() -> set[str]:
    """Return the names of all SQL specifications."""
    return set(_load_statements())


def build_specification_query(name: str) -> str:
    """Build a self-contained reference query for job ``name``, with its dependencies as CTEs."""
    ctes = (
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_build_order(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_build_order(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(upstream for dep in dependencies for upstream in _resolve_build_order(dep)),
        name,
    ]
