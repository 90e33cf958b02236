"""Reference implementations of the jobs in plain DuckDB SQL.

Each package's `sql/` folder expresses its results as simply as possible, without regard for
scale. The statements document the jobs and serve as test oracles. A statement may select from
others by name, if it declares them in a line `-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]}\n)"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
