"""Reference SQL for each query, used as documentation and to verify results in tests.

The statements use the DuckDB dialect, live in the ``sql`` directory next to each query's code, and
favour clarity over performance. A statement can select from another by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return all SQL definitions keyed by name, each with its dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> dict[str, str]:
        resolved = {}
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]):
            if dependency in sql_by_name:
                resolved |= resolve_dependencies(dependency)
        return resolved | {name: sql_by_name[name]}

    def build_query(name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in resolve_dependencies(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
