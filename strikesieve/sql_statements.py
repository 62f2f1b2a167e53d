"""Reference DuckDB SQL for each query, stored in `sql/<name>.sql` next to the query's code.

The statements are written for clarity rather than scale, and the tests compare query results against them.
"""

import re
from importlib.resources import files
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlStatements:
    """SQL statements loaded from the given packages. A statement that one references by name is included as a CTE."""

    def __init__(self, *packages: str):
        paths = (
            path
            for package in packages
            for path in Path(str(files(package))).glob("*/sql/*.sql")
        )
        self._bodies = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._bodies

    def __getitem__(self, name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{self._bodies[cte_name]})"
            for cte_name in self._with_those_it_uses(name)
        )
        return f"WITH RECURSIVE\n{',\n'.join(ctes)}\nSELECT * FROM {name}"

    def _with_those_it_uses(self, name: str) -> list[str]:
        direct_deps = (
            ref
            for ref in _RELATION_PATTERN.findall(self._bodies[name])
            if ref in self and ref != name
        )
        return [
            *dict.fromkeys(
                dep for ref in direct_deps for dep in self._with_those_it_uses(ref)
            ),
            name,
        ]
