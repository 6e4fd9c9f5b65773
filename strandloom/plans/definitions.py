"""Reference SQL definitions of the job results, written for DuckDB over a study's tables.

Each query specifies a job's expected output without regard to performance, and the tests validate the jobs
against them. A file may begin with ``-- uses: a, b`` to reference other definitions as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


class SqlDefinitions:
    def __init__(self, *folders: Path):
        files = (
            file for folder in folders or [SQL_FOLDER] for file in folder.glob("*.sql")
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _needs(self, name: str) -> dict[str, list[str]]:
        uses_match = re.search(r"^-- uses: (.*)$", self._texts[name], re.MULTILINE)
        graph = {name: uses_match[1].split(", ") if uses_match else []}
        for dependency in graph[name]:
            graph |= self._needs(dependency)
        return graph

    def statement(self, name: str) -> str:
        """Build a self-contained query for a definition, with its dependencies included as CTEs."""
        sorted_tables = TopologicalSorter(self._needs(name)).static_order()
        ctes = ",\n".join(
            f"{table} AS (\n{self._texts[table]})" for table in sorted_tables
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
