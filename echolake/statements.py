"""Plain SQL that states what a query returns, in DuckDB's dialect. The tests compare the two.

Each statement lies in the ``sql`` folder of its query's package and reads the input datasets by
name. A line ``-- uses: a, b`` names other statements that it reads as if they were tables.
Shared statements read bronze rows from ``results``. Those are the stored ones, unless the query
names another statement in a line ``-- results: c``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RESULTS_PATTERN = re.compile(r"^-- results: (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    """Whether SQL states that query. It can't for estimates, samples and models."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """A statement, complete with all that it uses."""
    source = _RESULTS_PATTERN.search(_load_sql_files()[name])
    texts = _load_sql_files() | {
        "results": _load_sql_files()[source[1] if source else "stored_results"]
    }

    def with_used(part: str) -> list[str]:
        used = [
            other
            for line in _USES_PATTERN.findall(texts[part])
            for other in line.split(", ")
        ]
        return [inner for other in used for inner in with_used(other)] + [part]

    parts = [f"{part} AS (\n{texts[part]})" for part in dict.fromkeys(with_used(name))]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
