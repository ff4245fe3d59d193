"""Finds the plain SQL that states what a query must return.

The statements are written for DuckDB, over views named like the tables of a data folder, and serve
as an independent check of the Spark code. Each lies in the folder ``sql`` beside its query, under
the query's name. A line ``-- uses: a, b`` offers other statements as tables of their names.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """The complete statement for a query function, or None if it has none."""
    own_folder = Path(inspect.getfile(query)).parent / "sql"
    if not (own_folder / f"{query.__name__}.sql").exists():
        return None
    paths = [*Path(__file__).parent.glob("*/sql/*.sql"), *own_folder.glob("*.sql")]
    by_name = {path.stem: path for path in paths}
    statements: dict[str, str] = {}

    def add(name: str) -> None:
        text = by_name[name].read_text(encoding="utf-8")
        for line in _USES_DIRECTIVE.findall(text):
            for used in line.split(","):
                add(used.strip())
        statements.setdefault(name, text)

    add(query.__name__)
    tables = ",\n".join(f"{name} AS (\n{text})" for name, text in statements.items())
    return f"WITH {tables}\nSELECT * FROM {query.__name__}"
