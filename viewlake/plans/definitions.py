"""Reference SQL defining the expected results of the built-in queries, independently of Spark.

The files in `sql/` target DuckDB and read from views named after the input tables. A `{{name}}`
placeholder expands to the query in the file of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load a SQL query or shared subquery, expanding its placeholders recursively."""
    template = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
