"""DuckDB reference queries for the output of the jobs under their default settings.

The queries favor readability over scalability and read from views named after the input tables.
Tests compare job output against them. ``$name`` is a placeholder for the query in ``name.sql``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
