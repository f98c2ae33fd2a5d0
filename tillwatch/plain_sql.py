"""DuckDB SQL reference implementations of each query, used by tests to validate the Spark jobs.

The statements are in the `sql` directory next to the query's code and favour readability over speed. They expect
a data directory's tables to be registered as views. A `{{name}}` placeholder expands to the statement `name`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load the statement `name` and expand its placeholders, searching this package and then `extra_roots`."""
    for root in (_PACKAGE_DIR, *extra_roots):
        for sql_file in root.glob(f"*/sql/{name}.sql"):
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"\n{load_statement(match[1], *extra_roots)}",
                sql_file.read_text(),
            )
    raise KeyError(f"no SQL statement is named {name}")
