"""Independent DuckDB SQL reference implementations of the built-in queries.

Each file in ``sql`` is named for what it computes and may include another as ``${name}``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all statements, including shared subqueries."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Load a query, inlining references. Source tables must be registered under their own names."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"(\n{load_statement(match[1])})", template
    )
