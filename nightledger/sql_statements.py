"""Reference SQL statements, stored alongside the jobs, that define each job's expected output.

They target DuckDB, using views named after the input tables, and favour simplicity over scalability so that they
provide an independent check. ``{{name}}`` includes the statement in ``name.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_statements() -> dict[str, str]:
    """Return all SQL statements keyed by file stem, with includes expanded recursively."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
