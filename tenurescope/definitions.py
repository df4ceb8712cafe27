"""Reference SQL implementations of the jobs, used as test oracles and as documentation.

The queries use the DuckDB dialect and live in the `sql` directory next to each job. A query can
include another as a subquery with a `{{query_name}}` placeholder.
"""

import re
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return all queries by name, with subquery placeholders expanded recursively."""
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    templates = {path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)}

    def expand_query(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_query(match[1])})",
            templates[name],
        )

    return {name: expand_query(name) for name in templates}
