"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

Each package keeps `sql/<query>.sql` next to its queries, and the tests compare their results. Files
whose name starts with an underscore are include-only fragments. A file includes another with
`{{name}}`. `{{input}}` is a placeholder for the bronze rows: it expands to `raw_sales` by default,
or to `rows` in a file included with `{{name of rows}}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)(?: of (.+?))?\}\}")


def load_statements() -> dict[str, str]:
    """Return fully expanded SQL by query name. The SQL reads views named after the extracts."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {file.stem: file.read_text("utf-8") for file in files}

    def render_template(name: str, input_relation: str) -> str:
        def resolve_include(match: re.Match[str]) -> str:
            return (
                input_relation
                if match[1] == "input"
                else f"(\n{render_template(match[1], match[2] or input_relation)})"
            )

        return _INCLUDE.sub(resolve_include, templates[name])

    return {
        name: render_template(name, "raw_sales")
        for name in templates
        if not name.startswith("_")
    }
