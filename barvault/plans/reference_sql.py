"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file states, for DuckDB over the raw tables
registered as views under their own names, what the query of the same name
returns. The files are independent statements of the same rules and serve as
an executable check of the Spark jobs; nothing in the library runs them. A
file may use the result of another query by its name in braces.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query that has one."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{whole(m[1])})" if m[1] in texts else m[0], texts[name])

    return {name: whole(name) for name in texts}
