"""Reference SQL of the queries, for DuckDB over the input tables.

Each ``sql/<query>.sql`` file states in plain SQL what one query returns, over
views named after the input tables. The tests run both and compare results;
the SQL is a second, independent statement of each query's rules.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text. ``{query}`` in a file stands for the text of that query's own file."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    fill = lambda text: re.sub(r"\{([a-z_]+)\}", lambda m: fill(texts[m[1]]), text)
    return {name: fill(text) for name, text in texts.items()}
