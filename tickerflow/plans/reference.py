"""Reference SQL for the jobs whose result can be stated exactly.

Each `sql/<query>.sql` file states, in DuckDB SQL over the landed tables
(registered as views under their own names), what the job of the same name
returns with its default parameters. The conformed tables every query starts
from (`mentions`, `bars`, `quarters`) are defined once and put in front of
each statement as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# File stems that define shared tables rather than queries, and their CTE names.
SHARED = {
    "mentions_table": "mentions",
    "bars_table": "bars",
    "quarters_table": "quarters",
    "listed_table": "listed",
    "payload_bars_table": "payload_bars",
    "articles_table": "articles",
    "article_scores_table": "article_scores",
    "indicator_rows_table": "feature_rows_indicators",
    "feature_rows_table": "feature_rows",
    "feature_table_table": "feature_table_rows",
}


def _body(path: Path) -> str:
    return "\n".join(
        line for line in path.read_text().splitlines() if not line.lstrip().startswith("--")
    ).strip()


def reference_sql() -> dict[str, str]:
    """Query name to one standalone DuckDB statement."""
    shared = ",\n".join(
        f"{name} AS (\n{_body(SQL_DIR / f'{stem}.sql')}\n)" for stem, name in SHARED.items()
    )
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in SHARED:
            continue
        out[path.stem] = f"WITH {shared}\nSELECT * FROM (\n{_body(path)}\n) AS result"
    return out
