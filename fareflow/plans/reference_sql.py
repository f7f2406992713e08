"""Reference SQL for reports whose result plain SQL can state exactly.

Each ``sql/<report>.sql`` file is written for DuckDB over the source tables
registered as views under their table names (``hv_trips``, ``legacy_trips``,
``taxi_zones``, ``platform_names``, ``surge_features``, ``scored_trips``). The
tests run it next to the Spark job and compare the rows. A first line
``-- uses: a b`` prepends the common table expressions of
``sql/fragments/a.sql`` and ``b.sql`` (loaded trips, cleaned trips, ...) so the
shared stages are written once.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the reports with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete SQL text of one report."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if not first.startswith("-- uses:"):
        return body
    parts = [(SQL_DIR / "fragments" / f"{frag}.sql").read_text().strip()
             for frag in first.split(":", 1)[1].split()]
    rest = rest.lstrip()
    joiner = "\n" if rest.startswith(",") else "\n"
    return "WITH " + ",\n".join(parts) + joiner + rest
