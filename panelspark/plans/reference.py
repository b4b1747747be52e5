"""Reference statements of what the jobs return, as DuckDB SQL.

Each ``sql/<job>.sql`` file is the final SELECT of one job, written against
the common table expressions of ``sql/panel_chain.sql``; the tests run them on
DuckDB over the same Parquet tables and compare the results with Spark's.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_CHAIN = "panel_chain"


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _CHAIN)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name`` (tables are views of the same names)."""
    chain = (_DIR / f"{_CHAIN}.sql").read_text()
    body = (_DIR / f"{name}.sql").read_text()
    chain = "\n".join(line for line in chain.splitlines() if not line.startswith("--"))
    return f"WITH {chain.strip()}\n{body.strip()}\n"
