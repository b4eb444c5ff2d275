"""Reference SQL (DuckDB dialect) stating what a query returns, kept beside
the pipelines as an independent check of them.  A line ``-- include: NAME``
pulls in the shared prefix ``sql/NAME.sql``."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include:"):
            lines.append(load(line.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)
