"""Reference SQL (DuckDB dialect) stating what each report returns.

Each report's SQL lives beside its code as ``sql/<name>.sql``. It reads the raw tables, other
reports by name, or clean orders: ``clean`` from the order feed, ``clean_corrected`` after
corrections, ``clean_consolidated`` from every source. :func:`reference_sql` returns one
complete statement over the raw tables, for checking the Spark jobs against DuckDB.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_DIRS = [_ROOT / "plans" / "sql", _ROOT / "operators" / "sql", _ROOT / "streaming" / "sql",
         _ROOT / "sources" / "sql"]
_PARTS = _ROOT / "plans" / "sql" / "parts"
# Each set of clean orders: the rules over these orders.
CLEAN = {"clean": "kept_orders", "clean_corrected": "corrected_orders", "clean_consolidated": "consolidated_orders"}


def _read(name: str) -> str:
    path = next(d / f"{name}.sql" for d in [*_DIRS, _PARTS] if (d / f"{name}.sql").exists())
    return "\n".join(line for line in path.read_text().splitlines() if not line.lstrip().startswith("--")).strip()


def _with(tables: dict[str, str], body: str) -> str:
    """``body`` with each of ``tables`` defined before it."""
    if not tables:
        return body
    head = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"{head},\n{body[5:]}" if body.upper().startswith("WITH ") else f"{head}\n{body}"


def available() -> list[str]:
    """Names of all reports with reference SQL."""
    return sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One DuckDB statement for report ``name`` over the raw tables."""
    body = _read(name)
    tables = {t: _with({"kept": reference_sql(kept)}, _read("clean_rules"))
              for t, kept in CLEAN.items() if re.search(rf"\b{t}\b", body)}
    named = {*available(), *CLEAN.values()} - {name}
    for t in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
        if t in named:
            tables[t] = reference_sql(t)
    return _with(tables, body)
