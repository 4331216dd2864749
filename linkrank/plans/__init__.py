"""End-to-end jobs over a folder of dump tables, each a function of (spark, data_dir).

Beside the job modules lie ``<name>.sql`` files: DuckDB SQL over the same
tables (registered as views under their table names) stating what each job
returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
