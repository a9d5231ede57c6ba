"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``*.sql`` file in ``kpiforge/plans/sql_reference/`` states in plain SQL what the
job of the same name returns; the test suite runs it in DuckDB (with the
tables registered as views under their names) and compares the rows with the
Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("kpiforge.plans") / "sql_reference"
    out = {}
    if folder.is_dir():
        for f in sorted(folder.iterdir()):
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
