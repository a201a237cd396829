"""Jobs wired to lake tables by path: each ``name(spark, root)`` returns a DataFrame.

Some jobs have a reference statement ``name.sql`` beside their module: the
same result stated in plain SQL over the raw tables, used to test the job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
