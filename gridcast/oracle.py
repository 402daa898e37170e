"""Reference SQL kept beside the queries it states, for comparing results in tests.

Each ``<name>.sql`` file in ``gridcast/plans`` states, in plain SQL over the landed tables
(each table a view under its own name), what the query of that name returns. A line that starts
with ``-- WITH <part>`` stands for the common table expressions of ``shared/<part>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def _whole(text: str) -> str:
    """``text`` with its shared parts in place of the lines that name them."""
    part = lambda m: _whole((SQL_DIR / "shared" / f"{m[1]}.sql").read_text()).split("\n", 1)[1].rstrip("\n")
    return re.sub(r"^-- WITH (\w+)", part, text, flags=re.M)


def reference_sql() -> dict[str, str]:
    """Name -> SQL text of every query that has one."""
    return {p.stem: _whole(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
