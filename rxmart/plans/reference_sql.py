"""Reference SQL (DuckDB dialect) that states what each job returns.

Each ``<name>.sql`` file in this folder is the SELECT for one table or job,
written over the raw extracts (as views named after them) and over other
tables of this folder by name. :func:`reference_sql` prepends the tables a
statement uses as common table expressions, giving one self-contained query.
The statements serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")



def available() -> list[str]:
    """Names with a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _uses(name: str, names: set[str]) -> list[str]:
    words = set(re.findall(r"\b[a-z_0-9]+\b", _text(name)))
    return sorted(n for n in names if n != name and n in words)


def reference_sql(name: str) -> str:
    """Self-contained DuckDB query for ``name``."""
    names = set(available())
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n, names):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    code = _strip_comments(body)
    head = re.match(r"(?is)^with(\s+recursive)?\s+", code)
    if head:
        keyword = "WITH RECURSIVE" if head.group(1) else "WITH"
        return f"{keyword} {ctes},\n{code[head.end():]}"
    return f"WITH {ctes}\n{code}"


def _strip_comments(sql: str) -> str:
    """The statement without full-line ``--`` comments."""
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()
