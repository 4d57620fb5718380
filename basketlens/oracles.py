"""Oracle SQL for testing the jobs: plain DuckDB/ANSI queries over the base
tables registered as views under their own names.

Each ``<job>.sql`` file lies beside the job's code and states the job's
result in the simplest shape (plain windows, plain range joins, full
expansions), so it checks the distributed plans rather than mirroring them.
A file may embed another job's SQL as ``({name})``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "sources", "streaming")
_REF = re.compile(r"\{(\w+)\}")


@cache
def _raw() -> dict[str, str]:
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def sql(name: str) -> str:
    """The oracle SQL of a job, with embedded jobs expanded."""
    raw = _raw()

    def expand(text: str, seen: tuple[str, ...]) -> str:
        def sub(match: re.Match) -> str:
            ref = match.group(1)
            if ref in seen:
                raise ValueError(f"oracle SQL cycle through {ref}")
            return expand(_strip_comments(raw[ref]), seen + (ref,))

        return _REF.sub(sub, text)

    return expand(raw[name], (name,)).strip()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in _raw()}
