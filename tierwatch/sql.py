"""Reference SQL for checking queries with an independent engine (DuckDB).

Each query with a reference statement has a ``<query>.sql`` file beside the
job module that builds it, in ``tierwatch/plans``. A line
``-- include: <name>`` stands for the common table expression in
``<name>.sql`` (for example the decoded records). Statements read the tables
registered as views under their names.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "plans")
_PARTS = {"decoded_records", "controller_walk"}


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            part = line[len("-- include: "):].strip()
            lines += [l for l in _read(part).splitlines() if not l.startswith("--")]
        else:
            lines.append(line)
    return "\n".join(lines)


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    out = {}
    for fname in sorted(os.listdir(_SQL_DIR)):
        name, ext = os.path.splitext(fname)
        if ext == ".sql" and name not in _PARTS:
            out[name] = _expand(_read(name))
    return out
