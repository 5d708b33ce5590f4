"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name,
over views named after the tables; tests compare the two.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
