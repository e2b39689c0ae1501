"""Reference SQL for DuckDB that states what a query returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file is the final SELECT of one query; it is evaluated
after the layer definitions in ``sql/layers.sql``, over views named after the
given tables. A query whose input differs from the given tables (a run that
first loads a day) has ``sql/<name>.pre.sql``: table expressions placed before
the layers, which redefine the raw tables it builds on.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("ledgerlake.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("ledgerlake.operators").joinpath("sql")
    return sorted(
        p.name[:-4]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and not p.name.endswith(".pre.sql") and p.name != "layers.sql"
    )


def reference_sql(name: str) -> str:
    """A standalone DuckDB statement for query ``name``."""
    folder = resources.files("ledgerlake.operators").joinpath("sql")
    pre = folder.joinpath(f"{name}.pre.sql")
    head = (pre.read_text(encoding="utf-8").strip() + ",\n") if pre.is_file() else ""
    return "WITH " + head + _read("layers").strip() + "\n" + _read(name).strip()
