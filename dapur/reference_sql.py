"""DuckDB SQL that states what some queries return, kept beside their code.

Each ``<query>.sql`` file computes the query's result with its default
parameters over views named after the tables. Tests run it in DuckDB and
compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str | None:
    path = sql_files().get(name)
    return path.read_text() if path else None


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
