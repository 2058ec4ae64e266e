"""Whole jobs and named queries. Each public function takes ``(spark, data_dir)``,
reads the tables it needs from ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states what query ``name`` returns, over tables
    registered as views under their own names; ``None`` when there is none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
