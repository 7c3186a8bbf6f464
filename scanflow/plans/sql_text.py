"""Expected-result SQL kept beside the reports.

Each ``sql/NAME.sql`` file states, in plain DuckDB SQL over the raw tables
registered as views under their names, what report ``NAME`` returns. The
tests run both and compare; the SQL is not used by the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of ``sql/{name}.sql``."""
    return resources.files("scanflow.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of all reports that have expected-result SQL."""
    folder = resources.files("scanflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
