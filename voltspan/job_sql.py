"""DuckDB SQL stating what some jobs return, kept beside each job's code.

Each ``<job>.sql`` file holds one SELECT over the input tables registered as
views under their names.  ``readings_base.sql`` holds the steps they share
(current export rows, parsed and placed readings, tariffs, manifest, periods)
as common table expressions that are prefixed to every statement.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGES = ["operators", "sources", "plans"]
_ROOT = Path(__file__).resolve().parent
_BASE = _ROOT / "operators" / "readings_base.sql"


def _files() -> dict[str, Path]:
    found = {}
    for pkg in _PACKAGES:
        for path in sorted((_ROOT / pkg).glob("*.sql")):
            if path != _BASE:
                found[path.stem] = path
    return found


def job_sql(name: str) -> str:
    """The complete DuckDB statement for the job ``name``."""
    return compose(_files()[name].read_text())


def compose(body: str) -> str:
    """Prefix a SELECT (which may open with its own WITH) with the shared steps."""
    body = body.strip().rstrip(";")
    base = _BASE.read_text().strip()
    if body[:5].upper() == "WITH ":
        return "WITH\n" + base + ",\n" + body[5:]
    return "WITH\n" + base + "\n" + body


def all_job_sql() -> dict[str, str]:
    """Every job that has job SQL, by name."""
    return {name: job_sql(name) for name in _files()}
