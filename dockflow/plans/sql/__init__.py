"""Reference SQL of the report jobs, one ``<query>.sql`` file per query.

Each file states in plain SQL (DuckDB dialect, tables as views under their
names) what the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files(__name__)
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}


ORACLES: dict[str, str] = _load()
