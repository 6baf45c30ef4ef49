"""SQL statements that state what some jobs return, for checking them in DuckDB.

Each ``<name>.sql`` file lives beside the code of the job it describes and
reads the tables as views under their own names.  Parameters are written as
``${name}`` and filled in here.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_FOLDERS = ("operators", "plans")


def statement(name: str, **params) -> str:
    """The SQL of job ``name`` with its parameters filled in."""
    for folder in _FOLDERS:
        path = files("tablewatch") / folder / f"{name}.sql"
        if path.is_file():
            return Template(path.read_text()).substitute({k: str(v) for k, v in params.items()})
    raise KeyError(f"no SQL statement named {name!r}")


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        for entry in (files("tablewatch") / folder).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
