"""Reference statements: what a job returns, as DuckDB SQL over the source tables."""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Names of all statements; each is also the name of a job."""
    files = resources.files("fitrelay.plans").iterdir()
    return sorted(file.name[:-4] for file in files if file.name.endswith(".sql"))


def statement(name: str) -> str:
    """The text of a statement, with each ``{name}`` in it replaced by that statement."""
    text = resources.files("fitrelay.plans").joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"(\n{statement(other[1])}\n)", text)
