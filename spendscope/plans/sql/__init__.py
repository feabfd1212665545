"""Reference DuckDB SQL defining the expected output of each exact report.

The statements favour clarity over speed, and the tests validate the Spark plans against them. In a
template, ``$as_of`` is the as-of date, ``$name`` inlines another statement as a subquery, and
``$name(-3)`` evaluates that subquery as of three months earlier.
"""

from __future__ import annotations

import re
from datetime import date
from importlib.resources import files

from spendscope.periods import DEFAULT_AS_OF, add_months


def names() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_statement(name: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Render a SQL template as a self-contained statement over the source tables."""

    def expand_placeholder(match: re.Match) -> str:
        if match["name"] == "as_of":
            return f"DATE '{as_of}'"
        return f"(\n{render_statement(match['name'], add_months(as_of, int(match['months'] or 0)))})"

    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(?P<name>[a-z_]+)(\((?P<months>[+-]\d+)\))?", expand_placeholder, template
    )
