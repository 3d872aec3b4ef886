"""Reference DuckDB SQL queries for the jobs, used in tests and as documentation.

The `sql` directory has one subdirectory per job module, plus `shared` for common relations. The
queries favour readability over speed and share no code with the jobs. The placeholder `$name`
expands to the query in `name.sql`, and `$plays` to the plays table. `$name(other)` expands to the
query in `name.sql` with the result of `other.sql` substituted for the plays table.
"""

import re
from importlib.resources import files

_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in (files(__package__) / "sql").iterdir()
    for file in folder.iterdir()
}
_MENTION = re.compile(r"\$(\w+)(?:\((\w+)\))?")


def has_statement(name: str) -> bool:
    """Return whether a job has an exact SQL equivalent. Estimates and fitted models do not."""
    return name in _FILES


def statement(name: str, plays_relation: str = "plays") -> str:
    """Render the named query as a self-contained SELECT over the input tables."""

    def expand_placeholder(match: re.Match) -> str:
        relation, plays_override = match.groups()
        if relation == "plays":
            return plays_relation
        source = f"({statement(plays_override)})" if plays_override else plays_relation
        return f"({statement(relation, source)})"

    return _MENTION.sub(expand_placeholder, _FILES[name].read_text(encoding="utf-8"))
