"""Reference queries that define each plan's output in plain DuckDB SQL over the raw feeds.

The queries in the `sql` folder are written for clarity and make no attempt to scale; the tests compare
the Spark plans against them. In a query template, `$name` is a parameter, and `{{other name=value}}` inlines
another query as a subquery, with optional parameter overrides.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

from touchtrail.settings import DEFAULT_SETTINGS

_SQL_FOLDER = files(__package__) / "sql"
_DEFAULT_PARAMETERS = {
    "cutoff": DEFAULT_SETTINGS.cutoff,
    "as_of": DEFAULT_SETTINGS.as_of,
    "known_on": "9999-12-31",
    "gap_minutes": DEFAULT_SETTINGS.session_gap_minutes,
    "lookback_days": DEFAULT_SETTINGS.lookback_days,
    "events": "landing_web_events",
}


def names() -> set[str]:
    return {entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir()}


def render_sql(name: str, **overrides: object) -> str:
    """Render the query template `name`. The SQL expects each feed to be registered as a view of the same name."""

    def render_subquery(match: re.Match) -> str:
        subquery_name, *assignments = match[1].split()
        return f"(\n{render_sql(subquery_name, **overrides | dict(pair.split('=') for pair in assignments))})"

    sql = Template(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ).substitute(_DEFAULT_PARAMETERS | overrides)
    return re.sub(r"\{\{(.+?)\}\}", render_subquery, sql)
