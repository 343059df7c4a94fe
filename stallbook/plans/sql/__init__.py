"""Reference implementations of each job in plain DuckDB SQL over the exported tables.

The queries favor readability over performance, and the tests compare each job with its reference query. In a query,
`$name` expands to the contents of `name.sql` as a subquery.
"""

import re
from importlib.resources import files


def render_sql(name: str) -> str:
    """Return the SQL for `name`, with all referenced queries recursively inlined."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{render_sql(match[1])})", template)


def names() -> list[str]:
    """Return the sorted names of all queries."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
