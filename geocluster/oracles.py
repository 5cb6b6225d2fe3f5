"""Reference SQL: DuckDB statements stating what some of the jobs return.

Each ``plans/sql/<query>.sql`` file is a plain statement over the photo
tables registered as views under their own names. Files starting with ``_``
are shared fragments: ``{name}`` inserts fragment ``_name.sql`` (or another
query's statement) as a subquery, and ``{geo_distance(lat1, lon1, lat2, lon2)}``
inserts the 2-D distance in metres. The files are the library's own
executable specification; the test suite runs them next to the Spark jobs
and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

_PLACEHOLDER = re.compile(r"\{([a-z][a-z0-9_]*)(?:\(([^)]*)\))?\}")


def _texts() -> tuple[dict[str, str], dict[str, str]]:
    fragments, statements = {}, {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        target = fragments if path.name.startswith("_") else statements
        target[path.stem.lstrip("_")] = path.read_text().strip().rstrip(";")
    return fragments, statements


def _expand(text: str, fragments: dict[str, str], statements: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("reference SQL fragments nest too deeply")

    def replace(match: re.Match) -> str:
        name, args = match.group(1), match.group(2)
        body = fragments.get(name, statements.get(name))
        if body is None:
            raise KeyError(f"unknown reference SQL fragment {name!r}")
        if args is not None:
            for i, arg in enumerate(a.strip() for a in args.split(",")):
                body = body.replace("{" + ("lat1", "lon1", "lat2", "lon2")[i] + "}", arg)
            return _expand(body, fragments, statements, depth + 1)
        return _expand(body, fragments, statements, depth + 1)

    return _PLACEHOLDER.sub(replace, text)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, with shared fragments filled in."""
    fragments, statements = _texts()
    return {name: _expand(text, fragments, statements) for name, text in statements.items()}
