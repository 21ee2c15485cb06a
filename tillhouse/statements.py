"""Load reference SQL statements used to validate query results against a second engine.

Each package stores them in its `sql` folder. They use DuckDB's dialect, query the tables of a data
folder, and favour clarity over efficiency. A statement declares its dependencies in a line such as
`-- uses: first, second AS other_name`; later dependencies can reference earlier ones.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Load the named statement as a single query, with its dependencies inlined as CTEs."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"found {len(paths)} statements named {name}")
    sql = paths[0].read_text(encoding="utf-8")
    dependencies = [
        entry.split()
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{statement(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
