"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside the plan modules computes one query's result straight
from the input tables, registered as views under their table names.  The tests
run it with DuckDB and compare with the Spark result.  A line
``-- include: <name>`` pulls in the common steps kept in ``<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` with its includes expanded."""
    lines = []
    for line in (_HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql(line.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)
