"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The statements in ``plans/sql`` and ``streaming/sql`` favour clarity over speed and share no code
with the Spark jobs, so they can independently verify results on data that fits on one machine. A
statement depends on another by referencing its name after ``FROM`` or ``JOIN``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the raw SQL statements, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def steps(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    dependencies, pending = {}, [name]
    while pending:
        step = pending.pop()
        if step not in dependencies:
            dependencies[step] = sorted(
                statements().keys() & _TABLE_NAME.findall(statements()[step])
            )
            pending += dependencies[step]
    return list(TopologicalSorter(dependencies).static_order())


def definition(name: str) -> str:
    """Build a self-contained query for a job's result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{statements()[step]})" for step in steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
