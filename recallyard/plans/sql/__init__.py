"""Reference implementations of the plans in plain DuckDB SQL over the extracts.

Each file is named after the result it computes and favours clear correctness over performance.
Timestamps are timezone-naive UTC. Non-deterministic columns, such as wall-clock times, are omitted.

A `-- uses:` directive lists other files that the statement references as CTEs. A `-- given:`
directive overrides an extract with another file's result for everything downstream.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(re.findall(r"-- uses: (.*)", _read_sql(name))).split()
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def statement(name: str) -> str:
    """Build the executable SQL statement for the named result."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    for extract, override in reversed(
        re.findall(r"-- given: (\w+) = (\w+)", _read_sql(name))
    ):
        query = f"WITH {extract} AS MATERIALIZED (\n{statement(override)})\nSELECT * FROM ({query})"
    return query
