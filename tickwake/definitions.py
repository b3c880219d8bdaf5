"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps its query definitions in its ``sql`` folder, one file per result. They favor
clarity over scalability and take a different approach from the Spark plans; the tests compare the
two. A ``-- uses: a, b`` line declares the other definitions that a file reads as tables. An ``{a}``
placeholder inlines the full SQL of definition ``a``, evaluated against the tables in scope there.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_files())


def sql(name: str) -> str:
    """Build a self-contained SQL query for ``name`` over views named after the source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            query = _files()[cte_name].read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = re.sub(
                r"\{([a-z_]+)\}", lambda match: sql(match[1]), query
            )

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
