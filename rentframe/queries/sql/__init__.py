"""Independent DuckDB SQL implementations of the queries, used as references in tests.

Each file is one SELECT over the input tables. A first line such as ``-- uses: clean_leases``
declares dependencies on other files, which the query can then reference as tables.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    dependencies = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            dependencies |= _load_with_dependencies(dependency.strip())
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
