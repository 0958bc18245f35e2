"""Reference DuckDB SQL that defines the expected result of each query.

The statements in the ``sql`` directory are written for clarity rather than scale, and the tests compare
the Spark results against them. A directive such as ``-- uses: scored`` lists the shared statements
to include as CTEs, and ``x as y`` substitutes statement ``x`` for ``y``.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Build a self-contained query from a SQL file and its dependencies, to run on views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, alias: str | None = None) -> None:
        sql = (files(__package__) / "sql" / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()
