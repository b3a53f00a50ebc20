"""Reference SQL definitions of the plans, run in DuckDB over views named after the raw tables.

The queries in `sql/` define each metric and are not optimized for speed. Tests compare each
plan with its query. A `-- uses: a, b` directive on the first line lists a query's dependencies.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether the plan has a SQL definition. Estimates and fitted models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a plan's SQL query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
