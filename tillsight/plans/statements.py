"""Reference SQL for validating query results against a second engine.

A file may start with ``-- uses: a, b`` to declare dependencies on other files, which are included as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the catalogue, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_sql(name: str, files: dict[str, Path] | None = None) -> str:
    """Build a self-contained DuckDB statement over the input tables."""
    files = files or find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
