"""DuckDB reference queries for the jobs, run over views named after the input tables.

Tests compare job output against these queries, so they favour clarity over performance. Leading
``-- uses: a, b`` lines declare dependencies on other queries, in this directory or ``steps/``,
which can then be referenced as tables.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build a job's reference query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f'"{step}" AS (\n{sql})' for step, sql in _load_sql_steps(name).items()
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'


def _load_sql_steps(name: str) -> dict[str, str]:
    path = SQL_DIR / f"{name}.sql"
    sql = (path if path.exists() else SQL_DIR / "steps" / path.name).read_text(
        encoding="utf-8"
    )
    steps: dict[str, str] = {}
    while sql.startswith(USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
            steps |= _load_sql_steps(dependency.strip())
    return steps | {name: sql}
