"""Reference implementations of the corpus jobs in plain DuckDB SQL over the same tables.

The queries use all-pairs comparisons, so they are only suitable for small tables.
"""

from importlib.resources import files


def statement(job_name: str) -> str:
    """Load the SQL for the named job."""
    return files(__package__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
