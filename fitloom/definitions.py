"""Reference SQL queries for job results, stored in a ``sql`` directory next to the jobs.

The queries run on DuckDB against views named after the input tables, and favour clarity over
scalability. The tests compare each job's output with that of its reference query.
"""

from collections.abc import Callable
from importlib import resources


def load_sql_definition(job: Callable) -> str | None:
    """Return the query in ``sql/<job name>.sql``, or None if the job has no SQL equivalent."""
    path = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.is_file() else None
