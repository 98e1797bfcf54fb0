"""Reference SQL queries that the tests use to verify job output.

Each job's query is stored in ``<job>.sql`` next to its module. Queries are written in DuckDB SQL against views named
after the landed tables, and may use the definitions in ``plans/shared_definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(job: Callable) -> str | None:
    """Return a self-contained query equivalent to the job, or None if the job has no SQL equivalent."""
    query_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    definitions_file = files("roadledger.plans") / "shared_definitions.sql"
    return f"{definitions_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
