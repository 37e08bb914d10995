"""Reference SQL for validating Spark query results on small datasets.

Each query's SQL is stored as ``sql/<function name>.sql`` in the query's package. It runs on DuckDB
against the raw tables, and may use the shared definitions in ``claimlake/sql/shared_terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the complete SQL statement for ``query``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_sql = (Path(__file__).parent / "sql" / "shared_terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
