"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in a `sql` directory next to the jobs, one file per job. They are written for
clarity rather than scale, and the tests compare each job's output against its statement.
"""

import re
from functools import cache
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return list(_load_job_statements())


def get_job_sql(job_name: str) -> str:
    """Return a job's complete SQL statement over the input tables, including shared CTEs."""
    return prepend_shared_ctes(_load_job_statements()[job_name])


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    shared_ctes = _load_statements("payscope.plans", "sql/shared")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    ctes = [
        f"{name} AS (\n{sql}\n)"
        for name, sql in (required_ctes | {"result": statement}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _load_job_statements() -> dict[str, str]:
    return _load_statements("payscope.plans", "sql") | _load_statements(
        "payscope.streaming", "sql"
    )


@cache
def _load_statements(package: str, folder: str) -> dict[str, str]:
    sql_files = (
        path
        for path in (files(package) / folder).iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8").strip()
        for path in sorted(sql_files, key=lambda path: path.name)
    }
