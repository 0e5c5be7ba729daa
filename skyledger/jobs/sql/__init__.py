"""Reference DuckDB SQL for each job's result, written against views named after the tables.

There is one directory per job module and one file per job. The queries are not designed to scale;
they document the expected results, and the tests compare job output against them. The wording of a
rejection's `reason` is not part of the result contract, so the queries omit that column.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including the CTEs it uses from `terms.sql`."""
    (path,) = _SQL_DIR.glob(f"*/{job_name}.sql")
    return prepend_shared_ctes(path.read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that `query` depends on, directly or transitively."""
    required_ctes = []
    for cte in reversed((_SQL_DIR / "terms.sql").read_text().strip().split("\n\n")):
        cte_name = re.search(r"^(\w+)", cte, re.MULTILINE).group(1)
        if re.search(rf"\b{cte_name}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, cte)
    if not required_ctes:
        return query
    definitions = ",\n".join(required_ctes)
    return f"WITH\n{definitions}\nSELECT * FROM (\n{query})"
