"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

The queries deliberately ignore scalability: they join entire contigs and unnest individual bases. This keeps
them independent of the jobs' algorithms, so they can be used to validate the job results.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def load_sql(name: str, folder: Path = _SQL_FOLDER) -> str:
    """Load the query in ``NAME.sql``, prepending the dependencies listed on its ``-- uses:`` line as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(path: Path) -> None:
        sql = path.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(_SQL_FOLDER / f"{dependency}.sql")
        ctes[path.stem] = sql

    add_cte(folder / f"{name}.sql")
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
