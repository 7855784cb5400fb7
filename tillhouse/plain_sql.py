"""Load the reference DuckDB SQL that defines each query's result over an export's twelve tables.

The statements live in the `sql/` directory next to each query's code. They favour readability over
scalability, and the tests validate the Spark jobs against them. A `-- uses: a, b` line declares
dependencies on other statements, making them available as relations.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a SQL statement by name, including its dependencies."""
    return with_dependencies(list_statement_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions (CTEs)."""
    files, ctes = list_statement_files(), {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                if name not in ctes:
                    cte_sql = files[name].read_text(encoding="utf-8")
                    collect_dependencies(cte_sql)
                    ctes[name] = cte_sql

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"
