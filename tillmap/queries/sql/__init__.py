"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file is one SELECT over the input tables. A `-- uses: a, b` line declares dependencies on other
files, which the query references as tables.
"""

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a SQL statement for each file, keyed by name, with dependencies included as CTEs."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    queries = {
        file.stem: file.read_text()
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        directives = re.findall(r"^-- uses: (.*)", queries[name], re.MULTILINE)
        direct_deps = [dep for directive in directives for dep in directive.split(", ")]
        return [
            cte_name
            for dep in direct_deps
            for cte_name in (*resolve_dependencies(dep), dep)
        ]

    def build_statement(name: str) -> str:
        cte_names = dict.fromkeys(resolve_dependencies(name))
        ctes = [
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in cte_names
        ]
        return (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{queries[name]})"
            if ctes
            else queries[name]
        )

    return {name: build_statement(name) for name in queries}
