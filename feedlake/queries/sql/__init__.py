"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

Each file is one SELECT over the dataset's tables. A ``-- uses: a, b`` line declares dependencies on
other files, which become available as CTEs. These statements favor readability over performance.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return each SQL file's statement by name, with its dependencies included as CTEs."""
    sql_dirs = [Path(__file__).parent, *extra_dirs]
    sql_by_name = {
        p.stem: p.read_text("utf-8")
        for sql_dir in sql_dirs
        for p in sql_dir.glob("*.sql")
    }
    dependencies = {
        name: re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        )
        for name, sql in sql_by_name.items()
    }
    topological_order = list(TopologicalSorter(dependencies).static_order())

    def get_transitive_dependencies(name: str) -> set[str]:
        return set(dependencies[name]).union(
            *map(get_transitive_dependencies, dependencies[name])
        )

    def build_statement(name: str) -> str:
        cte_names = [
            *sorted(get_transitive_dependencies(name), key=topological_order.index),
            name,
        ]
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
