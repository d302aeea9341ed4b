"""Reference SQL definitions of the queries, in DuckDB's dialect, reading the raw tables by name.

The definitions live in ``sql/`` next to each query's code and favour clarity over scalability.
The tests compare the Spark jobs' output against them. A ``-- uses: a, b`` line declares
dependencies on other definitions.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions() -> dict[str, str]:
    """Return each definition by name as a standalone statement, with its dependencies as CTEs."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def resolve_dependencies(name: str) -> list[str]:
        deps = (
            dep
            for line in _USES_DIRECTIVE_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        )
        return [*(cte for dep in deps for cte in resolve_dependencies(dep)), name]

    def build_statement(name: str) -> str:
        cte_names = dict.fromkeys(resolve_dependencies(name))
        clauses = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in cte_names
        )
        return f"WITH {clauses}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
