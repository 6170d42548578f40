"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each query lives in the ``sql`` directory next to its job and reads the input tables by name. The
queries document the expected results, and the tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Shared CTEs that other queries can reference, each listed after its dependencies.
_SHARED_STATEMENTS = (
    "extract_cells",
    "typed_scorecard",
    "typed_directory",
    "scorecard_updates",
    "directory_updates",
    "fact_keys",
    "yearly_figures",
)


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named query and prepend the shared CTEs it references."""
    query = _SQL_FILES[name].read_text()
    for cte_name in reversed(_SHARED_STATEMENTS):
        if re.search(rf"\b{cte_name}\b", query):
            cte_sql = _SQL_FILES[cte_name].read_text()
            query = f"WITH {cte_name} AS (\n{cte_sql})\nSELECT * FROM (\n{query})\n"
    return query
