"""Reference SQL definitions, used to validate results with DuckDB.

Each definition is a ``.sql`` file next to the code that computes the same result on Spark. Lines
like ``-- uses: a, b`` declare its dependencies on other definitions.
"""

import re
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str, search_dir: Path = _DEFINITIONS_DIR) -> str:
    """Load a SQL definition from under ``search_dir``, inlining its dependencies as CTEs."""
    path = next(search_dir.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is named {name}")
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_definition(name)}\n)" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
