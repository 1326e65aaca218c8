"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements live in the `sql` folders next to the jobs. They favor clarity over scalability,
and tests compare job output against them. A `-- uses:` line lists a statement's dependencies.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files("pricetide") / package / "sql" for package in ("plans", "streaming")
]
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement as a single query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read(cte_name)
        for line in _USES_DIRECTIVE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} as (\n{sql})" for cte_name, sql in ctes.items())
    return f"with {cte_sql}\nselect * from {name}"


def _read(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (file := folder / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"there is no statement {name!r}")
