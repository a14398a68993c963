"""Reference implementations of each job in plain DuckDB SQL.

Each package keeps these queries in its ``sql`` folder, one file per result. They favour clarity
over scalability, and the tests compare the Spark jobs' output against them. A query selects from
the source tables by name, and from the other queries declared on its ``-- uses:`` lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map query names to SQL files for all packages, including those under ``extra_roots``."""
    roots = [Path(__file__).parent, *extra_roots]
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_sql_definition(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a self-contained query with all its dependencies inlined as CTEs."""
    sql_files = find_sql_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_DIRECTIVE.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_list = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_list}\nSELECT * FROM {name}"
