"""DuckDB reference SQL for each exact query, stored in its topic's ``sql`` directory.

The SQL favors clarity over performance, and the tests compare each query's output against it. It is never
run by a Spark job. Amounts are integer cents until the final step.
"""

import re
from collections.abc import Iterable, Mapping
from importlib import resources

from claimtally.catalog import TOPICS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_files(topics: Iterable[str] = TOPICS) -> dict[str, str]:
    """Return the contents of every file in the topics' ``sql`` directories, keyed by name."""
    sql_dirs = (resources.files(f"claimtally.{topic}") / "sql" for topic in topics)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def build_statement(name: str, extra_files: Mapping[str, str] | None = None) -> str:
    """Build a single statement from the SQL file ``name``, to run against views named after the tables.

    A file declares its dependencies in ``-- uses:`` lines, and they become common table expressions (CTEs).
    A dependency written ``a as b`` substitutes file ``a`` for ``b`` throughout the statement.
    """
    sql_by_name = {**load_sql_files(), **(extra_files or {})}
    ctes: dict[str, str] = {}

    def add_cte(file_name: str, alias: str) -> None:
        if alias in ctes:
            return
        for line in _USES_PATTERN.findall(sql_by_name[file_name]):
            for dependency in line.split(", "):
                dep_name, _, dep_alias = dependency.partition(" as ")
                add_cte(dep_name, dep_alias or dep_name)
        ctes[alias] = sql_by_name[file_name]

    add_cte(name, "result")
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"
