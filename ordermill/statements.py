"""Reference SQL that defines the expected query results for testing the Spark code.

Each package stores its statements in its ``sql`` directory, written in DuckDB SQL against the input tables.
A ``-- uses: a, b`` header on the first line lists files of common table expressions (CTEs) to prepend.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"


def sql_statement(name: str) -> str:
    """Build the full SQL statement for the query ``name``, including its CTE dependencies."""
    sql_by_name: dict[str, str] = {}

    def load_fragment(fragment_name: str) -> None:
        (path,) = _PACKAGE.glob(f"*/sql/{fragment_name}.sql")
        sql = path.read_text(encoding="utf-8").strip()
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                load_fragment(dependency.strip())
        sql_by_name.setdefault(fragment_name, sql)

    load_fragment(name)
    query = sql_by_name.pop(name)
    ctes = ",\n".join(sql_by_name.values())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query
