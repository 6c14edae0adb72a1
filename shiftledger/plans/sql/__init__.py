"""Reference implementations of the built-in queries in plain DuckDB SQL, one file per query.

The files use range joins, unbounded windows and recursion, and are not optimized for scale. They
serve as a readable specification and an independent check on the Spark plans. A file may read other
queries' results as tables by declaring them in a first line of the form ``-- uses: a, b``. With
``a as b``, result ``a`` replaces the table or result ``b`` in everything listed after it.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses: "


@cache
def names() -> frozenset[str]:
    """Return the names of the queries that have a SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return frozenset(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        sql = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
