"""DuckDB reference SQL for testing query results.

``sql/<query>.sql`` defines a query over the exported tables. A file may select from any other by
name, including the intermediate results in ``sql/shared``. The SQL favours readability over
scalability. JSON strings are compared as parsed values because their formatting can differ.
"""

import re
from functools import cache
from importlib.resources import files

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL; approximate and ML queries do not."""
    return name in _load_definitions()


def statement(name: str) -> str:
    """Build a self-contained SELECT for the query, with its dependencies as CTEs."""
    definitions = _load_definitions()
    ctes: dict[str, str] = {}

    def collect_ctes(relation: str) -> None:
        for dependency in _RELATION_PATTERN.findall(definitions[relation]):
            if dependency in definitions and dependency not in ctes:
                collect_ctes(dependency)
        ctes[relation] = f"{relation} AS (\n{definitions[relation]})"

    collect_ctes(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    entries = [*sql_dir.iterdir(), *(sql_dir / "shared").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }
