"""Publish the warehouse to the Spark catalog so any session can query it with SQL.

Each stored table becomes a view over the folders of its current version, in the schema named after
its layer. Staging views are defined over the raw views. No data is copied. Views last only as long
as the catalog, so sharing them across applications requires a metastore.
"""

import re
from collections import defaultdict

from pyspark.sql.types import StructType

from ledgerwake.banking import TABLES
from ledgerwake.plans.staging import staging_view_sql
from ledgerwake.schema import RAW_SCHEMA
from ledgerwake.sources.files import escape_glob
from ledgerwake.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

# Internal columns used only by the jobs.
_HELPER_COLUMNS = ("position", "digest", "recorded_at")


def publish_catalog(warehouse: Warehouse) -> list[str]:
    """Create or replace views over the current raw, staging and gold tables; return their names."""
    views = {}
    for table in TABLES:
        raw_view = f"{BRONZE}.{table.name}_raw"
        views[raw_view] = _scan_sql(warehouse.raw(table).version().folders, RAW_SCHEMA)
        views[f"{SILVER}.stg_{table.name}"] = staging_view_sql(table, raw_view)
    for name, gold_table in warehouse.tables(GOLD).items():
        version = gold_table.version()
        views[f"{GOLD}.{name}"] = _scan_sql(version.folders, version.schema)

    for layer in (BRONZE, SILVER, GOLD):
        location = warehouse.path("schemas", layer).replace("'", r"\'")
        warehouse.spark.sql(
            f"create schema if not exists {layer} location '{location}'"
        )
    for name, query in views.items():
        warehouse.spark.sql(f"create or replace view {name} as {query}")
    return list(views)


def _scan_sql(folders: set[str], schema: str) -> str:
    """Build a SELECT over the Parquet folders, using one glob pattern per file system."""
    fields = [
        field
        for field in StructType.fromDDL(schema)
        if field.name not in _HELPER_COLUMNS
    ]
    typed_nulls = ", ".join(
        f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in fields
    )
    columns = ", ".join(field.name for field in fields)
    paths_by_fs = defaultdict(list)
    for folder in sorted(folders):
        file_system, path = re.fullmatch("([^:/]+:(?://[^/]*)?)/(.*)", folder).groups()
        # Escape twice because Hadoop strips one level of escaping during brace expansion.
        escaped = escape_glob(escape_glob(path)).replace(",", r"\,")
        paths_by_fs[file_system].append(escaped.replace("`", "``"))
    scans = [
        f"select {columns} from parquet.`{fs}/{{{','.join(paths)}}}`"
        for fs, paths in paths_by_fs.items()
    ]
    return " union all ".join(scans or [f"select {typed_nulls} where false"])
