"""Exactly-once, multi-table batch writes to the source table replicas.

A batch first computes and stages the final state of every changed row, then writes a manifest,
which is its commit point. The rows are then upserted by key, which is idempotent, and the manifest
is marked as done. A batch interrupted before writing its manifest leaves the tables unchanged; one
interrupted afterwards is rolled forward before any other batch is processed.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgerwake.operators.merge import MergeRule
from ledgerwake.operators.ranges import id_range_expr
from ledgerwake.session import run_concurrently
from ledgerwake.sources.files import FileSystem, escape_glob
from ledgerwake.sources.tables import schema_ddl
from ledgerwake.sources.warehouse import Warehouse

# Changed rows by table name. The first column is the merge key, with one row per key.
Changes = Mapping[str, DataFrame]


def apply_once(
    warehouse: Warehouse, batch_id: str, compute_changes: Callable[[], Changes]
) -> Changes:
    """Compute and apply a batch unless it is already committed, and return its stored changes."""
    fs = FileSystem(warehouse.spark, warehouse.root)
    for pending_manifest in fs.names(warehouse.path("batches", "open"), "*.json"):
        _commit_batch(warehouse, fs, pending_manifest)
    manifest_name = f"{batch_id}.json"
    if not fs.exists(warehouse.path("batches", "done", manifest_name)):
        changes = compute_changes()
        staging_dir = warehouse.new_folder("writes")
        write_tasks = [
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in changes.items()
        ]
        run_concurrently(warehouse.spark, *write_tasks)
        manifest = {
            name: [f"{staging_dir}/{name}", schema_ddl(df)]
            for name, df in changes.items()
        }
        fs.create_text(
            warehouse.path("batches", "open", manifest_name), json.dumps(manifest)
        )
        _commit_batch(warehouse, fs, manifest_name)
    return _read_recorded_changes(
        warehouse, fs.read_text(warehouse.path("batches", "done", manifest_name))
    )


def _commit_batch(warehouse: Warehouse, fs: FileSystem, manifest_name: str) -> None:
    def upsert_changes(table_name: str, changes_df: DataFrame) -> None:
        merge_key = changes_df.columns[0]
        warehouse.source(table_name).upsert(
            changes_df, MergeRule([merge_key], id_range_expr(merge_key))
        )

    manifest_path = warehouse.path("batches", "open", manifest_name)
    staged_changes = _read_recorded_changes(warehouse, fs.read_text(manifest_path))
    run_concurrently(
        warehouse.spark,
        *[partial(upsert_changes, *item) for item in staged_changes.items()],
    )
    fs.move(manifest_path, warehouse.path("batches", "done", manifest_name))


def _read_recorded_changes(warehouse: Warehouse, manifest_json: str) -> Changes:
    return {
        name: warehouse.spark.read.schema(schema).parquet(escape_glob(path))
        for name, (path, schema) in json.loads(manifest_json).items()
    }
