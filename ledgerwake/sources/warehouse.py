"""Warehouse storage layout and table accessors."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import TABLES
from ledgerwake.functions.numbers import MONEY, MONEY_TOTAL
from ledgerwake.schema import RAW_SCHEMA, RawLogs, SourceTable
from ledgerwake.session import scratch_folder
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.tables import Table

BRONZE, SILVER, GOLD, SOURCE, STATE = LAYERS = (
    "bronze",
    "silver",
    "gold",
    "source",
    "state",
)

# Each stored raw row also records the path of its source landing file.
STORED_RAW_SCHEMA = f"{RAW_SCHEMA}, file_path string"


def stored_schema(table: SourceTable) -> str:
    """Return the warehouse schema for a source table, with a wider type for balances."""
    return table.schema.replace(f"balance {MONEY}", f"balance {MONEY_TOTAL}")


@dataclass(frozen=True)
class Warehouse:
    """A directory of medallion layers: bronze (raw events), silver (cleaned) and gold (marts)."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def bronze(self, name: str) -> Table:
        return self.table(BRONZE, name)

    def silver(self, name: str) -> Table:
        return self.table(SILVER, name)

    def gold(self, name: str) -> Table:
        return self.table(GOLD, name)

    def source(self, name: str) -> Table:
        """Return the warehouse copy of an operational table, which is the target of bulk writes."""
        return self.table(SOURCE, name)

    def source_rows(
        self, table: SourceTable, ranges: set[str] | None = None
    ) -> DataFrame:
        return self.source(table.name).read(stored_schema(table), ranges)

    def state(self, name: str) -> Table:
        """Return a table that persists an incremental job's state between runs."""
        return self.table(STATE, name)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def raw(self, table: SourceTable) -> Table:
        """Return the bronze table holding a source table's change events."""
        return self.bronze(f"{table.name}_raw")

    def raw_log(self, table: SourceTable) -> DataFrame:
        """Read all loaded events for a source table. The result is empty before the first load."""
        return self.raw(table).read(STORED_RAW_SCHEMA)

    def raw_logs(self) -> RawLogs:
        return {table: self.raw_log(table) for table in TABLES}

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return self.path("progress", stream_name)

    def new_folder(self, prefix: str) -> str:
        """Return a new, unique path under ``prefix``."""
        return self.path(prefix, uuid.uuid4().hex)

    def path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *segments])

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the committed tables in a layer, keyed by name."""
        names = FileSystem(self.spark, self.root).names(self.path(layer))
        candidates = {name: self.table(layer, name) for name in names}
        return {name: table for name, table in candidates.items() if table.exists()}

    def unused_paths(self) -> list[str]:
        """List the paths under the warehouse root that only old table versions use."""
        root_prefix = f"{FileSystem(self.spark, self.root).qualify(self.root)}/"
        tables = [table for layer in LAYERS for table in self.tables(layer).values()]
        unused = [path for table in tables for path in table.unused_paths()]
        return [path for path in unused if path.startswith(root_prefix)]


def publish_view(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary views ``name`` and ``<layer>_<name>``."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    df.createOrReplaceTempView(name)
    return df
