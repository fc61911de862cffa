"""Reader for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import TABLES, TRANSACTIONS
from ledgerwake.schema import MESSAGE_SCHEMA, RAW_SCHEMA, RawLogs, SourceTable
from ledgerwake.sources.files import FileSystem, escape_glob
from ledgerwake.sources.tables import Table
from ledgerwake.sources.topics import read_parquet_stream
from ledgerwake.sources.warehouse import STORED_RAW_SCHEMA, Warehouse, stored_schema

LANDING_LINE_SCHEMA = (
    "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz"
)
POSTING_SCHEMA = (
    "posting_id bigint, account_id bigint, transaction_type string, delta decimal(14,2), "
    "merchant string, posted_at timestamp_ntz"
)
WRITE_REQUEST_SCHEMA = (
    "request_id bigint, table_name string, verb string, row_json string, "
    "requested_at timestamp_ntz"
)
REPAIR_SCHEMA = (
    "repair_id bigint, origin string, msg_partition int, item_no bigint, new_text string, "
    "offered_at timestamp_ntz"
)
JOB_RUN_SCHEMA = (
    "run_id bigint, job_name string, run_date date, attempt int, started_at timestamp_ntz, "
    "succeeded boolean"
)


@dataclass(frozen=True)
class Export:
    """Read-only access to the exported tables, using their declared schemas."""

    spark: SparkSession
    folder: str

    def source(self, table: SourceTable) -> DataFrame:
        """Read the exported snapshot of a source database table."""
        return self._read(f"src_{table.name}", table.schema)

    def sources(self) -> dict[SourceTable, DataFrame]:
        return {table: self.source(table) for table in TABLES}

    def archived_transactions(self) -> DataFrame:
        """Read the transactions that were moved out of the source before CDC started."""
        return self._read("archived_transactions", TRANSACTIONS.schema)

    def raw_log(self, table: SourceTable) -> DataFrame:
        """Read the ingested change events for a table."""
        return self._read(f"{table.name}_raw", RAW_SCHEMA)

    def raw_logs(self) -> RawLogs:
        return {table: self.raw_log(table) for table in TABLES}

    def messages(self) -> DataFrame:
        """Read the CDC topic messages."""
        return self._read("cdc_messages", MESSAGE_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Read the CDC topic messages as a stream, starting from the earliest."""
        return read_parquet_stream(self.spark, self.path("cdc_messages"))

    def landing_lines(self) -> DataFrame:
        """Read the archived landing files, one row per line."""
        return self._read("landing_lines", LANDING_LINE_SCHEMA)

    def postings(self) -> DataFrame:
        """Read the signed balance deltas that have not been applied yet."""
        return self._read("postings", POSTING_SCHEMA)

    def write_requests(self) -> DataFrame:
        """Read the insert, update and delete requests for the source tables."""
        return self._read("write_requests", WRITE_REQUEST_SCHEMA)

    def reject_repairs(self) -> DataFrame:
        """Read the proposed replacement payloads for malformed messages and lines."""
        return self._read("reject_repairs", REPAIR_SCHEMA)

    def job_runs(self) -> DataFrame:
        """Read the scheduler's history of refresh and snapshot runs."""
        return self._read("job_runs", JOB_RUN_SCHEMA)

    def seed_raw_tables(self, warehouse: Warehouse) -> Warehouse:
        """Initialize the warehouse's raw tables by referencing the exported files in place."""
        for table in TABLES:
            self._attach(f"{table.name}_raw", warehouse.raw(table), STORED_RAW_SCHEMA)
        return warehouse

    def seed_source_tables(
        self, warehouse: Warehouse, tables: Sequence[SourceTable] = TABLES
    ) -> Warehouse:
        """Initialize the warehouse's source tables by referencing the exported files in place."""
        for table in tables:
            self._attach(
                f"src_{table.name}", warehouse.source(table.name), stored_schema(table)
            )
        return warehouse

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _attach(self, name: str, target: Table, schema: str) -> None:
        if not FileSystem(self.spark, self.folder).exists(self.path(name)):
            raise FileNotFoundError(f"{self.path(name)} does not exist")
        if target.exists():
            raise FileExistsError(f"{target.path} has been started already")
        target.attach(self.path(name), schema)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))
