"""End-to-end runs of the scheduled and release jobs."""

import threading
from dataclasses import asdict
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerwake.banking import TABLES
from ledgerwake.jobs import runs
from ledgerwake.jobs.capture import publish_snapshot
from ledgerwake.jobs.history import advance_histories
from ledgerwake.jobs.marts import build_marts, read_marts
from ledgerwake.jobs.publishing import publish_catalog
from ledgerwake.operators.frames import create_literal_df, union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.plans.events import filter_by_ingestion_time
from ledgerwake.plans.marts import Marts
from ledgerwake.queries.dates import RUN_CUTOFFS, SOURCE_EXPORTED_AT, THIRD_WEEK_START
from ledgerwake.schema import SourceTable
from ledgerwake.session import run_concurrently
from ledgerwake.sources.exports import Export
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.topics import read_parquet_stream
from ledgerwake.sources.warehouse import BRONZE, Warehouse

_LOAD_PERIODS = ((None, THIRD_WEEK_START), (THIRD_WEEK_START, None))
_publish_lock = threading.Lock()


def refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test results and row counts for a refresh without landing files and one with them."""
    export = Export(spark, data_dir)
    warehouse = export.seed_raw_tables(Warehouse.scratch(spark))
    zone = LandingZone.scratch(spark)

    def run_refresh(run_no: int) -> DataFrame:
        report = runs.refresh(warehouse, [zone], raise_on_failure=False)
        return _with_row_counts(report, warehouse).select(
            lit(run_no).alias("run_no"), "*"
        )

    first_report = run_refresh(1)
    zone.restore(export.landing_lines())
    return first_report.union(run_refresh(2))


def single_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test results for four rounds of single steps; more raw rows arrive after the first."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging = ("staging", None)
    marts = ("marts", None)
    fact = ("marts", "fct_transactions")
    rounds = [[staging, marts], [staging], [fact], [marts]]
    reports = []
    for round_no, (steps, period) in enumerate(zip_longest(rounds, _LOAD_PERIODS), 1):
        if period:
            _append_raw_rows(export, warehouse, *period)
        for step in steps:
            runs.run_step(warehouse, *step)
        report = _with_row_counts(
            runs.run_step(warehouse, "tests", raise_on_failure=False), warehouse
        )
        reports.append(report.select(lit(round_no).alias("round_no"), "*"))
    return union_all(reports)


def publish_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the published views, read from a separate session, after each of two runs.

    This replaces views with the same names in the bronze, silver and gold schemas, so run it
    against a dedicated catalog.
    """
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    records = []
    for run_no, period in enumerate(_LOAD_PERIODS, 1):
        _append_raw_rows(export, warehouse, *period)
        raw = warehouse.raw_logs()
        run_concurrently(
            spark,
            *[partial(job, warehouse, raw) for job in (build_marts, advance_histories)],
        )
        with _publish_lock:
            names = [
                name
                for name in publish_catalog(warehouse)
                if not name.startswith(BRONZE)
            ]
            session = spark.newSession()
            summaries = union_all(
                _summarize_relation(session, name) for name in names
            ).collect()
        records += [{"run_no": run_no, **summary.asDict()} for summary in summaries]
    schema = (
        "run_no int, relation_name string, row_count bigint, distinct_keys bigint, "
        "newest_change timestamp_ntz, column_names string"
    )
    return create_literal_df(spark, records, schema)


def history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for both history tables over three weekly snapshots, retrying the last."""
    raw = Export(spark, data_dir).raw_logs()
    warehouse = Warehouse.scratch(spark)
    records = []
    for run_no, cutoff in enumerate([*RUN_CUTOFFS, RUN_CUTOFFS[-1]], 1):
        ingested = {
            table: filter_by_ingestion_time(df, before=cutoff)
            for table, df in raw.items()
        }
        snapshots = advance_histories(warehouse, ingested, cutoff)
        records += [{"run_no": run_no, **asdict(snapshot)} for snapshot in snapshots]
    schema = (
        "run_no int, snapshot_name string, staged_keys bigint, new_keys bigint, "
        "changed_keys bigint, total_versions bigint, open_versions bigint"
    )
    return create_literal_df(spark, records, schema)


def deploy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each release step in the strict and warning quality gate modes."""

    def run_release(gate_mode: str) -> list[dict]:
        warehouse = Export(spark, data_dir).seed_raw_tables(Warehouse.scratch(spark))
        return [
            {"gate": gate_mode, **asdict(step)}
            for step in runs.release(warehouse, gate_mode)
        ]

    releases = run_concurrently(
        spark, *[partial(run_release, mode) for mode in runs.QUALITY_GATE_MODES]
    )
    schema = "gate string, step string, outcome string, row_count bigint"
    return create_literal_df(
        spark, [step for steps in releases for step in steps], schema
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog of all topics and landing files; return the denormalized fact table."""
    export = Export(spark, data_dir)
    warehouse = export.seed_raw_tables(Warehouse.scratch(spark))
    backlog = LandingZone.scratch(spark).restore(export.landing_lines())
    runs.catch_up(warehouse, export.message_stream(), [backlog], raise_on_failure=False)
    return _denormalize_fact(read_marts(warehouse))


def bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from a source snapshot alone and return the denormalized fact table."""
    warehouse = Warehouse.scratch(spark)
    sources = Export(spark, data_dir).sources()
    publish_snapshot(sources, SOURCE_EXPORTED_AT, warehouse.path("topics"))
    runs.catch_up(
        warehouse,
        read_parquet_stream(spark, warehouse.path("topics")),
        raise_on_failure=False,
    )
    return _denormalize_fact(read_marts(warehouse))


def _append_raw_rows(
    export: Export, warehouse: Warehouse, *period: datetime | None
) -> None:
    def append(table: SourceTable) -> None:
        batch = filter_by_ingestion_time(export.raw_log(table), *period)
        warehouse.raw(table).append(batch.selectExpr("*", "string(null) as file_path"))

    run_concurrently(warehouse.spark, *[partial(append, table) for table in TABLES])


def _with_row_counts(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    model_stats = union_all(
        df.selectExpr(
            f"'{model}' as model",
            "count(*) as model_rows",
            f"max({_change_time_column(df)}) as newest_change",
        )
        for model, df in read_marts(warehouse).by_name().items()
    )
    return report.join(model_stats, "model")


def _summarize_relation(spark: SparkSession, name: str) -> DataFrame:
    relation = spark.sql(f"select * from {name}")
    return spark.sql(f"""select '{name}' as relation_name, count(*) as row_count,
                count(distinct {relation.columns[0]}) as distinct_keys,
                max({_change_time_column(relation)}) as newest_change,
                '{",".join(relation.columns)}' as column_names
            from {name}""")


def _change_time_column(df: DataFrame) -> str:
    return "last_updated_at" if "last_updated_at" in df.columns else "ingested_at"


def _denormalize_fact(marts: Marts) -> DataFrame:
    account_columns = ["account_type", "account_status", "balance"]
    accounts = marts.dim_accounts.select("account_id", *account_columns)
    customers = marts.dim_customers.select("customer_id", "full_name")
    with_account = lookup_join(marts.fct_transactions, accounts, ["account_id"])
    return lookup_join(with_account, customers, ["customer_id"]).select(
        *marts.fct_transactions.columns, *account_columns, "full_name"
    )
