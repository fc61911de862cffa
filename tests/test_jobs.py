"""Test batch job behavior on worked examples and invariants across runs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from ledgerwake.jobs import history, marts, runs, source_writes, upkeep
from ledgerwake.jobs.publishing import publish_catalog
from ledgerwake.jobs.quality import QualityError
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.operators.ranges import IDS_PER_RANGE
from ledgerwake.plans.events import filter_by_ingestion_time
from ledgerwake.plans.marts import Marts
from ledgerwake.plans.staging import (
    get_current_state,
    get_live_state,
    build_staging_models,
)
from ledgerwake.queries.dates import SECOND_WEEK_START, THIRD_WEEK_START
from ledgerwake.sources.exports import JOB_RUN_SCHEMA, Export
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.made_up import at, make_raw_df, unreadable


@pytest.fixture
def export(spark, awkward_dir) -> Export:
    return Export(spark, awkward_dir)


def test_staging_keeps_latest_record_per_key(spark):
    events = [
        ("r", 1000, 1, "Austin"),
        ("u", 3000, 1, "Denver"),
        ("u", 2000, 1, "late"),
        ("c", 1000, 2, "Reno"),
        ("d", 4000, 2, "Reno"),
        ("c", 5000, 3, "Tulsa"),
        ("u", 5000, 3, "Ames"),
        (None, 1000, 4, "no op"),
        ("u", None, 5, "undated"),
        ("c", 1000, 5, "Salem"),
    ]
    raw_df = make_raw_df(
        spark, *[(op, ms, {"customer_id": k, "city": c}) for op, ms, k, c in events]
    )
    assert rows(get_current_state(raw_df, CUSTOMERS, ["city"])) == [
        (1, "Denver", at(3000)),
        (2, "Reno", at(1000)),
        (3, "Ames", at(5000)),
        (5, "undated", None),
    ]
    live_df = get_live_state(raw_df, CUSTOMERS)
    assert rows(live_df, "customer_id", "city") == [
        (1, "Denver"),
        (3, "Ames"),
        (5, "Salem"),
    ]


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [
        (None, [(100, 2), (101, None), (104, 3)]),
        (timedelta(seconds=1), [(100, 2), (101, 3), (102, 2), (103, 2), (104, 3)]),
    ],
)
def test_merge_fact_upserts_events_above_watermark(
    spark, warehouse, lookback, expected
):
    def make_event(
        op: str, ts_ms: int, transaction_id: int, account_id: int, status: str
    ) -> tuple:
        image = {
            "transaction_id": transaction_id,
            "account_id": account_id,
            "status": status,
        }
        return op, ts_ms, image

    def make_owners_df(values_sql: str) -> DataFrame:
        return spark.sql(
            f"select * from values {values_sql} as t(account_id, customer_id)"
        )

    initial_events = [
        make_event("c", 1000, 100, 10, "PENDING"),
        make_event("c", 2000, 101, 11, "COMPLETED"),
    ]
    new_events = [
        make_event("u", 3000, 100, 10, "COMPLETED"),
        make_event("d", 6000, 101, 11, "COMPLETED"),
        make_event("c", 2000, 102, 10, "COMPLETED"),
        make_event("c", 1000, 103, 10, "COMPLETED"),
        make_event("c", 4000, 104, 11, "PENDING"),
        make_event("u", 5000, 104, 11, "COMPLETED"),
    ]
    marts.merge_fact(
        warehouse,
        make_raw_df(spark, *initial_events),
        make_owners_df("(10L, 1L)"),
        lookback,
    )
    for _ in range(2):
        raw_df = make_raw_df(spark, *initial_events, *new_events)
        owners_df = make_owners_df("(10L, 2L), (11L, 3L)")
        fact_df = marts.merge_fact(warehouse, raw_df, owners_df, lookback).read()
        assert rows(fact_df, "transaction_id", "customer_id") == expected
    assert set(rows(fact_df, "status")) == {("COMPLETED",)}


def test_repair_owners_is_idempotent(warehouse, export):
    initial_logs = {
        table: filter_by_ingestion_time(df, before=SECOND_WEEK_START)
        for table, df in export.raw_logs().items()
    }
    marts.build_marts(warehouse, initial_logs)
    updated_logs = initial_logs | {TRANSACTIONS: export.raw_log(TRANSACTIONS)}
    before_df = marts.build_marts(warehouse, updated_logs).fct_transactions
    assert marts.repair_owners(warehouse, export.raw_log(ACCOUNTS)).count() > 0
    assert marts.repair_owners(warehouse, export.raw_log(ACCOUNTS)).count() == 0
    after_df = marts.read_marts(warehouse).fct_transactions
    assert rows(after_df.drop("customer_id")) == rows(before_df.drop("customer_id"))


def test_replica_moves_rows_across_partitions_and_preserves_deletes(spark, warehouse):
    def make_event(op: str, ts_ms: int, transaction_id: int, month: int) -> tuple:
        transaction_ts = f"2026-{month:02d}-05 00:00:00"
        return (
            op,
            ts_ms,
            {"transaction_id": transaction_id, "transaction_ts": transaction_ts},
        )

    initial_df = make_raw_df(
        spark,
        make_event("c", 1, 1, 1),
        make_event("c", 1, 2, 2),
        make_event("c", 1, 3, 3),
    )
    march_part = (
        marts.merge_transactions_replica(warehouse, initial_df).version().parts[-1]
    )
    marts.merge_transactions_replica(
        warehouse,
        make_raw_df(spark, make_event("u", 5, 1, 4), make_event("d", 5, 2, 2)),
    )
    replica = marts.merge_transactions_replica(warehouse, initial_df)
    assert rows(replica.read(), "transaction_id") == [(1,), (3,)]
    unchanged_part, april_part = replica.version().parts
    assert unchanged_part == march_part
    assert april_part.range == "2026-04-01_0"


def test_merge_gets_watermark_without_scanning_existing_rows(spark, warehouse):
    def make_inserts_df(*ids: int) -> DataFrame:
        return make_raw_df(spark, *[("c", n, {"transaction_id": n}) for n in ids])

    owners_df = spark.sql("select 1L as account_id, 1L as customer_id")
    next_range_id = IDS_PER_RANGE
    fact = marts.merge_fact(warehouse, make_inserts_df(5), owners_df)
    replica = marts.merge_transactions_replica(warehouse, make_inserts_df(5))
    with unreadable(fact.path, replica.path, warehouse.path("state")):
        marts.merge_fact(warehouse, make_inserts_df(4, 5, next_range_id), owners_df)
        marts.merge_transactions_replica(warehouse, make_inserts_df(next_range_id))
    assert rows(fact.read(), "transaction_id") == [(next_range_id,), (5,)]
    assert rows(replica.read(), "transaction_id") == [(next_range_id,), (5,)]


def test_snapshot_skips_closed_versions_and_preserves_unchanged_ranges(
    spark, warehouse
):
    def record_snapshot(ts_ms: int):
        events = ("u", ts_ms, {"customer_id": 1}), (
            "c",
            0,
            {"customer_id": IDS_PER_RANGE},
        )
        return history.Snapshot(
            warehouse, CUSTOMERS, make_raw_df(spark, *events)
        ).record()

    record_snapshot(1)
    previous_parts = {part.range: part for part in record_snapshot(2).version().parts}
    with unreadable(previous_parts[history.CLOSED].folder):
        history_table = record_snapshot(3)
    assert {previous_parts[history.CLOSED], previous_parts["1"]} < set(
        history_table.version().parts
    )
    assert rows(history_table.read().filter("customer_id = 1"), "valid_to") == [
        (None,),
        (at(2),),
        (at(3),),
    ]


def test_snapshots_version_observed_states_by_change_time(spark, warehouse):
    changes = [(1000, "X"), (2000, "Y"), (3000, "Z"), (5000, "Z")]
    for cutoff in (1500, 3500, 4000, 5500, 0):
        events = [
            ("u", ms, {"customer_id": 1, "city": city})
            for ms, city in changes
            if ms < cutoff
        ]
        history_df = (
            history.Snapshot(warehouse, CUSTOMERS, make_raw_df(spark, *events))
            .record()
            .read()
        )
    assert rows(history_df, "city", "valid_from", "valid_to") == [
        ("X", at(1000), at(3000)),
        ("Z", at(3000), at(5000)),
        ("Z", at(5000), None),
    ]
    assert (
        history_df.filter("city = 'X'").first().scd_id
        == "19bb38db2654c0944696a928460e7b8e"
    )


def test_snapshot_after_backfill_matches_incremental_history(spark, warehouse, export):
    raw_df = export.raw_log(ACCOUNTS)
    run_times = [datetime(2026, 1, 2), SECOND_WEEK_START, THIRD_WEEK_START]
    reference_warehouse = Warehouse.scratch(spark)
    for run_at in run_times[:2]:
        history.Snapshot(
            reference_warehouse,
            ACCOUNTS,
            filter_by_ingestion_time(raw_df, before=run_at),
            run_at,
        ).record()
    job_runs = [
        {"job_name": "snapshot", "started_at": run_at.isoformat(), "succeeded": True}
        for run_at in run_times[:2]
    ]
    job_runs_df = create_literal_df(spark, job_runs, JOB_RUN_SCHEMA)
    history.backfill_history(warehouse, ACCOUNTS, raw_df, job_runs_df)
    incremental, backfilled = (
        history.Snapshot(w, ACCOUNTS, raw_df, run_times[2])
        for w in (reference_warehouse, warehouse)
    )
    assert rows(incremental.record().read()) == rows(backfilled.record().read())


def test_failed_quality_check_fails_refresh_after_publishing(spark, warehouse, export):
    with pytest.raises(
        QualityError, match="fct_transactions.transaction_id not_null: 1"
    ):
        runs.refresh(export.seed_raw_tables(warehouse), [])
    published_df = marts.read_marts(warehouse).dim_accounts
    for view in ("stg_accounts", "silver_stg_accounts", "gold_dim_accounts"):
        assert rows(spark.sql(f"select * from {view}")) == rows(published_df)


def test_strict_casts_abort_refresh_before_building_marts(warehouse, export):
    with pytest.raises(QualityError, match="unreadable"):
        runs.refresh(export.seed_raw_tables(warehouse), [], strict_casts=True)
    assert not warehouse.tables("gold")
    assert warehouse.bronze("unreadable_rows").read().count() > 0


def test_failed_release_writes_no_history(warehouse, export):
    steps = runs.release(export.seed_raw_tables(warehouse))
    assert [step.outcome for step in steps] == [
        "ok",
        "ok",
        "ok",
        "failed",
        "skipped",
        "skipped",
    ]
    assert set(warehouse.tables("gold")) == {*Marts._fields, "quality_report"}


def test_catch_up_is_idempotent(spark, warehouse, export):
    backlog = LandingZone.scratch(spark).restore(export.landing_lines())
    row_counts = []
    for _ in range(2):
        runs.catch_up(
            warehouse, export.message_stream(), [backlog], raise_on_failure=False
        )
        row_counts.append([raw_df.count() for raw_df in warehouse.raw_logs().values()])
    assert row_counts[0] == row_counts[1]
    assert min(row_counts[0]) > 0


def test_compaction_shrinks_raw_tables_without_changing_marts(warehouse, export):
    upkeep.compact_raw_tables(
        export.seed_raw_tables(warehouse), keep_since=THIRD_WEEK_START
    )
    assert warehouse.raw_log(ACCOUNTS).count() < export.raw_log(ACCOUNTS).count()
    before = Marts.from_raw(export.raw_logs())
    after = Marts.from_raw(warehouse.raw_logs())
    assert [rows(mart) for mart in after] == [rows(mart) for mart in before]


def test_change_log_and_unusable_rows_reconcile_with_raw_count(warehouse, export):
    change_log_df = upkeep.store_change_log(warehouse, export.raw_logs()).read()
    unusable_df = warehouse.silver("unusable_rows").read()
    raw_count = sum(raw_df.count() for raw_df in export.raw_logs().values())
    assert (
        change_log_df.selectExpr("sum(copies)").first()[0] + unusable_df.count()
        == raw_count
    )
    assert set(rows(unusable_df, "reason")) == {
        ("no_change_time",),
        ("no_key",),
        ("unknown_op",),
    }


def test_insert_enforces_constraints_and_quarantines_rejected_rows(warehouse, export):
    export.seed_source_tables(warehouse)
    results_df = source_writes.validate_and_insert(warehouse, export.write_requests())
    for table in TABLES:
        accepted_df = results_df.filter(
            f"table_name = '{table.name}' and verdict = 'accepted'"
        )
        stored_df = warehouse.source(table.name).read()
        valid_df = stored_df.dropna(
            subset=[field.name for field in table.fields if field.required]
        )
        expected_keys = rows(export.source(table), table.key) + rows(
            accepted_df, "row_id"
        )
        assert rows(valid_df, table.key) == sorted(set(expected_keys), key=repr)
    quarantined_df = warehouse.source(source_writes.QUARANTINE).read()
    rejected_df = results_df.filter("verdict != 'accepted'")
    assert rows(quarantined_df, "request_id", "verdict") == rows(
        rejected_df, "request_id", "verdict"
    )


def test_quality_step_raises_without_rebuilding_marts(warehouse, export):
    runs.run_step(export.seed_raw_tables(warehouse), "marts")
    versions = [warehouse.gold(name).version() for name in Marts._fields]
    with pytest.raises(QualityError):
        runs.run_step(warehouse, "tests")
    runs.run_step(warehouse, "marts", "dim_accounts")
    unchanged = [
        warehouse.gold(name).version() == old
        for name, old in zip(Marts._fields, versions)
    ]
    assert unchanged == [True, False, True]


def test_catalog_models_are_visible_to_new_session(spark, export, tmp_path):
    warehouse = export.seed_raw_tables(
        Warehouse(spark, str(tmp_path / "a lake, [new]"))
    )
    zone = LandingZone.scratch(spark).restore(export.landing_lines())
    runs.refresh(warehouse, [zone], raise_on_failure=False)
    publish_catalog(warehouse)

    layers = {
        "silver": build_staging_models(warehouse.raw_logs()),
        "gold": marts.read_marts(warehouse).by_name(),
    }
    for layer, models in layers.items():
        for name, model_df in models.items():
            catalog_df = spark.newSession().sql(f"select * from {layer}.{name}")
            assert (catalog_df.dtypes, rows(catalog_df)) == (
                model_df.dtypes,
                rows(model_df),
            )


def test_erasure_purges_deleted_customer_values_from_all_files(spark, warehouse):
    events = [("c", 1, "Gone"), ("u", 2, "Gone too"), ("d", 3, "Gone too")]
    raw_df = make_raw_df(
        spark,
        *[(op, ts_ms, {"customer_id": 1, "city": city}) for op, ts_ms, city in events],
        ("u", None, {"customer_id": 1, "city": "Gone and undated"}),
        ("c", 1, {"customer_id": 2, "city": "Stays"}),
    )
    warehouse.raw(CUSTOMERS).append(raw_df.selectExpr("*", "'a' as file_path"))
    marts.rebuild_dim_customers(warehouse, get_current_state(raw_df, CUSTOMERS))
    upkeep.store_change_log(warehouse, {CUSTOMERS: raw_df})
    for ts_ms in (1, 2):
        history.Snapshot(
            warehouse, CUSTOMERS, raw_df.filter(f"source_ts_ms <= {ts_ms}")
        ).record()

    rows_by_run = []
    for _ in range(2):
        upkeep.erase_deleted_customers(warehouse)
        files = Path(warehouse.root).rglob("*.parquet")
        tables = [
            pq.read_table(file)
            for file in files
            if "erased_customers" not in file.parts
        ]
        rows_by_run.append(
            sorted(str(row) for table in tables for row in table.to_pylist())
        )
    assert "Gone" not in str(rows_by_run[0]) and str(rows_by_run[0]).count("Stays") == 4
    assert rows_by_run[1] == rows_by_run[0]
