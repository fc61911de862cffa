"""Test that write and repair batches are cumulative and idempotent, even after a failure."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.jobs import load, repairs, source_writes
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.plans.repairs import union_reject_locations
from ledgerwake.sources.exports import Export
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.tables import Table
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.landing import REJECT_SCHEMA
from tests.comparing import rows
from tests.made_up import write_export
from tests.worked_examples import (
    BANK_SOURCE_INPUTS,
    REPAIR_INPUTS,
    jan,
    make_write_requests,
)

NEW_ACCOUNT = {"account_id": 5, "customer_id": 1, "account_type": "CREDIT"}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> Export:
    valid_insert = make_write_requests(("insert", "accounts", NEW_ACCOUNT))[0] | {
        "request_id": 99
    }
    tables = (
        BANK_SOURCE_INPUTS
        | REPAIR_INPUTS
        | {"write_requests": [*BANK_SOURCE_INPUTS["write_requests"], valid_insert]}
    )
    return Export(spark, write_export(tmp_path_factory.mktemp("bank"), **tables))


def replay_lines(warehouse: Warehouse, export: Export):
    empty_rejects_df = create_literal_df(warehouse.spark, [], REJECT_SCHEMA)
    rejects_df = union_reject_locations(
        empty_rejects_df, load.rejected_lines(warehouse)
    )
    return repairs.replay_rejects(warehouse, rejects_df, export.reject_repairs())


JOBS = {
    "insert": lambda w, export: source_writes.validate_and_insert(
        w, export.write_requests()
    ),
    "change": lambda w, export: source_writes.validate_and_apply_changes(
        w, export.write_requests()
    ),
    "post": lambda w, export: source_writes.post_balances(w, export.postings()),
    "resnapshot": lambda w, export: repairs.resnapshot(w, export.sources(), jan(29)),
    "replay": replay_lines,
}


def collect_stored_rows(warehouse: Warehouse) -> dict[str, list]:
    tables = warehouse.tables("source") | {"raw": warehouse.raw(ACCOUNTS)}
    return {name: rows(table.read()) for name, table in tables.items()}


def make_seeded_warehouse(export: Export) -> Warehouse:
    return export.seed_raw_tables(
        export.seed_source_tables(Warehouse.scratch(export.spark))
    )


def test_failed_batch_retried_twice_is_applied_exactly_once(spark, export, monkeypatch):
    original_publish = Table._publish
    paths_to_fail = set()
    landing_zone = LandingZone.scratch(spark).restore(export.landing_lines())

    def publish_or_fail(table: Table, *args):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise ConnectionError
        return original_publish(table, *args)

    def run_job(name: str, inject_failure: bool) -> tuple:
        warehouse = make_seeded_warehouse(export)
        if name == "replay":
            load.load_new_files(warehouse, landing_zone)
        if inject_failure:
            paths_to_fail.update(
                [warehouse.source("accounts").path, warehouse.raw(ACCOUNTS).path]
            )
            with pytest.raises(ConnectionError):
                JOBS[name](warehouse, export)
            JOBS[name](warehouse, export)
        return rows(JOBS[name](warehouse, export)), collect_stored_rows(warehouse)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
    with ThreadPoolExecutor(2 * len(JOBS)) as pool:
        baseline, retried = (
            pool.map(run_job, JOBS, [fail] * len(JOBS)) for fail in (False, True)
        )
        assert dict(zip(JOBS, retried)) == dict(zip(JOBS, baseline))


def test_overlapping_posting_batches_equal_one_combined_batch(export):
    split = make_seeded_warehouse(export)
    combined = make_seeded_warehouse(export)
    for batch_filter in ("hour(posted_at) <= 9", "hour(posted_at) >= 8"):
        source_writes.post_balances(split, export.postings().filter(batch_filter))
    posted_df = source_writes.post_balances(combined, export.postings())

    assert collect_stored_rows(split) == collect_stored_rows(combined)
    expected_balances = {1: "100.30", 2: "-50", 5: "100.10", 7: "100.30"}
    assert dict(rows(posted_df, "posting_id", "balance_after")) == {
        posting_id: Decimal(balance)
        for posting_id, balance in expected_balances.items()
    }
    assert rows(combined.source_rows(ACCOUNTS), "account_id", "balance")[2] == (3, 100)
    assert rows(
        combined.source(source_writes.REJECTED).read(), "posting_id", "reason"
    ) == [
        (3, "unknown_type"),
        (4, "no_delta"),
        (6, "unknown_account"),
    ]


def test_accepted_updates_and_deletes_are_applied_to_source_tables(export):
    warehouse = make_seeded_warehouse(export)
    verdicts_df = source_writes.validate_and_apply_changes(
        warehouse, export.write_requests()
    )

    assert rows(
        warehouse.source_rows(CUSTOMERS), "customer_id", "email", "phone", "city"
    ) == [
        (2, "new@example.test", None, "Cork"),
        (3, "3@example.test", None, None),
    ]
    assert rows(warehouse.source_rows(ACCOUNTS), "account_id", "balance") == [
        (2, 100),
        (3, 100),
    ]
    transactions = rows(
        warehouse.source_rows(TRANSACTIONS), "transaction_id", "account_id"
    )
    assert transactions == [(40, 2), (7, 3)]
    quarantined_df = warehouse.source(source_writes.QUARANTINE).read()
    assert rows(quarantined_df, *verdicts_df.columns) == rows(
        verdicts_df.filter("verdict != 'accepted'")
    )
