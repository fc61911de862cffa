"""Test that streaming results are unaffected by out-of-order rows and crashes between writes."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, rand

from ledgerwake.banking import CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.times import DAY_MS, HOUR_MS
from ledgerwake.operators.ranges import IDS_PER_RANGE
from ledgerwake.queries.catalog import all_queries
from ledgerwake.sources.tables import Table
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming import replay, tables, totals, watches
from ledgerwake.streaming.runner import StreamingJob
from tests.comparing import assert_matches_definition
from tests.made_up import JANUARY_START_MS, make_raw_df

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
CRASH_MESSAGE = "crash made up for the test"


def shuffled(rows, arrival: str) -> replay.Replay:
    return replay.Replay(rows, floor(rand(7) * 4), 4)


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir):
    """Run every stream on out-of-order input, crashing before and after a commit to each table."""
    original_publish = Table._publish
    original_drain = StreamingJob.drain
    crashed_paths, restarted_jobs = set(), set()

    def publish_or_crash(table: Table, base, *args):
        if base.number == 1 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise ConnectionError(CRASH_MESSAGE)
        original_publish(table, base, *args)
        if base.number == 2:
            raise ConnectionError(CRASH_MESSAGE)
        return table

    def drain_with_restarts(job: StreamingJob) -> None:
        try:
            original_drain(job)
        except StreamingQueryException as error:
            if CRASH_MESSAGE not in str(error):
                raise
            restarted_jobs.add(job)
            drain_with_restarts(job)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(Table, "_publish", publish_or_crash)
        patch.setattr(StreamingJob, "drain", drain_with_restarts)
        patch.setattr(replay.Replay, "evenly", shuffled)
        futures = {
            name: pool.submit(query, spark, awkward_dir)
            for name, query in STREAMS.items()
        }
        wait(futures.values())
    return futures, len(restarted_jobs)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_out_of_order_input_and_crashes(
    rough_runs, awkward_dir, name
):
    futures, _ = rough_runs
    assert assert_matches_definition(futures[name].result(), name, awkward_dir) > 0


def test_fault_injection_restarts_every_stream(rough_runs):
    _, restarted_job_count = rough_runs
    assert restarted_job_count == len(STREAMS)


def make_daily_changes(day: int, number: int = 0) -> list[tuple]:
    """Build CDC events that affect every stream, using a separate ID range for each day."""
    row_id = day * IDS_PER_RANGE + number
    ts_ms = JANUARY_START_MS + day * DAY_MS + 12 * HOUR_MS
    image = {
        "transaction_id": row_id,
        "customer_id": row_id,
        "account_id": 1,
        "amount": 5,
    }
    statuses = ("PENDING", "COMPLETED")
    return [
        ("c", ts_ms + n, image | {"status": status})
        for n, status in enumerate(statuses)
    ]


LATE_EVENT_JOBS = {
    "dedup": lambda w, raw_df: tables.append_deduplicated_changes(
        w, raw_df, TRANSACTIONS
    ),
    "customer history": lambda w, raw_df: tables.maintain_history(w, raw_df, CUSTOMERS),
    "daily totals": totals.daily_totals,
    "posting pairs": lambda w, raw_df: watches.posting_pairs(w, raw_df, raw_df),
    "bursts": watches.account_bursts,
    "pending timeouts": watches.pending_timeouts,
}


def test_rows_read_for_late_event_stay_constant_as_state_grows(spark, monkeypatch):
    original_read, read_paths = Table._read, []

    def read_and_record_paths(table: Table, parts, schema: str):
        read_paths.extend(part.folder.removeprefix("file:") for part in parts)
        return original_read(table, parts, schema)

    def count_rows_read(name: str, days: int) -> int:
        history = [event for day in range(days) for event in make_daily_changes(day)]
        events_df = make_raw_df(
            spark, *history, *make_daily_changes(0, number=1), *make_daily_changes(50)
        )
        source = replay.Replay(
            events_df, (col("msg_offset") >= len(history)).cast("int"), 2
        )
        warehouse = Warehouse.scratch(spark)
        job = LATE_EVENT_JOBS[name](warehouse, source.stream)
        root = Path(warehouse.root).name
        for _ in source.arrivals():
            start = len(read_paths)
            job.drain()
        return sum(
            pq.read_table(path).num_rows for path in read_paths[start:] if root in path
        )

    monkeypatch.setattr(Table, "_read", read_and_record_paths)
    with ThreadPoolExecutor(2 * len(LATE_EVENT_JOBS)) as pool:
        small, large = (
            pool.map(partial(count_rows_read, days=n), LATE_EVENT_JOBS) for n in (3, 30)
        )
        assert dict(zip(LATE_EVENT_JOBS, large)) == dict(zip(LATE_EVENT_JOBS, small))
