"""Test change capture, landing and loading. All inputs, including malformed ones, are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from ledgerwake.banking import ACCOUNTS, CUSTOMERS
from ledgerwake.jobs import capture, load
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.plans.change_log import build_deduplicated_log
from ledgerwake.plans.envelopes import LINE_MEMBERS, raw_rows
from ledgerwake.plans.staging import get_live_state
from ledgerwake.queries.ingest import bounded_flush
from ledgerwake.sources import database, topics
from ledgerwake.sources.exports import LANDING_LINE_SCHEMA, WRITE_REQUEST_SCHEMA, Export
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.tables import Table
from ledgerwake.streaming.landing import (
    land,
    read_landed_records,
    read_rejected_messages,
)
from tests.comparing import rows
from tests.made_up import make_raw_df, write_export
from tests.worked_examples import messages as made_messages

VALID_MESSAGE = (
    b'{"op": "c", "after": {"account_id": 1, "balance": 100.0}, "ts_ms": 1000}'
)


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def root(zone) -> Path:
    return Path(zone.root.removeprefix("file:"))


@pytest.fixture
def publish_and_land(spark, zone, tmp_path, tmp_path_factory):
    """Publish values to the accounts topic and run the landing stream from its checkpoint."""
    topics_dir = str(tmp_path / "topics")
    offsets = iter(range(10**6))

    def run(*values: bytes | None, **options: int) -> None:
        metadata = {
            "topic": ACCOUNTS.topic,
            "msg_partition": 0,
            "msg_ts": datetime(2026, 1, 25, 23),
        }
        messages = [
            {**metadata, "msg_offset": next(offsets), "msg_value": v} for v in values
        ]
        export = write_export(
            tmp_path_factory.mktemp("messages"), cdc_messages=messages
        )
        Export(spark, export).messages().write.mode("append").parquet(topics_dir)
        stream_df = topics.read_parquet_stream(spark, topics_dir)
        land(stream_df, zone, str(tmp_path / "progress"), **options).drain()

    return run


def write_landing_file(root: Path, file_path: str, *lines: str) -> None:
    (root / file_path).parent.mkdir(parents=True, exist_ok=True)
    (root / file_path).write_text("\n".join(lines))


def read_landed_files(root: Path) -> dict[Path, list[str]]:
    return {path: path.read_text().splitlines() for path in root.glob("*/dt=*/part-*")}


def test_landing_writes_all_fields_to_date_partition(publish_and_land, root):
    publish_and_land(
        VALID_MESSAGE, b'{"schema": {}, "payload": ' + VALID_MESSAGE + b"}", b"{}"
    )
    ((path, lines),) = read_landed_files(root).items()
    unwrapped, wrapped, empty = map(json.loads, lines)
    assert path.parent == root / "table_name=accounts/dt=2026-01-25"
    assert unwrapped == {
        "op": "c",
        "after": {"account_id": 1, "balance": 100.0},
        "before": None,
        "source_ts_ms": 1000,
        "ingested_at": "2026-01-25T23:00:00+00:00",
        "partition": 0,
        "offset": 0,
    }
    assert wrapped == unwrapped | {"offset": 1}
    assert tuple(empty) == LINE_MEMBERS


def test_landing_quarantines_malformed_bytes_and_drops_tombstones(
    publish_and_land, zone
):
    expected_reasons = {
        b"\x00\xff": "bad_encoding",
        b"{bad": "bad_json",
        VALID_MESSAGE + VALID_MESSAGE: "bad_json",
        b"[1]": "not_object",
        b'{"payload": null}': "bad_payload",
    }
    publish_and_land(None, b"", b"null", *expected_reasons)
    assert {
        bytes(r.msg_value): r.reason for r in read_rejected_messages(zone).collect()
    } == expected_reasons
    assert read_landed_records(zone).count() == 0


def test_landing_limits_records_per_file_and_appends_on_restart(publish_and_land, root):
    publish_and_land(*[VALID_MESSAGE] * 1201, records_per_file=500)
    initial_files = read_landed_files(root)
    assert sorted(map(len, initial_files.values())) == [201, 500, 500]
    publish_and_land(None)
    assert read_landed_files(root) == initial_files
    publish_and_land(VALID_MESSAGE, VALID_MESSAGE)
    assert sorted(map(len, read_landed_files(root).values())) == [2, 201, 500, 500]
    assert {
        path: read_landed_files(root)[path] for path in initial_files
    } == initial_files


def test_landing_rejects_existing_zone_without_checkpoint(
    spark, publish_and_land, zone
):
    publish_and_land(VALID_MESSAGE)
    with pytest.raises(FileExistsError, match="holds no progress"):
        land(
            topics.read_parquet_stream(spark, f"{zone.root}-topics"),
            zone,
            f"{zone.root}-progress",
        )


def test_bounded_flush_preserves_all_records(spark, tmp_path):
    export = write_export(tmp_path, cdc_messages=made_messages(*["{}"] * 1201))
    assert bounded_flush(spark, export).collect() == [
        ("accounts", date(2026, 1, 25), 1201, 3, 500)
    ]


def test_same_event_from_different_loaders_is_deduplicated(
    spark, root, zone, warehouse
):
    image = {"account_id": 1, "balance": 1e12, "note": "🥐"}
    existing_df = make_raw_df(spark, ("c", 5, image)).selectExpr(
        "*", "'earlier' as file_path"
    )
    warehouse.raw(ACCOUNTS).append(existing_df)
    write_landing_file(
        root,
        "accounts/a.jsonl",
        json.dumps({"op": "c", "source_ts_ms": 5, "after": image}),
    )
    load.load_new_files(warehouse, zone)
    assert [
        row.copies for row in build_deduplicated_log(warehouse.raw_logs()).collect()
    ] == [2]


def test_load_accepts_special_file_names_and_skips_temporary_files(
    root, zone, warehouse
):
    names = [".a.jsonl", "_a.jsonl", "_hour/a.jsonl", "a.jsonl", "a_10:30.jsonl"]
    for name in [
        *names,
        "_SUCCESS",
        ".b.jsonl.part",
        "_temporary/0/b.jsonl",
        "b.jsonl._COPYING_",
    ]:
        write_landing_file(root, f"accounts/dt=2026-01-22/{name}", "{}", "{}")
    assert [load.load_new_files(warehouse, zone) for _ in range(2)] == [5, 0]
    report = rows(load.load_report(warehouse), "file_path", "rows_loaded")
    assert report == [(f"accounts/dt=2026-01-22/{name}", 2) for name in names]
    assert warehouse.raw_log(ACCOUNTS).count() == 10


def test_load_lists_only_modified_partitions(root, zone, warehouse, monkeypatch):
    original_files_below = FileSystem.files_below
    listed_dates = []

    def spy_files_below(fs: FileSystem, path: str):
        listed_dates.append(path.rpartition("=")[2])
        return original_files_below(fs, path)

    def run_load(**options) -> tuple[int, list[str]]:
        listed_dates.clear()
        return load.load_new_files(warehouse, zone, **options), sorted(listed_dates)

    monkeypatch.setattr(FileSystem, "files_below", spy_files_below)
    for day in ("01", "02", "03"):
        write_landing_file(root, f"accounts/dt=2026-01-{day}/a.jsonl", "{}")
    assert run_load(day=date(2026, 1, 2)) == (1, ["2026-01-02"])
    assert run_load() == (2, ["2026-01-01", "2026-01-03"])
    assert run_load() == (0, [])
    write_landing_file(root, "accounts/dt=2026-01-01/late.jsonl", "{}")
    assert run_load() == (1, ["2026-01-01"])


def test_stream_load_resumes_from_last_loaded_batch(
    publish_and_land, root, zone, warehouse, settings
):
    settings({"spark.sql.streaming.fileSink.log.compactInterval": 3})
    for batch_id in range(4):
        publish_and_land(VALID_MESSAGE)
        (files_df,) = zone.list_files(
            dict.fromkeys(zone.stamps([]), batch_id - 1), at_once=10
        )
        assert files_df.count() == (3 if batch_id == 2 else 1)
        assert [load.load_new_files(warehouse, zone) for _ in range(2)] == [1, 0]


def test_load_skips_uncommitted_file_from_failed_task(
    publish_and_land, root, zone, warehouse
):
    publish_and_land(VALID_MESSAGE)
    write_landing_file(
        root, "table_name=accounts/dt=2026-01-25/part-uncommitted.txt", "{}"
    )
    assert load.load_new_files(warehouse, zone, day=date(2026, 1, 24)) == 0
    assert load.load_new_files(warehouse, zone, day=date(2026, 1, 25)) == 1
    assert warehouse.raw_log(ACCOUNTS).count() == 1


def test_single_day_and_full_loads_share_load_history(root, zone, warehouse):
    write_landing_file(
        root, "accounts/dt=2026-01-22/a.jsonl", "{}", "oops", "", "{}", "[2]"
    )
    write_landing_file(root, "customers/dt=2026-01-22/a.jsonl", "{}")
    assert load.load_new_files(warehouse, zone, [ACCOUNTS], date(2026, 1, 22)) == 1
    for name in "abc":
        write_landing_file(root, f"accounts/dt=2026-01-01/{name}.jsonl", "{}")
    assert load.load_new_files(warehouse, zone, files_per_load=2) == 4
    assert load.load_new_files(warehouse, zone) == 0
    assert [warehouse.raw_log(table).count() for table in (ACCOUNTS, CUSTOMERS)] == [
        5,
        1,
    ]
    assert sorted(load.rejected_lines(warehouse).collect()) == [
        ("accounts/dt=2026-01-22/a.jsonl", 2, "oops"),
        ("accounts/dt=2026-01-22/a.jsonl", 5, "[2]"),
    ]


@pytest.mark.parametrize("failing", ["load_report", "accounts_raw"])
def test_interrupted_load_recovers_without_duplicates(
    root, zone, warehouse, monkeypatch, failing
):
    write_landing_file(root, "accounts/dt=2026-01-22/a.jsonl", "{}", "{}")
    write_landing_file(root, "customers/dt=2026-01-22/a.jsonl", "{}")
    original_attach = Table.attach

    def attach_or_fail(table: Table, *args):
        if table.path.endswith(failing):
            raise ConnectionError
        return original_attach(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "attach", attach_or_fail)
        load.load_new_files(warehouse, zone)
    load.load_new_files(warehouse, zone)
    assert [warehouse.raw_log(table).count() for table in (ACCOUNTS, CUSTOMERS)] == [
        2,
        1,
    ]


def test_load_reports_first_error_across_file_splits(
    spark, root, zone, warehouse, settings
):
    lines = ["{}"] * 500 + ["zz first"] + ["{}"] * 500 + ["aa second"]
    write_landing_file(root, "accounts/dt=2026-01-22/a.jsonl", *lines)
    settings({"spark.sql.files.maxPartitionBytes": 400})
    load.load_new_files(warehouse, zone)
    report_df = load.load_report(warehouse).select(
        "rows_loaded", "first_error", "status"
    )
    assert report_df.collect() == [(1000, "zz first", "PARTIALLY_LOADED")]
    assert rows(load.rejected_lines(warehouse), "line_no") == [(1002,), (501,)]


def test_restore_rejects_path_traversal(spark, zone, root):
    def make_archive_df(file_path: str):
        line = {"file_path": file_path, "line_no": 1, "line_text": "é"}
        return create_literal_df(spark, [line], LANDING_LINE_SCHEMA)

    zone.restore(make_archive_df("accounts/a.jsonl"))
    assert (root / "accounts/a.jsonl").read_text() == "é\n"
    with pytest.raises(ValueError, match="leads out"):
        zone.restore(make_archive_df("accounts/../../a.jsonl"))


def test_snapshot_and_change_capture_are_idempotent_and_rebuild_source(spark, tmp_path):
    topics_dir = str(tmp_path / "topics")
    snapshot_at = datetime(2026, 1, 29)
    records = [{"account_id": n, "balance": n, "currency": "USD"} for n in (1, 2, 3)]
    sources = {ACCOUNTS: create_literal_df(spark, records, ACCOUNTS.schema)}
    writes = [
        ("update", {"account_id": 1, "balance": 5}),
        ("update", {"account_id": 1, "currency": None}),
        ("insert", {"account_id": 2, "balance": 9}),
        ("delete", {"account_id": 3}),
        ("update", {"account_id": 3, "currency": "GBP"}),
        ("insert", {"account_id": 3, "balance": 7}),
    ]
    common_fields = {"table_name": "accounts", "requested_at": snapshot_at.isoformat()}
    requests = [
        {
            **common_fields,
            "request_id": n,
            "verb": operation,
            "row_json": json.dumps(row),
        }
        for n, (operation, row) in enumerate(writes)
    ]
    requests_df = create_literal_df(spark, requests, WRITE_REQUEST_SCHEMA)
    for _ in range(2):
        capture.publish_snapshot(sources, snapshot_at, topics_dir)
        capture.publish_changes(sources, requests_df, topics_dir)

    messages_df = topics.read_stored_messages(spark, topics_dir)
    assert messages_df.select("msg_partition", "msg_offset").distinct().count() == 7
    rebuilt_df = get_live_state(raw_rows(messages_df, ACCOUNTS), ACCOUNTS)
    assert sorted(rebuilt_df.select("account_id", "balance", "currency").collect()) == [
        (1, 5.0, None),
        (2, 2.0, "USD"),
        (3, 7.0, None),
    ]


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        """select 't' as topic, 2 as partition, 9L as offset, binary('k') as key,
                  binary('v') as value, timestamp'2026-01-25 00:00:00Z' as timestamp"""
    )
    assert topics.from_kafka_records(kafka_df).collect() == [
        ("t", 2, 9, b"k", b"v", datetime(2026, 1, 25))
    ]


def test_jdbc_read_partitions_by_key_range_and_casts_to_schema(spark, monkeypatch):
    # Stub Spark's JDBC reader and record its arguments; no real database is involved.
    calls = []

    def fake_jdbc(_, url: str, table: str, properties: dict, **partition_options):
        calls.append(partition_options)
        if table != "accounts":
            return spark.sql("select 3, 90")
        return create_literal_df(
            spark, [{"account_id": 3}], ACCOUNTS.schema.replace("bigint", "int")
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source_df = database.read_source(spark, "jdbc:none", ACCOUNTS, connections=4)
    assert dict(source_df.dtypes)["account_id"] == "bigint"
    assert list(calls[-1].values()) == ["account_id", 3, 90, 4]
