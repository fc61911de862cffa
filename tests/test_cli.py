"""End-to-end CLI tests, from snapshotting the source to querying the marts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwake import cli
from ledgerwake.banking import ACCOUNTS, TRANSACTIONS
from ledgerwake.sources.exports import Export


@pytest.fixture
def run(spark):
    def run_command(*args: str, **options: object) -> int:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*args, *flags], spark)

    return run_command


def test_cli_builds_and_maintains_warehouse(spark, run, sample_dir, tmp_path):
    topics = tmp_path / "topics"
    landing = tmp_path / "landing"
    lake = tmp_path / "lake"
    assert (
        run("snapshot-source", export=sample_dir, topics=topics, at="2026-01-29") == 0
    )
    assert (
        run("land", topics=topics, landing=landing, progress=tmp_path / "progress") == 0
    )
    assert (
        run(
            "load", warehouse=lake, landing=landing, table="accounts", date="2026-01-29"
        )
        == 0
    )
    assert run("refresh", warehouse=lake, landing=landing) == 0
    assert run("history", warehouse=lake) == 0
    assert run("step", "marts", warehouse=lake, model="dim_accounts") == 0
    assert run("test", warehouse=lake) == 0
    assert run("publish", warehouse=lake) == 0
    statement = "select count(*) from fct_transactions join accounts_snapshot using (account_id)"
    assert run("sql", statement, warehouse=lake, output=tmp_path / "count") == 0
    expected = Export(spark, sample_dir).source(TRANSACTIONS).count()
    assert spark.read.parquet(str(tmp_path / "count")).first()[0] == expected

    # Captured writes are not validated, so some reference parent rows that do not exist.
    assert run("capture", export=sample_dir, topics=topics) == 0
    assert (
        run("land", topics=topics, landing=landing, progress=tmp_path / "progress") == 0
    )
    assert run("refresh", warehouse=lake, landing=landing, lookback_hours=1) == 1
    assert run("release", warehouse=lake) == 1
    assert run("test", warehouse=lake) == 1
    assert run("replay", warehouse=lake, landing=landing, export=sample_dir) == 0
    assert run("resnapshot", warehouse=lake, export=sample_dir, at="2026-01-31") == 0
    assert run("repair-owners", warehouse=lake) == 0
    assert run("mirror", warehouse=lake, since="2026-01-29") == 0
    assert run("audit", "arrival-lag", warehouse=lake) == 0
    assert run("erase", warehouse=lake) == 0
    assert run("compact", warehouse=lake, keep_since="2026-02-01") == 0
    assert run("unused", warehouse=lake) == 0


def test_all_streaming_jobs_run_on_stored_topics(spark, run, awkward_dir, warehouse):
    messages_path = Export(spark, awkward_dir).path("cdc_messages")
    assert run("seed", warehouse=warehouse.root, export=awkward_dir) == 0
    assert (
        run("catch-up", "--no-fail", warehouse=warehouse.root, topics=messages_path)
        == 0
    )
    assert run("rejects", landing=warehouse.path("landing")) == 0

    def run_stream(job_name: str) -> int:
        return run("stream", job_name, warehouse=warehouse.root, topics=messages_path)

    with ThreadPoolExecutor(len(cli.STREAMING_JOBS)) as pool:
        assert set(pool.map(run_stream, cli.STREAMING_JOBS)) == {0}
    assert warehouse.gold("daily_totals").read().count() > 0
    assert warehouse.bronze("fct_transactions_live_rejects").read().count() > 0


def test_cli_applies_writes_to_source_tables(run, awkward_dir, warehouse, capsys):
    assert (
        run("seed", "--source-tables", warehouse=warehouse.root, export=awkward_dir)
        == 0
    )
    for command in ("insert", "change", "post"):
        assert run(command, warehouse=warehouse.root, export=awkward_dir) == 0
    assert capsys.readouterr().out.count(" accepted|") == 2
    accounts, transactions = map(warehouse.source_rows, (ACCOUNTS, TRANSACTIONS))
    initial_df = Export(warehouse.spark, awkward_dir).source(TRANSACTIONS)
    orphans = transactions.join(accounts, "account_id", "left_anti")
    assert orphans.join(
        initial_df, ["transaction_id", "account_id"], "left_anti"
    ).isEmpty()
    assert (
        transactions.count() == transactions.select("transaction_id").distinct().count()
    )


def test_named_query_prints_results(run, sample_dir, capsys):
    assert run("query", "offset_gaps", export=sample_dir, rows=3) == 0
    assert "first_missing" in capsys.readouterr().out


def test_missing_input_path_exits_with_error(run, tmp_path, capsys):
    missing = tmp_path / "missing"
    assert run("refresh", warehouse=tmp_path, landing=missing) == 2
    assert run("release", warehouse=missing) == 2
    assert (
        run("land", topics=missing, landing=tmp_path / "a", progress=tmp_path / "b")
        == 2
    )
    assert capsys.readouterr().err.count(f"{missing} does not exist") == 3
