"""Test table storage: atomic writes, merges and partitioning."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerwake.operators.merge import DELETED, MergeRule
from ledgerwake.session import preferring, scratch_folder, run_concurrently
from ledgerwake.sources import tables
from tests.made_up import unreadable

MERGE_BY_KEY = MergeRule(["k"], "k div 2")


@pytest.fixture
def values(spark):
    return lambda rows, columns="k, v": spark.sql(
        f"select * from values {rows} as t({columns})"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.gold("example")


def content(table: tables.Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


def list_table_files(table: tables.Table) -> set[Path]:
    return set(Path(table.path.removeprefix("file:")).rglob("*"))


def test_reading_missing_table_raises_unless_schema_is_given(table):
    assert not table.exists()
    assert table.read("k int").collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, values):
    snapshot_df = table.replace(values("(1, 'old')")).read()
    assert content(table.replace(values("(2, 'new')"))) == [(2, "new")]
    assert snapshot_df.collect() == [(1, "old")]


def test_failed_write_leaves_table_unchanged(spark, table, values):
    table.replace(values("(1, 'kept')"))
    failing_df = spark.range(100).selectExpr(
        "int(id) as k", "if(id = 99, raise_error('x'), '') as v"
    )
    for write in (
        table.replace,
        table.append,
        lambda df: table.upsert(df, MERGE_BY_KEY),
    ):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert content(table) == [(1, "kept")]


def test_rewrite_fails_on_concurrent_append_without_data_loss(table, values):
    def append_during_rewrite(df):
        table.append(values("(2, 'b')"))
        return df

    with pytest.raises(FileExistsError):
        table.replace(values("(1, 'a')")).rewrite(append_during_rewrite)
    assert content(table) == [(1, "a"), (2, "b")]


def test_small_appends_are_compacted(table, values, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_PARTS", 3)
    for key in range(4):
        table.append(values(f"({key}, 'a')"))
    assert len(table.version().parts) == 2
    assert content(table) == [(key, "a") for key in range(4)]


def test_upserts_update_insert_and_delete(table, values):
    rule, columns = MERGE_BY_KEY, f"k, v, {DELETED}"
    table.upsert(values("(1, 'a'), (2, 'b'), (3, 'c'), (null, 'n')"), rule)
    table.upsert(
        values("(1, 'A', false), (2, '', true), (4, 'd', false)", columns), rule
    )
    table.upsert(
        values("(2, 'B', false), (4, '', true), (null, 'N', false)", columns), rule
    )
    assert content(table) == [(1, "A"), (2, "B"), (3, "c"), (None, "N")]


def test_empty_upsert_writes_no_files(table, values):
    files_before = list_table_files(table.upsert(values("(1, 'a')"), MERGE_BY_KEY))
    assert (
        list_table_files(table.upsert(values("(1, 'b')").filter("false"), MERGE_BY_KEY))
        == files_before
    )


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(table, values):
    table.upsert(values("(0, 'a'), (2, 'b'), (4, 'c')"), MERGE_BY_KEY)
    unaffected_parts = [part for part in table.version().parts if part.range != "1"]
    with unreadable(*[part.folder for part in unaffected_parts]):
        for i in range(12):
            table.upsert(values(f"(3, '{i}')"), MERGE_BY_KEY)
    assert len(table.version().parts) == 3 and set(unaffected_parts) < set(
        table.version().parts
    )
    assert content(table) == [(0, "a"), (2, "b"), (3, "11"), (4, "c")]


def test_merge_key_expression_can_keep_null_keys_distinct(table, values):
    rule = MergeRule(["k", "if(k is null, v, null)"], "k")
    for value in "abc":
        table.upsert(values(f"(1, '{value}'), (null, '{value}')"), rule)
    assert content(table) == [(1, "c"), (None, "a"), (None, "b"), (None, "c")]


def test_ordered_merge_ignores_stale_changes(table, values):
    for rows in ("(1, 5), (2, 5)", "(1, 4), (2, 7), (3, 1)", "(2, 6)"):
        table.upsert(values(rows), MergeRule(["k"], "k div 2", order="v"))
    assert content(table) == [(1, 5), (2, 7), (3, 1)]


def test_first_upsert_partitions_existing_rows_by_range(table, values):
    table.replace(values("(1, 'a'), (2, 'b'), (3, 'c'), (4, 'd')"))
    changes_df = values("(1, 'A', false), (2, '', true)", f"k, v, {DELETED}")
    result_df = table.upsert(changes_df, MERGE_BY_KEY).read(ranges={"0", "1"})
    assert sorted(result_df.collect()) == [(1, "A"), (3, "c")]
    assert table.read(ranges={"2"}).collect() == [(4, "d")]
    with pytest.raises(ValueError, match="ranges of k div 2"):
        table.append(values("(5, 'e')"))


def test_append_rejects_schema_mismatch(table, values):
    table.replace(values("(1, 'a')"))
    with pytest.raises(ValueError, match="holds"):
        table.append(values("(1, 2)"))


def test_progress_markers_are_committed_with_data(table, values):
    table.append(values("(1, 'a')"), {"batch": 3}).append(values("(2, 'b')"))
    assert table.has_reached({"batch": 3})
    assert not table.has_reached({"batch": 4})
    assert not table.has_reached({"other": 0})
    assert table.mark({"other": 0}).has_reached({"batch": 3, "other": 0})
    assert content(table) == [(1, "a"), (2, "b")]


def test_latest_version_is_found_across_version_directories(table, monkeypatch):
    monkeypatch.setattr(tables, "_VERSIONS_PER_FOLDER", 2)
    assert [table.mark({"n": n}).version().number for n in range(5)] == [1, 2, 3, 4, 5]


def test_write_ranges_overwrites_only_listed_partitions(table, values):
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    initial_df = values(f"(1, date'{day1}'), (2, date'{day2}'), (3, null)")
    retained_part = table.write_ranges(initial_df, "v").version().parts[0]
    table.write_ranges(
        values(f"(4, null), (5, date'{day1}')"), "v", {str(day2), "none"}
    )
    assert content(table) == [(1, day1), (4, None), (5, day1)]
    assert retained_part in table.version().parts


def test_cleanup_removes_only_superseded_data_from_current_run(
    table, values, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_written_by_this_run", set())
        prior_run_paths = table.replace(values("(1, 'earlier run')")).version().folders
    current_run_paths = table.replace(values("(2, 'this run')")).version().folders
    table.replace(values("(3, 'current')")).remove_own_earlier_rows()
    assert prior_run_paths < set(table.unused_paths()) and current_run_paths.isdisjoint(
        table.unused_paths()
    )
    assert content(table) == [(3, "current")]


def test_unused_paths_exclude_external_data(warehouse, table, values, tmp_path):
    values("(1, 'a')").write.parquet(str(tmp_path / "outside"))
    table.attach(str(tmp_path / "outside"), "k int, v string").append(
        values("(2, 'b')")
    )
    superseded = table.version().parts[-1].folder
    assert content(table.rewrite()) == [(1, "a"), (2, "b")]
    folder, *version_files = warehouse.unused_paths()
    assert folder == superseded
    assert [int(Path(path).stem) for path in version_files] == [1, 2]
    assert Path(superseded.removeprefix("file:")).exists()


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf: str) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    session = make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "edges").startswith("hdfs:///shared/edges-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session(), "edges")


def test_preferred_settings_are_temporary_and_do_not_override_explicit_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {explicit_key: "3", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
