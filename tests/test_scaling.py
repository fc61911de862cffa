"""Test the physical plan properties needed to handle large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id, when

from ledgerwake.banking import ACCOUNTS, TRANSACTIONS
from ledgerwake.functions.json_text import canonical_json
from ledgerwake.operators import ordered
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.operators.joins import lookup_join
from ledgerwake.plans import marts, repairs, schedule
from ledgerwake.plans.dashboards import compute_running_activity
from ledgerwake.plans.envelopes import decode_messages
from ledgerwake.plans.postings import build_posted_transactions
from ledgerwake.plans.staging import get_current_state
from ledgerwake.queries.catalog import all_queries
from ledgerwake.schema import RAW_SCHEMA
from ledgerwake.session import materialize
from ledgerwake.sources.exports import REPAIR_SCHEMA, Export
from ledgerwake.sources.landing import LandingZone
from ledgerwake.streaming.landing import REJECT_SCHEMA
from tests.comparing import assert_matches_definition


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan. If `run` is set, execute the query and return the final AQE plan."""
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_lookup_join_splits_skew_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) as key", "id"
    )
    counts_df = df.groupBy("key").count()

    def sum_by_key(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("key").agg(F.sum(col("id") + col("count")))

    assert "skew=true" not in get_physical_plan(
        sum_by_key(df.join(counts_df, "key", "left")), run=True
    )
    assert "skew=true" in get_physical_plan(
        sum_by_key(lookup_join(df, counts_df, ["key"])), run=True
    )


def test_postings_with_same_account_and_timestamp_spread_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    validated_df = spark.range(100_000).selectExpr(
        "id as posting_id",
        "id div 1000000 as account_id",
        "timestampadd(day, id div 1000000, timestamp_ntz'2026-01-29') as posted_at",
        "1.00 as delta",
        "0.00 as opening_balance",
        *[
            f"string(null) as {name}"
            for name in ("transaction_type", "merchant", "reason")
        ],
    )
    posted_df = build_posted_transactions(validated_df)
    partition_counts_df = posted_df.groupBy(spark_partition_id()).agg(
        expr("count_if(balance_before = posting_id)")
    )
    correct_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_counts) == 100_000
    assert max(correct_counts) < 20_000


def test_statement_lines_with_same_account_and_timestamp_spread_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    transactions_df = spark.range(100_000).selectExpr(
        "id as transaction_id",
        "id div 1000000 as account_id",
        "timestampadd(day, id div 1000000, timestamp_ntz'2026-01-29') as transaction_ts",
        "1d as amount",
        "'COMPLETED' as status",
    )
    by_partition = compute_running_activity(transactions_df).groupBy(
        spark_partition_id()
    )
    is_correct = (
        "line_no = transaction_id + 1 and running_net = line_no and count_24h = 100000"
    )
    correct_counts = [
        count
        for _, count in by_partition.agg(expr(f"count_if({is_correct})")).collect()
    ]
    assert sum(correct_counts) == 100_000
    assert max(correct_counts) < 20_000


def test_prefix_scan_shuffles_hot_key_payload_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(1000).selectExpr(
        "id", "id % 2 as key", "id div 99 as cut", "-id as payload"
    )
    numbered_df = ordered.prefix_scan(
        df, ["key"], ["id"], "cut", number=ordered.row_number()
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        numbered_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*payload", plan)) == 1


def test_prefix_scan_without_hot_keys_uses_single_shuffle(spark):
    df = spark.range(100_000).selectExpr("id", "id div 2 as key")
    slice_id = ordered.assign_slice(ordered.sample_rows(df), ["id"], ["key"])
    sliced_df = df.withColumn("slice", slice_id)
    numbered_df = ordered.prefix_scan(
        sliced_df, ["key"], ["id"], "slice", number=ordered.row_number()
    )
    assert get_physical_plan(numbered_df).count("Exchange") == 1


def test_calendar_too_large_to_broadcast_gives_same_result(
    spark, awkward_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    query = all_queries()["high_water_losses"]
    assert "Broadcast" in get_physical_plan(query(spark, awkward_dir))
    monkeypatch.setattr(schedule, "MAX_BROADCAST_ROWS", 10)
    result_df = query(spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_definition(result_df, "high_water_losses", awkward_dir)


def test_staging_pushes_down_filters_and_aggregates_before_shuffle(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(
        get_current_state(Export(spark, sample_dir).raw_log(ACCOUNTS), ACCOUNTS)
    )
    assert "Not(EqualTo(op,d))" in plan
    assert "before_json" not in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_high_water_mark_filter_is_pushed_down_to_parquet_scan(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    raw_df = Export(spark, sample_dir).raw_log(TRANSACTIONS)
    incremental_df = marts.filter_above_high_water_mark(raw_df, mark_ms=1000)
    assert "GreaterThan(source_ts_ms,1000)" in get_physical_plan(
        marts.get_latest_transactions(incremental_df)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("pending_settlement", 1),
        ("overdraft_episodes", 1),
        ("account_running_activity", 1),
        ("transaction_rollup", 3),
        # Accounts are parsed once and materialized before this plan runs.
        ("customer_summary", 2),
        # Timelines are parsed once and materialized before this plan runs.
        ("fct_point_in_time", 0),
    ],
)
def test_plan_branches_reuse_parsed_json(spark, sample_dir, name, scans):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir), run=True)
    assert len(re.findall(r"FileScan parquet \[[^\]]*after_json", plan)) == scans
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_filters_on_typed_columns_do_not_reparse_json(spark, sample_dir):
    staged_df = all_queries()["stg_transactions"](spark, sample_dir)
    filtered_df = staged_df.filter(
        "amount > 0 and status = 'PENDING' and account_id is not null"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_messages_are_decoded_without_a_shuffle(spark, sample_dir):
    large_export = Export(spark, sample_dir.replace("sf0.01", "sf0.1"))
    assert "Exchange" not in get_physical_plan(decode_messages(large_export.messages()))
    assert (
        "Repartition" not in large_export.message_stream()._jdf.logicalPlan().toString()
    )


def stored_copies(
    spark, stored: list[tuple[int, str]], repaired: list[tuple[int, str]]
) -> list:
    """Count stored copies of each repaired event, given synthetic (timestamp, row image) pairs."""
    raw_records = [
        {"op": "r", "source_ts_ms": ts_ms, "after_json": image}
        for ts_ms, image in stored
    ]
    lines = [
        f'{{"op": "r", "source_ts_ms": {ts_ms}, "after": {image}}}'
        for ts_ms, image in repaired
    ]
    repair_records = [
        {"repair_id": n, "origin": "accounts/a.jsonl", "item_no": n, "new_text": line}
        for n, line in enumerate(lines)
    ]
    repairs_df = create_literal_df(spark, repair_records, REPAIR_SCHEMA)
    rejects_df = repairs.union_reject_locations(
        create_literal_df(spark, [], REJECT_SCHEMA),
        repairs_df.selectExpr("origin as file_path", "item_no as line_no"),
    )
    repaired_df = materialize(
        repairs.apply_latest_repairs(rejects_df, repairs_df), "repairs"
    )
    raw_logs = {
        ACCOUNTS: materialize(create_literal_df(spark, raw_records, RAW_SCHEMA), "raw")
    }
    counts_df = repairs.with_stored_copy_count(repaired_df, raw_logs).select(
        "repair_id", "stored_copies"
    )
    return [copies for _, copies in sorted(counts_df.collect())]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
@pytest.mark.parametrize(("time", "key"), [(6, 1), (5, 2)])
def test_repair_matching_skips_images_with_different_timestamp_or_key(
    spark, settings, monkeypatch, time, key, broadcast_limit
):
    def canonicalize_or_fail(image_col: str):
        fail_if_unrelated = when(
            col(image_col).contains("unrelated"), raise_error("compared in vain")
        )
        return fail_if_unrelated.otherwise(canonical_json(image_col))

    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(repairs, "canonical_json", canonicalize_or_fail)
    event = (5, '{"account_id": 1}')
    unrelated = (time, f'{{"account_id": {key}, "unrelated": 1}}')
    assert stored_copies(spark, [event, unrelated, event], [event]) == [2]


def test_repair_matches_duplicates_with_equivalent_json_keys(spark):
    equivalent_keys = [
        ["100", "1e2", "100.00"],
        ['"100"', r'"\u003100"'],
        ["0", "-0.0", "-0e0"],
        ["9007199254740993", "9007199254740993.0"],
        ["9007199254740992"],
        ['{"a": 1, "b": 2}', '{"b": 2, "a": 1.0}'],
        ['"n/a"'],
        ["null"],
    ]
    images = [
        [f'{{"account_id": {key}}}' for key in group] for group in equivalent_keys
    ]
    images += [
        ["{}", "{ }"],
        ['{"account_id": 7}', r'{"\u0061ccount_id": 7}'],
        ["[1]", "[1.0]"],
    ]
    stored = [(5, image) for group in images for image in group]
    repaired = [(5, group[0]) for group in images] + [
        (5, '{"account_id": 100, "balance": 1}')
    ]
    assert stored_copies(spark, stored, repaired) == [*map(len, images), None]


def test_listing_many_landing_files_uses_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    paths = [f"{n}.jsonl" for n in range(40 * sc.defaultParallelism)]
    for path in paths:
        (tmp_path / path).write_text("{}")
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        lines_df = LandingZone(spark, str(tmp_path)).read_lines(paths)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.file_path for row in lines_df.collect()) == sorted(paths)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(tmp_path.name)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= len(paths) / 10
