"""Test approximate queries against exact results and ML models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import cache
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerwake.banking import TRANSACTIONS
from ledgerwake.functions.times import DAY_MS, HOUR_MS, timestamp_literal
from ledgerwake.learning import anomalies, failure_risk, forecast, segments
from ledgerwake.operators.frames import create_literal_df
from ledgerwake.plans import sketches
from ledgerwake.queries import dates, estimates
from ledgerwake.queries.catalog import Query
from tests.comparing import select
from tests.made_up import JANUARY_START_MS, at, write_export
from tests.worked_examples import event, jan, log

EXPORTS = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(params=EXPORTS)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows_of(request, spark):
    """Return a query's cached rows for an export. The first call runs all exports concurrently."""
    data_dirs = [request.getfixturevalue(export) for export in EXPORTS]

    @cache
    def run_on_all_exports(query: Query) -> dict[str, list]:
        with ThreadPoolExecutor() as pool:
            return dict(
                zip(
                    data_dirs,
                    pool.map(lambda path: query(spark, path).collect(), data_dirs),
                )
            )

    return lambda query, path: run_on_all_exports(query)[path]


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(differences).mean() + 1) / 2


def log_loss(labels: np.ndarray, probabilities: np.ndarray | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_approx_active_accounts_are_within_five_percent(rows_of, data_dir):
    sql = "SELECT transaction_ts::DATE, account_id FROM log"
    events = [
        row for row in select(data_dir, sql, log="stg_transactions") if None not in row
    ]
    result = rows_of(estimates.approx_active_accounts, data_dir)
    assert {r.activity_date: r.event_count for r in result} == Counter(
        day for day, _ in events
    )
    for row in result:
        for window_days in (1, 7, 30):
            exact = len(
                {
                    key
                    for day, key in events
                    if 0 <= (row.activity_date - day).days < window_days
                }
            )
            assert row[f"accounts_{window_days}d"] == pytest.approx(
                exact, rel=0.05, abs=2
            )


def test_daily_sketches_estimate_distinct_accounts_over_date_range(spark):
    events_df = spark.range(400_000).selectExpr(
        "id % 150000 as account_id",
        "timestampadd(day, id div 100000, timestamp_ntz'2026-01-01') as transaction_ts",
    )
    sketches_df = sketches.daily_account_sketches(events_df)
    estimate = sketches.estimate_active_accounts(
        sketches_df, date(2026, 1, 2), date(2026, 1, 3)
    )
    assert estimate == pytest.approx(150_000, rel=0.05)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(rows_of, data_dir):
    sql = """SELECT table_name, ingested_at::DATE, epoch_us(ingested_at) // 1000 - source_ts_ms
             FROM log WHERE source_ts_ms IS NOT NULL ORDER BY 3"""
    lags_by_group = defaultdict(list)
    for table_name, day, lag in select(data_dir, sql, log="raw_events"):
        lags_by_group[table_name, day].append(lag)
    result = rows_of(estimates.approx_arrival_lag, data_dir)
    assert len(result) == len(lags_by_group)
    for row in result:
        lags = lags_by_group[row.table_name, row.arrival_date]
        assert (row.event_count, row.max_lag_ms) == (len(lags), lags[-1])
        tolerance = 0.002 * len(lags) + 1
        for quantile, lag in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance


def assert_finds_hot_keys(result: list, key_name: str, counts: Counter) -> None:
    total = counts.total()
    hot_keys = {row.key_value: row for row in result if row.key_name == key_name}
    assert {value for value, n in counts.items() if n >= 0.002 * total} <= set(hot_keys)
    for value, row in hot_keys.items():
        assert row.total_events == total
        assert counts[value] >= 0.001 * total
        assert abs(row.estimated_events - counts[value]) <= 0.001 * total


def test_hot_keys_are_complete_and_within_error_bound(rows_of, data_dir):
    result = rows_of(estimates.approx_hot_keys, data_dir)
    for column in ("account_id", "merchant"):
        sql = f"SELECT {column}::VARCHAR, count(*) FROM log WHERE {column} IS NOT NULL GROUP BY 1"
        counts = Counter(dict(select(data_dir, sql, log="stg_transactions")))
        assert_finds_hot_keys(result, column, counts)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "case when id % 3 = 0 then -1 when id % 331 = 0 then -2 when id % 700 = 0 then -3 "
        "else id end as key"
    )
    counts = Counter(map(str, df.toArrow()["key"].to_pylist()))
    result = sketches.find_frequent_values(df, ["key"]).collect()
    assert {row.key_value for row in result} == {"-1", "-2"}
    assert_finds_hot_keys(result, "key", counts)


def test_segment_features_are_exact_and_every_customer_is_assigned(rows_of, data_dir):
    sql = """SELECT customer_id, ln(1 + count(*)), ln(1 + sum(greatest(amount, 0))),
                 ln(1 + sum(greatest(-amount, 0)))
             FROM fact WHERE status = 'COMPLETED' AND customer_id + amount IS NOT NULL
             GROUP BY 1 ORDER BY 1"""
    expected = select(data_dir, sql, fact="fct_transactions")
    result = sorted(rows_of(estimates.customer_segments, data_dir))
    assert [row[:4] for row in result] == [pytest.approx(row) for row in expected]
    assert {row.segment for row in result} <= set(range(5))


def test_segments_have_low_inertia_and_are_deterministic(spark, sample_dir):
    result_df = estimates.customer_segments(spark, sample_dir)
    matrix = np.array(sorted(result_df.collect()))
    points = matrix[:, 1:4]
    labels = matrix[:, 4].astype(int)

    def inertia(groups: list[np.ndarray]) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [points[labels == segment] for segment in range(5)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert set(labels) == set(range(5))
    assert (nearest == labels).mean() >= 0.95
    assert inertia(clusters) < inertia(
        np.array_split(points[points.sum(axis=1).argsort()], 5)
    )

    features_df = result_df.drop("segment").repartition(7)
    refit_df = segments.assign_segments(
        features_df, segments.fit_centroids(features_df)
    )
    assert [row.segment for row in sorted(refit_df.collect())] == list(labels)


def test_pending_transactions_after_training_cutoff_get_valid_probabilities(
    rows_of, data_dir
):
    sql = f"""SELECT transaction_id, pending_at,
                  CASE outcome WHEN 'FAILED' THEN true WHEN 'COMPLETED' THEN false END
              FROM settled WHERE pending_at >= '{dates.RISK_TRAINED_AT}' ORDER BY 1"""
    result = sorted(rows_of(estimates.pending_failure_model, data_dir))
    assert [row[:3] for row in result] == select(
        data_dir, sql, settled="pending_settlement"
    )
    assert all(0 < row.failure_probability < 1 for row in result)


def test_failure_model_beats_base_rate_on_holdout(rows_of, sample_dir):
    predictions = rows_of(estimates.pending_failure_model, sample_dir)
    labeled_rows = [row for row in predictions if row.failed is not None]
    labels = np.array([row.failed for row in labeled_rows])
    probabilities = np.array([row.failure_probability for row in labeled_rows])
    sql = f"""SELECT avg((outcome = 'FAILED')::INTEGER) FROM settled
              WHERE outcome IN ('COMPLETED', 'FAILED')
                  AND resolved_at < '{dates.RISK_TRAINED_AT}'"""
    ((base_rate,),) = select(sample_dir, sql, settled="pending_settlement")
    assert roc_auc(labels, probabilities) >= 0.65
    assert log_loss(labels, probabilities) < log_loss(labels, base_rate)


def test_failure_model_scores_when_trained_without_failures(spark):
    schema = f"{TRANSACTIONS.schema}, pending_at timestamp_ntz, outcome string"
    settled_df = create_literal_df(spark, [{"outcome": "COMPLETED"}] * 8, schema)
    scored_df = failure_risk.score(settled_df, failure_risk.train(settled_df))
    assert scored_df.first().failure_probability == pytest.approx(0.1)


def test_forecast_reports_exact_actuals_and_beats_mean_baseline(rows_of, data_dir):
    sql = """SELECT (table_name, date_trunc('hour', changed_at)), count(*)
             FROM log WHERE op <> 'r' GROUP BY 1"""
    counts = Counter(dict(select(data_dir, sql, log="clean_change_log")))
    result = rows_of(estimates.change_volume_forecast, data_dir)
    assert len(result) == 3 * 4 * 24
    assert all(
        row.actual_events == counts[row.table_name, row.hour_start] for row in result
    )
    assert all(0 <= row.expected_events < math.inf for row in result)
    training_hours = [
        dates.FORECAST_TRAINING_START + timedelta(hours=n) for n in range(14 * 24)
    ]
    for table_name in {row.table_name for row in result}:
        train_counts = [counts[table_name, hour] for hour in training_hours]
        if sum(train_counts) >= 2000:
            actual, predicted = np.array(
                [row[2:] for row in result if row[0] == table_name]
            ).T
            assert (
                abs(actual - predicted).sum()
                <= 0.8 * abs(actual - np.mean(train_counts)).sum()
            )


def test_forecast_has_no_target_leakage(spark):
    hourly_df = spark.range(10 * 24).selectExpr(
        "'accounts' as table_name",
        "timestampadd(hour, id, timestamp_ntz'2026-01-08') as hour_start",
        "id % 24 * (1 + id div 24 % 7) as actual_events",
    )
    is_training_hour = col("hour_start") < timestamp_literal(dates.FORECAST_START)
    masked_df = hourly_df.withColumn("truth", col("actual_events")).withColumn(
        "actual_events", when(is_training_hour, col("actual_events")).otherwise(10**6)
    )
    result = forecast.forecast(masked_df, dates.FORECAST_START).collect()
    assert len(result) == 2 * 24
    assert [row.expected_events for row in result] == pytest.approx(
        [r.truth for r in result]
    )


def test_injected_anomalies_rank_first_with_correct_reasons(spark):
    rng = Random(5)

    def make_payment(
        transaction_id: int, account_id: int, hour: int = 9, **overrides
    ) -> dict:
        defaults = {
            "amount": -(10.0**account_id) * rng.uniform(0.8, 1.2),
            "merchant": rng.choice(["Grocer", " grocer", None]),
            "transaction_ts": at(
                JANUARY_START_MS + transaction_id * DAY_MS + hour * HOUR_MS
            ).isoformat(),
        }
        return {
            "transaction_id": transaction_id,
            "account_id": account_id,
            **defaults,
            **overrides,
        }

    records = [make_payment(n, 1 + n % 3) for n in range(10, 610)]
    records += [
        make_payment(1, 1, amount=-1000.0),
        make_payment(2, 2, hour=2),
        make_payment(3, 3, merchant="New"),
    ]
    records += [
        make_payment(4, 1, amount=None, transaction_ts=None),
        make_payment(5, 4),
    ]
    schema = TRANSACTIONS.schema.replace("decimal(14,2)", "double")
    accounts_df = spark.range(4).selectExpr(
        "id as account_id", "'' as account_type", "'' as currency"
    )
    scored_df = anomalies.anomaly_scores(
        create_literal_df(spark, records, schema), accounts_df
    )
    top_anomalies_df = anomalies.with_anomaly_rank(scored_df).filter(
        "anomaly_rank <= 3"
    )
    reasons = sorted(top_anomalies_df.select("transaction_id", "main_reason").collect())
    assert reasons == [(1, "amount"), (2, "hour"), (3, "merchant")]


def test_all_transactions_with_account_are_ranked_by_anomaly_score(rows_of, data_dir):
    result = rows_of(estimates.transaction_anomaly_scores, data_dir)
    sql = "SELECT transaction_id FROM fact WHERE transaction_id + account_id IS NOT NULL ORDER BY 1"
    assert sorted(row[:1] for row in result) == select(
        data_dir, sql, fact="fct_transactions"
    )
    negated_scores = sorted(-row.anomaly_score for row in result)
    assert all(
        r.anomaly_rank == bisect_left(negated_scores, -r.anomaly_score) + 1
        for r in result
    )
    assert all(0 <= row.anomaly_score < math.inf for row in result)


def test_archived_baseline_detects_consecutive_anomalies(spark, tmp_path):
    def make_payments(ids: range, amounts: list) -> list[dict]:
        return [
            dict(transaction_id=n, account_id=n % 3, amount=amounts[n % 3]) for n in ids
        ]

    baseline = [
        row
        for row in make_payments(range(100, 400), [Decimal(20)] * 3)
        if row["account_id"]
    ]
    recent = [event("c", jan(2), row) for row in make_payments(range(9), [20, 20, 900])]
    export = write_export(
        tmp_path, archived_transactions=baseline, transactions_raw=log(*recent)
    )

    ranks_df = estimates.habit_departures(spark, export).select(
        "transaction_id", "anomaly_rank"
    )
    assert dict(ranks_df.collect()) == {2: 1, 5: 1, 8: 1, 1: 4, 4: 4, 7: 4}
