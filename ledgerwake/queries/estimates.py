"""Approximate aggregation, entity resolution and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.times import timestamp_literal
from ledgerwake.learning import anomalies, failure_risk, forecast, segments
from ledgerwake.plans import identity, marts, sketches
from ledgerwake.plans.events import change_events, staged_events
from ledgerwake.plans.histories import settlements
from ledgerwake.plans.staging import get_current_state
from ledgerwake.queries import dates
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import Warehouse


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts from stored daily sketches."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    events = staged_events(raw, TRANSACTIONS, ["account_id", "transaction_ts"])
    sketch_table = Warehouse.scratch(spark).gold("daily_account_sketches")
    return sketches.active_accounts(
        sketch_table.replace(sketches.daily_account_sketches(events)).read()
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from source change to ingestion, per table and day."""
    return sketches.arrival_lag(Export(spark, data_dir).raw_logs())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction log's most frequent accounts and merchants, with estimated counts."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    columns = ["account_id", "merchant"]
    return sketches.find_frequent_values(
        staged_events(raw, TRANSACTIONS, columns), columns
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers and households by linking IDs that ever shared an email or phone."""
    return identity.build_identity_clusters(Export(spark, data_dir).raw_log(CUSTOMERS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five behavioural segments, store their centroids and assign every customer to one."""
    raw = Export(spark, data_dir).raw_logs()
    warehouse = Warehouse.scratch(spark)
    account_owners = get_current_state(raw[ACCOUNTS], ACCOUNTS, ["customer_id"])
    fact = marts.fct_transactions(
        raw[TRANSACTIONS], account_owners, ["account_id", "amount", "status"]
    )
    features = (
        warehouse.gold("customer_features")
        .replace(segments.customer_features(fact))
        .read()
    )
    centroids = (
        warehouse.gold("segment_centres")
        .replace(segments.fit_centroids(features))
        .read()
    )
    return segments.assign_segments(features, centroids)


def pending_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure risk model on early settlements, store it and score later settlements."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    warehouse = Warehouse.scratch(spark)
    events = change_events(
        raw, TRANSACTIONS, ["transaction_type", "amount", "merchant", "status"]
    )
    settlements_df = warehouse.gold("settlements").replace(settlements(events)).read()
    trained_at = timestamp_literal(dates.RISK_TRAINED_AT)
    has_label = expr("outcome in ('COMPLETED', 'FAILED')")
    training_df = settlements_df.filter(has_label & (col("resolved_at") < trained_at))
    model = (
        warehouse.gold("failure_model").replace(failure_risk.train(training_df)).read()
    )
    return failure_risk.score(
        settlements_df.filter(col("pending_at") >= trained_at), model
    ).select(
        "transaction_id",
        "pending_at",
        when(has_label, col("outcome") == "FAILED").alias("failed"),
        "failure_probability",
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four days of hourly changes per table with a forecast from the prior two weeks."""
    raw = Export(spark, data_dir).raw_logs()
    hourly_counts = forecast.count_hourly_changes(
        raw, dates.FORECAST_TRAINING_START, dates.FORECAST_END
    )
    return forecast.forecast(hourly_counts, learn_until=dates.FORECAST_START)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by how anomalous their amount, merchant and hour are for the account."""
    return _rank_anomalies(
        anomalies.anomaly_scores(
            *_load_transactions_and_accounts(Export(spark, data_dir))
        )
    )


def habit_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalies for accounts with a year of archived transactions, using it as the baseline."""
    export = Export(spark, data_dir)
    archive = export.archived_transactions()
    return _rank_anomalies(
        anomalies.score_against_archive(
            *_load_transactions_and_accounts(export), archive
        )
    )


def _load_transactions_and_accounts(export: Export) -> tuple[DataFrame, DataFrame]:
    transaction_fields = ["account_id", "amount", "merchant", "transaction_ts"]
    transactions = marts.get_latest_transactions(
        export.raw_log(TRANSACTIONS), transaction_fields
    )
    account_fields = ["account_type", "currency"]
    return transactions, get_current_state(
        export.raw_log(ACCOUNTS), ACCOUNTS, account_fields
    )


def _rank_anomalies(scored: DataFrame) -> DataFrame:
    score_table = (
        Warehouse.scratch(scored.sparkSession).gold("anomaly_scores").replace(scored)
    )
    return anomalies.with_anomaly_rank(score_table.read())
