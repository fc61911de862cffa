"""Reports over the star schema. Amounts are rounded to cents first and summed exactly."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    lower,
    row_number,
    trim,
)

from ledgerwake.functions.numbers import MONEY_TOTAL, sum_money, to_money
from ledgerwake.functions.times import timestamp_literal, truncate_to_month
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.ordered import (
    running_sum,
    sample_rows,
    prefix_scan,
    assign_slice,
)
from ledgerwake.plans.marts import Marts


def transaction_rollup(marts: Marts) -> DataFrame:
    """Roll up totals by currency, month, country and account type, with subtotals per ``depth``."""
    by_account = (
        _cast_amount_to_money(marts.fct_transactions)
        .groupBy(
            "account_id",
            "customer_id",
            truncate_to_month("transaction_ts").alias("txn_month"),
        )
        .agg(
            count("*").alias("transactions"),
            expr("count_if(status = 'FAILED') as failed"),
            sum_money("amount", "status = 'COMPLETED' and amount > 0").alias("inflow"),
            sum_money("amount", "status = 'COMPLETED' and amount < 0").alias("outflow"),
        )
    )
    accounts = marts.dim_accounts.select("account_id", "currency", "account_type")
    enriched = _with_country(lookup_join(by_account, accounts, ["account_id"]), marts)
    dimensions = ["currency", "txn_month", "country", "account_type"]
    grouping_sets = [dimensions[: depth + 1] for depth in range(len(dimensions))]
    totals = enriched.groupingSets(grouping_sets, *dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("transactions").alias("transactions"),
        F.sum("failed").alias("failed"),
        count_distinct("customer_id").alias("customers"),
        sum_money("inflow").alias("inflow"),
        sum_money("outflow").alias("outflow"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def customer_summary(marts: Marts, active_since: datetime) -> DataFrame:
    """Summarize each customer's accounts, balance and transaction activity.

    A customer without a completed transaction since ``active_since`` is flagged as dormant.
    """
    account_totals = (
        marts.dim_accounts.withColumn("balance", to_money("balance"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            expr("count_if(account_status = 'ACTIVE') as active_accounts"),
            sum_money("balance", "currency = 'USD'").alias("usd_balance"),
        )
    )
    by_account = (
        _cast_amount_to_money(marts.fct_transactions)
        .groupBy("account_id", "customer_id")
        .agg(
            count("*").alias("transactions"),
            expr("count_if(status = 'PENDING') as pending"),
            sum_money("amount", "status = 'COMPLETED'").alias("net"),
            expr(
                "max(transaction_ts) filter (where status = 'COMPLETED') as completed_at"
            ),
        )
    )
    activity = (
        lookup_join(
            by_account,
            marts.dim_accounts.select("account_id", "currency"),
            ["account_id"],
        )
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("pending").alias("pending"),
            sum_money("net", "currency = 'USD'").alias("usd_net"),
            F.max("completed_at").alias("last_completed_at"),
        )
    )
    dormant = coalesce(
        col("last_completed_at") < timestamp_literal(active_since), lit(True)
    )
    return (
        marts.dim_customers.filter("customer_id is not null")
        .select("customer_id", "full_name")
        .join(account_totals, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0)
        .withColumn("dormant", dormant)
    )


def top_merchants(marts: Marts, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by completed USD spend for each customer country and month."""
    by_account = (
        _cast_amount_to_money(marts.fct_transactions)
        .withColumn("merchant_key", lower(trim("merchant")))
        .filter("status = 'COMPLETED' and amount < 0")
        .filter("transaction_ts is not null and merchant_key != ''")
        .withColumn("txn_month", truncate_to_month("transaction_ts"))
        .groupBy("account_id", "customer_id", "merchant_key", "txn_month")
        .agg(sum_money("-amount").alias("spent"), count("*").alias("transactions"))
    )
    usd_accounts = marts.dim_accounts.filter("currency = 'USD'").select("account_id")
    usd_spend = lookup_join(by_account, usd_accounts, ["account_id"], "left_semi")
    totals = (
        _with_country(usd_spend, marts)
        .groupBy("country", "txn_month", "merchant_key")
        .agg(
            sum_money("spent").alias("spent"),
            F.sum("transactions").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    # Spark applies the limit inside each task before this window's shuffle.
    window = Window.partitionBy("country", "txn_month").orderBy(
        desc("spent"), "merchant_key"
    )
    ranked = totals.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= top_n).select(
        "country",
        "txn_month",
        "place",
        "merchant_key",
        "spent",
        "transactions",
        "customers",
    )


def compute_running_activity(
    transactions: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Return completed transactions with per-account running and rolling 24-hour totals.

    A sliding window would put all of an account's rows in one task, so rolling totals are computed
    as running sums of delta rows instead. One delta adds all transactions at a timestamp and sorts
    just before them; another subtracts them 24 hours later. Pass a ``sample`` of the transactions
    if they are expensive to read twice.
    """
    lines = _statement_lines(transactions)
    delta_expr = "stack(2, at, 1, at + interval 24 hours, -1) as (at, step)"
    deltas = (
        lines.selectExpr("account_id", "abs(amount) as size", delta_expr)
        .groupBy("account_id", "at")
        .agg(
            F.sum("step").alias("step"), expr("sum(if(step = 1, size, -size)) as size")
        )
    )
    keys = ["account_id"]
    order_by = ["at", "transaction_id"]
    sampled_lines = _statement_lines(
        sample_rows(transactions) if sample is None else sample
    )
    running_totals = prefix_scan(
        union_all([lines, deltas]).withColumn(
            "slice", assign_slice(sampled_lines, order_by, keys)
        ),
        keys,
        order_by,
        "slice",
        line_no=running_sum("int(step is null)"),
        net=running_sum("coalesce(amount, 0)"),
        count_24h=running_sum("coalesce(step, 0)"),
        volume=running_sum("coalesce(size, 0)"),
    )
    return running_totals.filter("step is null").selectExpr(
        "transaction_id",
        "account_id",
        "at as transaction_ts",
        "amount",
        "line_no",
        f"cast(net as {MONEY_TOTAL}) as running_net",
        "count_24h",
        f"cast(volume as {MONEY_TOTAL}) as volume_24h",
    )


def _statement_lines(transactions: DataFrame) -> DataFrame:
    completed = _cast_amount_to_money(transactions).filter("status = 'COMPLETED'")
    lines = completed.selectExpr(
        "transaction_id", "account_id", "transaction_ts as at", "amount"
    )
    return lines.dropna()


def _cast_amount_to_money(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("amount", to_money("amount"))


def _with_country(df: DataFrame, marts: Marts) -> DataFrame:
    return lookup_join(
        df, marts.dim_customers.select("customer_id", "country"), ["customer_id"]
    )
