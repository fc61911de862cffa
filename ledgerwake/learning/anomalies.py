"""Per-account anomaly scoring for transactions.

A transaction's score is the sum of three surprisals, in nats: for its amount, merchant and time of
day. Each uses leave-one-out account statistics, so an outlier cannot mask itself. Estimates for
accounts with few transactions are shrunk towards a prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, rint

from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.ordered import running_sum, prefix_scan
from ledgerwake.session import materialize

# Weight of the prior, as a pseudo-count of transactions per account.
_PRIOR_WEIGHT = 4
# Log amounts follow a Student t distribution with this many degrees of freedom.
_DEGREES_OF_FREEDOM = 6
# Variance floor for log amounts. Without it, a one-cent change to a fixed fee would be flagged.
_MIN_VARIANCE = 0.01
_TIME_OF_DAY_BUCKETS = 6
# Scores are rounded to thousandths to keep their cardinality low.
_STEPS_PER_NAT = 1000


def anomaly_scores(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each transaction with its surprisals, anomaly score and ``main_reason``.

    Rows with a null transaction or account id are dropped. A null amount or timestamp has zero
    surprisal, and a missing merchant is treated as its own category.
    """
    features = materialize(
        transactions.dropna(subset=["transaction_id", "account_id"]).selectExpr(
            "transaction_id",
            "account_id",
            "transaction_ts",
            "amount",
            "merchant",
            "log1p(abs(amount)) as size",
            "coalesce(lower(trim(merchant)), '') as shop",
            f"int(hour(transaction_ts) * {_TIME_OF_DAY_BUCKETS} div 24) as day_part",
        ),
        "observed",
    )
    merchant_counts = features.groupBy("account_id", "shop").agg(
        count("*").alias("visits")
    )
    profiles = _build_account_profiles(features, merchant_counts, accounts)
    enriched = lookup_join(
        lookup_join(features, merchant_counts, ["account_id", "shop"]),
        profiles,
        ["account_id"],
    )
    surprisals = {
        "amount": _amount_surprisal(),
        "merchant": _merchant_surprisal(),
        "hour": _hour_surprisal(),
    }
    reasons = [
        expr(f"struct({name}_surprise as nats, '{name}' as name)")
        for name in surprisals
    ]
    total = sum(col(f"{name}_surprise") for name in surprisals)
    return enriched.select(
        "transaction_id",
        "account_id",
        "transaction_ts",
        "amount",
        "merchant",
        *[
            _quantize_score(value).alias(f"{name}_surprise")
            for name, value in surprisals.items()
        ],
    ).withColumns(
        {
            "anomaly_score": _quantize_score(total),
            "main_reason": greatest(*reasons)["name"],
        }
    )


def score_against_archive(
    transactions: DataFrame, accounts: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compute ``anomaly_scores`` for accounts in the archive, using it as additional history.

    Archived rows contribute to the account profiles but are excluded from the result. A burst of
    similar transactions can look normal over a few weeks but anomalous against a full year.
    """
    matched = lookup_join(
        transactions, archive.select("account_id").distinct(), ["account_id"], "semi"
    )
    combined = union_all(
        [matched, archive.withColumn("amount", col("amount").cast("double"))]
    )
    return anomaly_scores(combined, accounts).join(
        archive, "transaction_id", "left_anti"
    )


def with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``, where 1 is the most anomalous; tied scores share a rank.

    Ranks are derived from row counts per distinct score, which avoids a global sort of the rows.
    """
    counts = (
        scored.groupBy("anomaly_score")
        .agg(count("*").alias("tied"))
        .selectExpr(
            "*", "-anomaly_score as descending", "floor(-anomaly_score) as slice"
        )
    )
    cumulative_counts = prefix_scan(
        counts, [], ["descending"], "slice", so_far=running_sum("tied")
    )
    ranks = cumulative_counts.selectExpr(
        "anomaly_score", "so_far - tied + 1 as anomaly_rank"
    )
    return lookup_join(scored, ranks, ["anomaly_score"]).select(
        *scored.columns, "anomaly_rank"
    )


def _build_account_profiles(
    features: DataFrame, merchant_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return per-account statistics, with amount priors by account type and currency."""
    bucket_counts = ", ".join(
        f"count_if(day_part = {bucket})" for bucket in range(_TIME_OF_DAY_BUCKETS)
    )
    account_stats = features.groupBy("account_id").agg(
        count("*").alias("transactions"),
        count("size").alias("sized"),
        F.sum("size").alias("size_sum"),
        expr("sum(size * size) as size_squares"),
        count("day_part").alias("timed"),
        expr(f"array({bucket_counts}) as part_counts"),
    )
    novelty = merchant_counts.groupBy("account_id").agg(
        expr("count_if(visits = 1) as one_time_shops")
    )
    peer_groups = accounts.selectExpr(
        "account_id", "concat_ws('/', account_type, currency) as kind"
    )
    profiles = (
        account_stats.join(novelty, "account_id")
        .join(peer_groups, "account_id", "left")
        .fillna({"kind": ""})
    )
    # Weight accounts equally so that a settlement account cannot dominate its peer group's prior.
    priors = profiles.groupBy("kind").agg(
        expr("avg(try_divide(size_sum, sized)) as usual_size"),
        expr("avg(try_divide(size_squares, sized)) as usual_square"),
    )
    return lookup_join(profiles, priors, ["kind"]).drop("kind")


def _amount_surprisal() -> Column:
    weight = f"(sized - 1 + {_PRIOR_WEIGHT})"
    mean = f"((size_sum - size + {_PRIOR_WEIGHT} * usual_size) / {weight})"
    mean_square = (
        f"((size_squares - size * size + {_PRIOR_WEIGHT} * usual_square) / {weight})"
    )
    variance = f"greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE})"
    surprisal = f"{(_DEGREES_OF_FREEDOM + 1) / 2} * log1p(pow(size - {mean}, 2) / {variance} / {_DEGREES_OF_FREEDOM})"
    return expr(f"coalesce({surprisal}, 0)")


def _merchant_surprisal() -> Column:
    """Score a one-time merchant by how rarely the account uses new ones; others score zero."""
    new_merchant_rate = (
        f"(one_time_shops - 1 + {_PRIOR_WEIGHT}) / (transactions - 1 + {_PRIOR_WEIGHT})"
    )
    return expr(f"if(visits = 1, abs(ln({new_merchant_rate})), 0)")


def _hour_surprisal() -> Column:
    """Score how rare the time-of-day bucket is for the account, relative to a uniform baseline."""
    scaled_count = f"(part_counts[day_part] - 1) * {_TIME_OF_DAY_BUCKETS}"
    likelihood_ratio = (
        f"({scaled_count} + {_PRIOR_WEIGHT}) / (timed - 1 + {_PRIOR_WEIGHT})"
    )
    return expr(f"greatest(0, -ln({likelihood_ratio}))")


def _quantize_score(nats: Column) -> Column:
    return rint(nats * _STEPS_PER_NAT) / _STEPS_PER_NAT
