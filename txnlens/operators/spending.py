"""Spending aggregations by time, client and category, and detection of unusually large payments.

The operators take *payments*: transactions with a double ``amount`` and, where time matters, a
parsed ``transaction_date`` (see ``cleaning.parse_payments``). Refunds count as negative amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.calendar import calendar_parts, day_flags
from txnlens.functions.money import money_mean, money_sum
from txnlens.operators.ordering import top_rows
from txnlens.operators.quantiles import count_values, quantile

TOP_CLIENTS = 20
ANOMALY_QUANTILE = 0.99


def _total_amount() -> Column:
    return money_sum(F.col("amount")).alias("total_amount")


def _avg_amount() -> Column:
    return money_mean(F.col("amount")).alias("avg_amount")


def _transaction_count() -> Column:
    return F.count("*").alias("transactions")


def _aggregate_by_period(
    payments: DataFrame, periods: dict[str, Column], *agg_exprs: Column
) -> DataFrame:
    # Drop null dates after grouping, using a predicate that cannot be pushed below the
    # aggregation. Pushdown would parse every date a second time.
    grouped = payments.groupBy([period.alias(name) for name, period in periods.items()])
    totals = grouped.agg(
        *agg_exprs, F.count(next(iter(periods.values()))).alias("_dated")
    )
    return totals.where(F.col("_dated") > 0).drop("_dated")


def volume_over_time(payments: DataFrame) -> DataFrame:
    """Return the total amount for each distinct purchase time."""
    return _aggregate_by_period(
        payments, {"transaction_date": F.col("transaction_date")}, _total_amount()
    )


def daily_volume(payments: DataFrame) -> DataFrame:
    """Return the payment count and total per calendar day, for batch or streaming input."""
    day = F.col("transaction_date").cast("date")
    return _aggregate_by_period(
        payments, {"transaction_day": day}, _transaction_count(), _total_amount()
    )


def spending_by_calendar(payments: DataFrame) -> DataFrame:
    """Return the payment count, total and mean by weekday, hour and holiday flag."""
    timestamp = F.col("transaction_date")
    calendar_features = calendar_parts(timestamp) | day_flags(timestamp)
    group_cols = ("day_of_week", "hour_of_day", "holiday_indicator", "is_weekend")
    periods = {name: calendar_features[name] for name in group_cols}
    return _aggregate_by_period(
        payments, periods, _transaction_count(), _total_amount(), _avg_amount()
    )


def client_total_spending(payments: DataFrame) -> DataFrame:
    """Return total spending per client, excluding payments with a null client ID."""
    return (
        payments.where(F.col("client_id_x").isNotNull())
        .groupBy("client_id_x")
        .agg(money_sum(F.col("amount")).alias("total_spending"))
    )


def top_clients(payments: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return the top clients by total spending rounded to the cent, breaking ties by lowest ID."""
    order_by = [F.round("total_spending", 2).desc(), F.col("client_id_x")]
    return top_rows(client_total_spending(payments), order_by, limit)


def category_spending(payments: DataFrame, categories: DataFrame) -> DataFrame:
    """Return spending per merchant category code, with any description found in ``categories``."""
    totals = payments.groupBy("mcc").agg(
        _transaction_count(),
        F.count_distinct("client_id_x").alias("client_count"),
        _total_amount(),
        _avg_amount(),
    )
    return totals.join(categories.select("mcc", "description"), "mcc", "left").select(
        "mcc",
        "description",
        "transactions",
        "client_count",
        "total_amount",
        "avg_amount",
    )


def anomaly_threshold(
    payments: DataFrame, probability: float = ANOMALY_QUANTILE
) -> float | None:
    """Return the exact quantile above which an amount is anomalous; None if there are no amounts."""
    return quantile(count_values(payments, ["amount"]), probability)


def is_above_threshold(threshold: float | None) -> Column:
    """Return whether ``amount`` is strictly above the threshold, or null if either is null."""
    return F.col("amount") > F.lit(threshold).cast("double")


def filter_above_threshold(payments: DataFrame, threshold: float | None) -> DataFrame:
    """Return payments strictly above the threshold, with an added ``threshold`` column."""
    anomalies = payments.where(is_above_threshold(threshold))
    return anomalies.withColumn("threshold", F.lit(threshold).cast("double"))


def client_anomaly_summary(payments: DataFrame, threshold: float | None) -> DataFrame:
    """Summarize anomalies and overall spending for clients with payments above the threshold."""
    amount = F.col("amount")
    is_anomaly = is_above_threshold(threshold)
    return (
        payments.where(F.col("client_id_x").isNotNull())
        .groupBy("client_id_x")
        .agg(
            F.count("*").alias("transaction_count"),
            money_mean(amount).alias("avg_spending"),
            F.count_if(is_anomaly).alias("anomalies"),
            money_sum(F.when(is_anomaly, amount)).alias("anomaly_amount"),
            F.max(F.when(is_anomaly, F.col("transaction_date"))).alias("last_anomaly"),
        )
        .where(F.col("anomalies") > 0)
    )
