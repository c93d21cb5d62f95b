"""Stateful streaming jobs over each client's latest payments: rolling averages and fraud scores.

State is stored in a table with one row per client. A custom stateful operator would shuffle all of
a client's rows in a batch to one task; here each input partition emits only its latest few.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.calendar import day_flags, timestamp_ntz_literal
from txnlens.functions.money import money_mean
from txnlens.models.boosting import (
    DEFAULT_CLASSIFIER_SETTINGS,
    FLAG_BINS,
    NUMBER_BINS,
    BoostedModel,
    TreeSettings,
    with_prediction,
)
from txnlens.operators.cleaning import parse_payments
from txnlens.operators.joins import lookup_join
from txnlens.operators.labels import LABEL, export_label
from txnlens.operators.ordering import top_rows_per_key
from txnlens.operators.rolling import (
    CLIENT_KEY,
    ROLLING_WINDOW_ROWS,
    TIME_ORDER,
    add_rolling_average,
)
from txnlens.plans.fraud import train_classifier
from txnlens.sources.scratch import materialize
from txnlens.sources.stored import AppendTable, KeyedTable
from txnlens.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

# Features available when a payment arrives, mapped to their bin counts.
LIVE_FEATURES = {
    "amount": NUMBER_BINS,
    "weekly_avg": NUMBER_BINS,
    "is_weekend": FLAG_BINS,
    "holiday_indicator": FLAG_BINS,
}

_PAYMENT_COLUMNS = (*TIME_ORDER, "amount")
_CLIENT_STATE_SCHEMA = (
    "client_id_x bigint, last_transaction timestamp_ntz, weekly_avg double,"
    " recent array<struct<transaction_date: timestamp_ntz, id_x: bigint, amount: double>>,"
    " transaction_frequency bigint"
)
_SCORES_SCHEMA = (
    "id_x bigint, client_id_x bigint, amount double, weekly_avg double, probability double,"
    " prediction int"
)


def get_valid_payments(transactions_df: DataFrame) -> DataFrame:
    """Parse transactions and drop rows without a client, a valid date or an amount."""
    return parse_payments(transactions_df).dropna(
        subset=[CLIENT_KEY, "transaction_date", "amount"]
    )


def compute_live_features(transactions_df: DataFrame) -> DataFrame:
    """Compute ``LIVE_FEATURES`` in batch mode, matching a stream processed in date order."""
    rolling_avg_df = add_rolling_average(get_valid_payments(transactions_df))
    return rolling_avg_df.withColumns(day_flags(F.col("transaction_date")))


def rolling_average_job(stream_df: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the mean of each client's latest seven payments in ``clients``.

    Payments are ordered by event time, not arrival time, so a late payment evicts only older ones.
    """
    state_table = _open_client_state_table(stream_df.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(
            _build_client_state(
                _union_with_client_history(batch_df, state_table, batch_id)
            ),
            batch_id,
        )

    return StreamJob(
        get_valid_payments(stream_df).select(CLIENT_KEY, *_PAYMENT_COLUMNS),
        output,
        state_table,
        commit_batch,
    )


def train_live_model(
    history_df: DataFrame,
    live_from: str,
    model_path: str,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> None:
    """Train and save a ``target`` classifier on the ``LIVE_FEATURES`` of rows before ``live_from``."""
    features_df = compute_live_features(
        history_df.select("id_x", "date", CLIENT_KEY, "amount", "target")
    )
    train_df = features_df.where(
        F.col("transaction_date") < timestamp_ntz_literal(live_from)
    )
    labelled_df = materialize(
        train_df.select(*LIVE_FEATURES, export_label().alias(LABEL)), "history"
    )
    train_classifier(labelled_df, LIVE_FEATURES, settings).save(
        history_df.sparkSession, model_path
    )


def fraud_scoring_job(
    stream_df: DataFrame, output: str, model_path: str, live_from: str
) -> StreamJob:
    """Build a job that appends the saved model's predictions to ``scores``, from ``live_from`` on.

    Earlier payments only warm up the client state. If files arrive in date order, the scores match
    batch scoring over ``compute_live_features``; order within a micro-batch does not matter. An
    out-of-order payment is still scored, using the earlier payments that remain in state; each
    batch logs a warning with the number of affected clients.
    """
    spark = stream_df.sparkSession
    model = BoostedModel.load(spark, model_path)
    state_table = _open_client_state_table(spark, output)
    scores_table = AppendTable(spark, f"{output}/scores", _SCORES_SCHEMA)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df = _union_with_client_history(batch_df, state_table, batch_id)
        _warn_if_out_of_order(payments_df, batch_id)
        state_table.upsert(_build_client_state(payments_df), batch_id)
        features_df = (
            add_rolling_average(payments_df, order=[*TIME_ORDER, "is_new"])
            .where(
                F.col("is_new")
                & (F.col("transaction_date") >= timestamp_ntz_literal(live_from))
            )
            .withColumns(day_flags(F.col("transaction_date")))
        )
        scored_df = model.score(features_df, "probability")
        columns = ("id_x", CLIENT_KEY, "amount", "weekly_avg", "probability")
        scores_table.append(with_prediction(scored_df.select(*columns)), batch_id)

    return StreamJob(
        get_valid_payments(stream_df).select(CLIENT_KEY, *_PAYMENT_COLUMNS),
        output,
        scores_table,
        commit_batch,
    )


def _open_client_state_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/clients", [CLIENT_KEY], _CLIENT_STATE_SCHEMA)


def _union_with_client_history(
    batch_df: DataFrame, state_table: KeyedTable, batch_id: int
) -> DataFrame:
    """Union the batch's payments (``is_new``) with its clients' payments from the previous state."""
    new_df = materialize(batch_df.withColumn("is_new", F.lit(True)), "batch")
    state_df = state_table.read_near(new_df, batch_id - 1)
    matched_state_df = lookup_join(
        state_df, new_df.select(CLIENT_KEY).distinct(), [CLIENT_KEY], "left_semi"
    )
    history_df = matched_state_df.select(
        CLIENT_KEY,
        F.inline("recent"),
        F.lit(False).alias("is_new"),
        F.col("transaction_frequency").alias("seen_before"),
    )
    return new_df.unionByName(
        materialize(history_df, "remembered"), allowMissingColumns=True
    )


def _warn_if_out_of_order(payments_df: DataFrame, batch_id: int) -> None:
    event_time = F.col("transaction_date")
    is_new = F.col("is_new")
    is_late = F.min(F.when(is_new, event_time)) < F.max(F.when(~is_new, event_time))
    if (
        late_client_count := payments_df.groupBy(CLIENT_KEY)
        .agg(is_late.alias("is_late"))
        .where("is_late")
        .count()
    ):
        log.warning(
            "In batch %d, payments of %d clients arrived out of date order",
            batch_id,
            late_client_count,
        )


def _build_client_state(payments_df: DataFrame) -> DataFrame:
    """Aggregate new and previous payments into one updated state row per client."""
    latest_df = top_rows_per_key(
        payments_df, [CLIENT_KEY], [*map(F.desc, TIME_ORDER)], ROLLING_WINDOW_ROWS
    )
    state_df = latest_df.groupBy(CLIENT_KEY).agg(
        F.max("transaction_date").alias("last_transaction"),
        money_mean(F.col("amount")).alias("weekly_avg"),
        F.collect_list(F.struct(*_PAYMENT_COLUMNS)).alias("recent"),
    )
    payment_count = F.count_if("is_new") + F.coalesce(F.max("seen_before"), F.lit(0))
    return state_df.join(
        payments_df.groupBy(CLIENT_KEY).agg(
            payment_count.alias("transaction_frequency")
        ),
        CLIENT_KEY,
    )
