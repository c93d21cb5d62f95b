"""Apply amendments to stored transactions and incrementally refresh the derived statistics.

An amendment is a full new version of a transaction. Each merge and each refresh is a single
``KeyedTable`` commit, so either can be interrupted and rerun. Both read only the partitions
affected by the batch and write only the changed rows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators.cleaning import parse_currency
from txnlens.operators.enrichment import (
    ENTITY_KEY,
    explode_by_entity,
    summarize_entities,
)
from txnlens.operators.joins import fits_broadcast, lookup_join
from txnlens.operators.ordering import top_rows_per_key
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize
from txnlens.sources.stored import KeyedTable

# Versions are compared by these columns, in this order; greater means newer.
VERSION_COLUMNS = ("amended_at", "amendment_id")

_AMOUNT_KEY = [*ENTITY_KEY, "id_x"]


def run(export: DataFrame, amendments: DataFrame, base_path: str) -> DataFrame:
    """Merge a batch of amendments into the tables under ``base_path`` and return the statistics.

    The first run initializes both tables from ``export``; later runs do not read it.
    """
    transactions = open_transaction_table(export.sparkSession, base_path)
    statistics = open_statistics_table(export.sparkSession, base_path)
    initialize_transactions(transactions, export)
    refresh_statistics(statistics, transactions)
    merge_amendments(transactions, amendments)
    refresh_statistics(statistics, transactions)
    return statistics.read()


def open_transaction_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Open the table of current transactions, with ``VERSION_COLUMNS`` and ``change_kind``."""
    return KeyedTable(spark, f"{base_path}/transactions", ["id_x"])


def open_statistics_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Open the client and merchant statistics; ``touched`` marks rows affected by amendments."""
    return KeyedTable(spark, f"{base_path}/statistics", ENTITY_KEY)


def initialize_transactions(table: KeyedTable, export: DataFrame) -> None:
    """Initialize the table from an export deduplicated by ``id_x``; no-op if already initialized."""
    initial_metadata = {
        "amended_at": F.lit(None).cast("timestamp_ntz"),
        "amendment_id": F.lit(None).cast("bigint"),
        "change_kind": F.lit("kept"),
    }
    if table.latest() is None:
        table.start(_deduplicate_by_id(export).withColumns(initial_metadata), commit=0)


def _deduplicate_by_id(export: DataFrame) -> DataFrame:
    """Deduplicate by ``id_x``, shuffling only the duplicated rows if their IDs can be broadcast."""
    counts = export.groupBy(F.col("id_x").alias("_repeated")).count()
    duplicate_ids = materialize(
        counts.where(F.col("count") > 1).drop("count"), "repeated-ids"
    )
    if not fits_broadcast(duplicate_ids):
        return export.dropDuplicates(["id_x"])
    unique_rows, duplicate_rows = (
        export.join(
            F.broadcast(duplicate_ids),
            F.col("id_x").eqNullSafe(F.col("_repeated")),
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["id_x"]))


def merge_amendments(table: KeyedTable, amendments: DataFrame) -> None:
    """Upsert one batch. Only newer versions replace stored rows, so batch order does not matter."""
    columns = table.read(parts=[]).columns
    required_cols = [name for name in columns if name != "change_kind"]
    require_columns(amendments, required_cols, "Merging amendments")
    latest_first = [F.desc(name) for name in VERSION_COLUMNS]
    latest = top_rows_per_key(
        amendments.select(required_cols), ["id_x"], latest_first, 1, "_place"
    )
    latest = materialize(latest, "amendments")
    # Filter the stored table by the batch's IDs to avoid shuffling it.
    existing = _read_rows_for_keys(table, latest.select("id_x")).select(
        "id_x",
        F.struct(*VERSION_COLUMNS).alias("held_version"),
        F.col("change_kind").alias("held_kind"),
    )
    is_newer = F.col("held_kind").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("held_version")
    )
    changes = latest.join(existing, "id_x", "left").where(is_newer)
    changes = changes.withColumn("change_kind", _change_kind(F.col("held_kind")))
    table.upsert(changes.select(columns), commit=table.latest() + 1)


def merge_backlog(table: KeyedTable, amendments: DataFrame, num_batches: int) -> None:
    """Merge amendments in arrival order, in up to ``num_batches`` separately committed batches."""
    min_id, max_id = amendments.agg(
        F.min("amendment_id"), F.max("amendment_id")
    ).first()
    if min_id is None:
        return
    ids_per_batch = (max_id - min_id) // num_batches + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        in_batch = F.col("amendment_id").between(
            start_id, min(start_id + ids_per_batch - 1, max_id)
        )
        merge_amendments(table, amendments.where(in_batch))


def refresh_statistics(statistics: KeyedTable, transactions: KeyedTable) -> None:
    """Refresh the statistics to the latest ``transactions`` commit, reusing its commit number.

    The first call does a full computation. Later calls recompute only the clients and merchants in
    the old or new version of a changed transaction. Min and max cannot be updated by subtraction,
    so those keys are recomputed from their current amounts, and keys with none left are deleted.
    Amounts are also stored by client and merchant to avoid a full scan of the transactions.
    """
    last_commit = statistics.latest()
    target_commit = transactions.latest()
    amounts = KeyedTable(
        statistics.spark,
        f"{statistics.path}_amounts",
        _AMOUNT_KEY,
        part_keys=ENTITY_KEY,
    )
    _refresh_amounts(amounts, transactions)
    if last_commit is None:
        entity_stats = summarize_entities(amounts.read())
        statistics.upsert(
            entity_stats.withColumn("touched", F.lit(False)), target_commit
        )
    if last_commit in (None, target_commit):
        return
    affected_keys = materialize(
        amounts.changed_keys(last_commit, target_commit).select(ENTITY_KEY).distinct(),
        "touched",
    )
    current_amounts = _read_rows_for_keys(amounts, affected_keys)
    entity_stats = summarize_entities(current_amounts)
    changes = affected_keys.join(entity_stats, ENTITY_KEY, "left").withColumns(
        {"touched": F.lit(True), "is_gone": F.col("transaction_count").isNull()}
    )
    statistics.upsert(changes, target_commit, deleted_when="is_gone")


def _refresh_amounts(amounts: KeyedTable, transactions: KeyedTable) -> None:
    last_commit = amounts.latest()
    target_commit = transactions.latest()
    if last_commit is None:
        amounts.start(_extract_entity_amounts(transactions.read()), target_commit)
    if last_commit in (None, target_commit):
        return
    changed_ids = materialize(
        transactions.changed_keys(last_commit, target_commit), "changed-ids"
    )
    old, new = (
        _extract_entity_amounts(_read_rows_for_keys(transactions, changed_ids, commit))
        for commit in (last_commit, target_commit)
    )
    upserts = new.withColumn("is_gone", F.lit(False))
    changes = (
        old.select(_AMOUNT_KEY)
        .join(upserts, _AMOUNT_KEY, "full")
        .fillna({"is_gone": True})
    )
    amounts.upsert(changes, target_commit, deleted_when="is_gone")


def _read_rows_for_keys(
    table: KeyedTable, keys: DataFrame, as_of_commit: float = math.inf
) -> DataFrame:
    return table.read_near(
        keys, as_of_commit, lambda df: lookup_join(df, keys, keys.columns, "left_semi")
    )


def _extract_entity_amounts(transactions: DataFrame) -> DataFrame:
    return explode_by_entity(parse_currency(transactions), "id_x", "amount").select(
        *_AMOUNT_KEY, "amount"
    )


def _change_kind(existing_kind: Column) -> Column:
    """Return ``updated`` for transactions from the original export, otherwise ``inserted``."""
    return F.when(existing_kind.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
