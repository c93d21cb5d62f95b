"""Compute per-client and per-merchant statistics and ordinal codes, and join them to payments.

Clients and merchants are both *entities*. Their statistics are computed with one scan and one
partial aggregation and stored in a single table, keyed by ``(entity, entity_id)``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.money import money_mean, money_sum
from txnlens.operators.joins import lookup_join, lookup_join_by_frequency
from txnlens.operators.ordering import POSITION, with_position
from txnlens.operators.scaling import Scale
from txnlens.session import run_concurrently
from txnlens.sources import files
from txnlens.sources.scratch import materialize
from txnlens.sources.tables import write_table

ENTITY_COLUMNS = {"client": "client_id_x", "merchant": "merchant_id"}
ENTITIES = tuple(ENTITY_COLUMNS)
ENTITY_KEY = ["entity", "entity_id"]

SPENDING_STATS = ("avg_spending", "min_spending", "max_spending")
COUNT_STATS = ("transaction_count",)
CODE_STATS = ("code",)
UNKNOWN_CODE = -1

# Output column name for each entity statistic when it is joined to payments.
FEATURE_NAMES = {
    "client": {
        "transaction_count": "transaction_count",
        "avg_spending": "avg_spending",
        "min_spending": "min_spending",
        "max_spending": "max_spending",
        "code": "client_id_encoded",
    },
    "merchant": {
        "transaction_count": "merchant_transaction_count",
        "avg_spending": "avg_merchant_spending",
        "min_spending": "min_merchant_spending",
        "max_spending": "max_merchant_spending",
        "code": "merchant_id_encoded",
    },
}

_UNKNOWN_ID_DEFAULTS = {"transaction_count": 0, "code": UNKNOWN_CODE}


def explode_by_entity(
    df: DataFrame, *extra_cols: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Explode rows into ``(entity, entity_id, *extra_cols)`` per non-null client and merchant."""
    entity_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(ENTITY_COLUMNS[entity]).alias("entity_id"),
        )
        for entity in entities
    ]
    return df.select(F.inline(F.array(*entity_structs)), *extra_cols).where(
        F.col("entity_id").isNotNull()
    )


def summarize_entities(amounts: DataFrame) -> DataFrame:
    """Compute count, sum, mean, min and max per entity from ``explode_by_entity(df, "amount")``."""
    amount = F.col("amount")
    return amounts.groupBy(ENTITY_KEY).agg(
        F.count("*").alias("transaction_count"),
        money_sum(amount).alias("total_spending"),
        money_mean(amount).alias("avg_spending"),
        F.min(amount).alias("min_spending"),
        F.max(amount).alias("max_spending"),
    )


def spending_stats(
    payments: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Compute count, sum, mean, min and max per client and merchant, in batch or streaming mode."""
    return summarize_entities(explode_by_entity(payments, "amount", entities=entities))


def with_codes(entities: DataFrame) -> DataFrame:
    """Add ``code``: the zero-based dense rank of each ID within its entity type."""
    ranked = with_position(entities, ["entity_id"], within="entity")
    return ranked.withColumnRenamed(POSITION, "code")


def fit_codes(df: DataFrame) -> DataFrame:
    """Build the ordinal encoding ``(entity, entity_id, code)`` of all clients and merchants."""
    return with_codes(explode_by_entity(df).distinct())


def select_entity_features(
    stats: DataFrame, entity: str, stat_names: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Select one entity type's statistics, aliased to the column names used in payments."""
    return stats.where(F.col("entity") == entity).select(
        F.col("entity_id").alias(ENTITY_COLUMNS[entity]),
        *[F.col(stat).alias(FEATURE_NAMES[entity][stat]) for stat in stat_names],
        *extra_cols,
    )


def join_entity_stats(
    payments: DataFrame,
    stats: DataFrame,
    stat_names: Sequence[str],
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Join ``stat_names`` from a materialized entity table. Unknown IDs get count 0 and code -1."""
    enriched = payments
    for entity in entities:
        feature_names = FEATURE_NAMES[entity]
        defaults = {
            feature_names[stat]: F.coalesce(feature_names[stat], F.lit(default))
            for stat, default in _UNKNOWN_ID_DEFAULTS.items()
            if stat in stat_names
        }
        join_keys = [ENTITY_COLUMNS[entity]]
        if "transaction_count" in stats.columns:
            key_frequency = F.col("transaction_count").alias("_uses")
            features = select_entity_features(stats, entity, stat_names, key_frequency)
            enriched = lookup_join_by_frequency(
                enriched, features, join_keys, "_uses", payments
            )
        else:
            features = select_entity_features(stats, entity, stat_names)
            enriched = lookup_join(enriched, features, join_keys, keys_from=payments)
        enriched = enriched.withColumns(defaults)
    return enriched


def add_entity_stats(
    payments: DataFrame, entity: str, stat_names: Sequence[str]
) -> DataFrame:
    """Add client or merchant statistics to each payment, dropping rows where that ID is null."""
    with_entity = payments.where(F.col(ENTITY_COLUMNS[entity]).isNotNull())
    stats = materialize(spending_stats(with_entity, [entity]), "stats")
    return join_entity_stats(with_entity, stats, stat_names, [entity])


def enrich_with_client_and_merchant(payments: DataFrame) -> DataFrame:
    """Add counts and spending statistics to payments that have both a client and a merchant.

    Payments with a null merchant still count towards client statistics, whereas payments with a
    null client are excluded from all statistics.
    """
    with_client = payments.where(F.col("client_id_x").isNotNull())
    stats = materialize(spending_stats(with_client), "stats")
    with_both_ids = with_client.where(F.col("merchant_id").isNotNull())
    return join_entity_stats(with_both_ids, stats, SPENDING_STATS + COUNT_STATS)


@dataclass(frozen=True)
class SpendingProfile:
    """Feature state fitted on payments: entity statistics, ordinal codes and the amount scaler."""

    entities: DataFrame
    amount_scale: Scale

    @classmethod
    def fit(cls, payments: DataFrame) -> "SpendingProfile":
        """Fit the profile on payments whose ``amount`` is already numeric."""
        entities, scale = run_concurrently(
            payments.sparkSession,
            [
                lambda: with_codes(spending_stats(payments)),
                lambda: Scale.fit(payments, "amount"),
            ],
        )
        return cls(entities, scale)

    def enrich(self, payments: DataFrame) -> DataFrame:
        """Add the fitted features to training or new payments, treating each row independently."""
        enriched = join_entity_stats(
            payments, self.entities, SPENDING_STATS + COUNT_STATS + CODE_STATS
        )
        return enriched.withColumn(
            "amount_normalized", self.amount_scale.apply("amount")
        )

    def save(self, path: str) -> None:
        """Save the profile to the directory ``path``, overwriting any existing profile."""
        # Clear the scale file first and write it last, so a partial save cannot be loaded.
        spark = self.entities.sparkSession
        files.write_json(spark, f"{path}/amount_scale.json", None)
        write_table(self.entities, f"{path}/entities")
        files.write_json(spark, f"{path}/amount_scale.json", asdict(self.amount_scale))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpendingProfile":
        """Load a profile written by ``save``."""
        scale = files.read_json(spark, f"{path}/amount_scale.json")
        if scale is None:
            raise FileNotFoundError(f"No completely saved spending profile at {path}")
        return cls(spark.read.parquet(f"{path}/entities"), Scale(**scale))
