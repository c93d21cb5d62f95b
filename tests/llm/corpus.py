"""Helpers for building small test corpora. All words, including toxic ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from txnlens.sources.scratch import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "words hash start window node key text_hash id_hash text_id label _salt _shares _own_0 own"
    " position n_words N_HIT spans matches verdict rule host toxicity strength digest a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def assert_leading_columns_match_sql(
    actual: DataFrame, sql: str, tables_dir: str
) -> None:
    """Assert that a result's leading columns match the SQL query's names, types and rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            conn.read_parquet(str(Path(tables_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = conn.sql(sql).to_arrow_table()
    result = actual.toArrow().select(range(expected.num_columns))
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(result), to_tuples(expected))
