"""Benchmark decontamination of training documents, using only built-in Spark functions.

The hashes of the benchmark's word n-grams are broadcast after a size check, so the corpus is
scanned without a shuffle; a larger hash set falls back to a shuffle join. The scan emits only
windows with a matching hash, and each is then verified against the exact n-gram text.

A benchmark has the columns ``item_id`` and ``text``. An item shorter than an n-gram is matched in
full, an item with no words matches nothing, and duplicate items count once. An item with a null
id still flags matching words, but is omitted from ``item_ids``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.rows import (
    DOCUMENT_KEY,
    alias_columns,
    join_results,
    document_key,
    sanitize_text,
)
from txnlens.llm.words import (
    SEPARATORS,
    WORD_PATTERN,
    count_words,
    explode_ngrams,
    explode_rolling_ngrams,
    collect_ngram_lengths,
    tokenize_words,
)
from txnlens.operators.joins import lookup_join
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

NGRAM_WORDS = 10

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Annotate each document with its benchmark overlap.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a benchmark n-gram.
    ``spans`` lists the matched word ranges (zero-based, end-exclusive), ``item_ids`` the matched
    item ids as sorted strings, and ``contaminated`` indicates whether there is any match.
    """
    overlaps = _find_benchmark_overlaps(documents, benchmark, ngram_words)
    with_word_counts = documents.withColumn("n_words", count_words(sanitize_text()))
    return join_results(with_word_counts, overlaps, document_key()).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "spans": F.coalesce("spans", F.array().cast(_SPANS_TYPE)),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, unchanged."""
    contaminated_keys = _find_benchmark_overlaps(
        documents, benchmark, ngram_words
    ).select(*DOCUMENT_KEY)
    return join_results(documents, contaminated_keys, document_key(), "left_anti")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Return the result of ``find_contamination`` with the matched spans removed from ``text``.

    Text is removed from the first word of a span up to the next retained word. Uncontaminated
    texts, including nulls, are unchanged.
    """
    annotated = find_contamination(documents, benchmark, ngram_words)
    cleaned_text = F.when(
        F.col("contaminated"), _remove_spans(sanitize_text(), F.col("spans"))
    )
    return annotated.withColumn("text", F.coalesce(cleaned_text, "text"))


def _find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, ngram_words: int
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated document."""
    require_columns(documents, ["doc_id", "text"], "Decontamination")
    require_columns(benchmark, ["item_id", "text"], "Decontamination")
    if ngram_words < 1:
        raise ValueError(f"An n-gram needs at least one word, not {ngram_words}")
    words = tokenize_words(sanitize_text()).alias("words")
    ngram_text = F.concat_ws(" ", "window").alias("gram")
    items = benchmark.select(F.col("item_id").cast("string"), words)
    benchmark_ngrams = materialize(
        explode_ngrams(items, ngram_words)
        .groupBy("hash", "window")
        .agg(F.collect_set("item_id").alias("item_ids")),
        "benchmark-ngrams",
    )

    tokenized = documents.select(*alias_columns(document_key()), words)
    windows = explode_rolling_ngrams(tokenized, collect_ngram_lengths(benchmark_ngrams))
    last_position = (F.col("start") + F.size("window") - 1).alias("last")
    candidates = lookup_join(
        windows, benchmark_ngrams.select("hash"), ["hash"], "left_semi"
    )
    candidates = materialize(
        candidates.select(*DOCUMENT_KEY, "start", last_position, ngram_text),
        "suspect-windows",
    )
    matches = lookup_join(
        candidates, benchmark_ngrams.select(ngram_text, "item_ids"), ["gram"], "inner"
    )

    per_document = matches.groupBy(*DOCUMENT_KEY).agg(
        _sorted_union(F.sequence("start", "last")).alias("places"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    overlaps = per_document.select(
        *DOCUMENT_KEY,
        F.size("places").cast("bigint").alias("n_hit"),
        _consecutive_runs(F.col("places")).alias("spans"),
        "item_ids",
    )
    return materialize(overlaps, "contamination")


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_runs(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into end-exclusive spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts, run_ends, lambda first, last: F.struct(first, last + 1)
    ).cast(_SPANS_TYPE)


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_words_outside_spans(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    leading_separators = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0
    )
    # Wrap the words in a single-element array so they are extracted once, not once per span.
    return F.concat(
        leading_separators,
        F.transform(F.array(words_with_separators), join_words_outside_spans)[0],
    )
