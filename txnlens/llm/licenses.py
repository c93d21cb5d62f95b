"""License name and notice detection by diagonal voting, using only built-in Spark functions.

Each rolling word n-gram of a document is joined on its hash to the template positions where it
occurs. Each such pair votes for a *diagonal*: the document position minus the template position.
An exact match puts all its votes on one diagonal, while an inserted or deleted word shifts the rest
to an adjacent one, so nearby diagonals are merged into a span. A full set of votes proves an exact
match. For fuzzy templates, votes only generate a candidate span, which is then verified by its
word-level edit distance from the template.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.license_templates import standard_templates
from txnlens.llm.rows import (
    DOCUMENT_KEY,
    alias_columns,
    join_results,
    document_key,
    sanitize_text,
)
from txnlens.llm.words import (
    count_words,
    explode_ngrams,
    explode_rolling_ngrams,
    collect_ngram_lengths,
    tokenize_words,
)
from txnlens.operators.joins import lookup_join
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

NGRAM_WORDS = 3
# Maximum gap between diagonals that are merged and verified as one span.
DIAGONAL_GAP = 8

_MATCHES_TYPE = (
    "array<struct<start: int, end: int, name: string, label: string, score: double>>"
)
_FIRST_CODE_POINT = 0x10000
_UNKNOWN_WORD = "?"
# Prevents floating-point error from causing an off-by-one when flooring an integer-valued bound.
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    ngram_words: int = NGRAM_WORDS,
    diagonal_gap: int = DIAGONAL_GAP,
) -> DataFrame:
    """Add each document's ``n_words``, its ``matches`` and their distinct, sorted ``licenses``.

    ``templates`` has the columns ``name``, ``label``, ``text`` and ``min_score``. Templates with
    no words or a null field are ignored, and duplicates count once. Each match has ``start`` and
    ``end`` word offsets (zero-based, end exclusive), its template's ``name`` and ``label``, and a
    ``score`` of one minus the normalized word-level edit distance.

    With a ``min_score`` of 1, every exact occurrence is a match. Where fuzzy matches overlap, only
    the best is kept, which distinguishes notices that differ by a word or two. Shorter n-grams are
    used for a template whose allowed edits could break all its n-grams of length ``ngram_words``.
    """
    require_columns(documents, ["doc_id", "text"], "The license scan")
    if ngram_words < 1:
        raise ValueError(f"A k-gram needs at least one word, not {ngram_words}")
    if templates is None:
        templates = standard_templates(documents.sparkSession)
    catalog = materialize(
        _build_template_catalog(templates, ngram_words, diagonal_gap),
        "license-templates",
    )
    diagonals = materialize(_count_diagonal_votes(documents, catalog), "diagonals")
    exact_matches = _find_exact_matches(diagonals.where("is_exact"), catalog)
    excerpts = _extract_excerpts(
        documents, _merge_adjacent_diagonals(diagonals.where(~F.col("is_exact")))
    )
    fuzzy_matches = _resolve_overlapping_matches(
        _verify_matches(materialize(excerpts, "excerpts"), catalog)
    )
    all_matches = exact_matches.union(fuzzy_matches.select(exact_matches.columns))
    match_struct = F.struct("start", "end", "name", "label", "score")
    matches_col = F.sort_array(F.collect_list(match_struct)).alias("matches")
    matches_by_document = all_matches.groupBy(*DOCUMENT_KEY).agg(matches_col)
    with_word_counts = documents.withColumn("n_words", count_words(sanitize_text()))
    return (
        join_results(
            with_word_counts,
            materialize(matches_by_document, "licenses"),
            document_key(),
        )
        .withColumn("matches", F.coalesce("matches", F.array().cast(_MATCHES_TYPE)))
        .withColumn(
            "licenses", F.sort_array(F.array_distinct(F.col("matches")["label"]))
        )
    )


def _build_template_catalog(
    templates: DataFrame, ngram_words: int, diagonal_gap: int
) -> DataFrame:
    """Tokenize and deduplicate the templates, and derive their matching parameters.

    ``spelling`` encodes each word as one character, the same for equal words. A match has at most
    ``reach`` edits and shares an n-gram of length ``gram_words`` with its template.
    """
    require_columns(
        templates, ["name", "label", "text", "min_score"], "The license scan"
    )

    def encode_word(word: Column) -> Column:
        code_point = F.array_position("words", word) + _FIRST_CODE_POINT
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    size = F.greatest(F.size("words"), F.lit(1))
    clamped_min_score = F.least(F.greatest("min_score", 1 / size), F.lit(1.0))
    max_length = F.floor(size / clamped_min_score + _EPSILON).cast("int")

    def max_edits(length: Column) -> Column:
        return F.floor((1 - clamped_min_score) * length + _EPSILON).cast("int")

    def guarantees_shared_ngram(n: Column) -> Column:
        # Each edit breaks at most n of the n-grams.
        return F.forall(
            F.sequence(size, max_length),
            lambda length: length - n >= n * max_edits(length),
        )

    valid_ngram_lengths = F.filter(
        F.sequence(F.lit(1), F.lit(ngram_words)), guarantees_shared_ngram
    )
    return (
        templates.select(
            "name", "label", "min_score", tokenize_words(sanitize_text()).alias("words")
        )
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("name", "label", "min_score", "words"))
        .withColumn("spelling", F.array_join(F.transform("words", encode_word), ""))
        .withColumn("is_exact", F.col("min_score") >= 1)
        .withColumn("gap", F.least(max_edits(size), F.lit(diagonal_gap)))
        .withColumns(
            {
                "size": size,
                "reach": max_edits(max_length),
                "gram_words": F.array_max(valid_ngram_lengths),
            }
        )
    )


def _count_diagonal_votes(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect each diagonal's ``votes``: the document positions where a shared n-gram starts."""
    template_cols = ["template", "is_exact", "gap", "size", "reach"]
    template_ngrams = explode_ngrams(catalog, F.col("gram_words"))
    ngram_index = template_ngrams.select(
        "hash",
        *template_cols,
        F.col("window").alias("gram"),
        F.col("start").alias("place"),
    )
    tokenized = documents.select(
        *alias_columns(document_key()), tokenize_words(sanitize_text()).alias("words")
    )
    document_ngrams = explode_rolling_ngrams(
        tokenized, collect_ngram_lengths(template_ngrams)
    )
    diagonal = (F.col("start") - F.col("place")).alias("diagonal")
    # Compare the n-grams after the join, so that the join key stays a single numeric column.
    vote = F.when(F.col("window") == F.col("gram"), F.col("start"))
    return (
        lookup_join(document_ngrams, ngram_index, ["hash"], "inner")
        .groupBy(*DOCUMENT_KEY, *template_cols, diagonal)
        .agg(F.collect_set(vote).alias("votes"))
        .where(F.size("votes") > 0)
    )


def _find_exact_matches(diagonals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a match for each diagonal with a vote from every n-gram of its template."""
    template_metadata = catalog.select(
        "template", "name", "label", "min_score", "gram_words"
    )
    return (
        lookup_join(diagonals, template_metadata, ["template"], "inner")
        .where(F.size("votes") > F.col("size") - F.col("gram_words"))
        .withColumns(
            {"start": F.col("diagonal"), "end": F.col("diagonal") + F.col("size")}
        )
        .withColumn("score", F.lit(1.0))
        .where(F.col("score") >= F.col("min_score"))
        .select(*DOCUMENT_KEY, "start", "end", "name", "label", "score")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most their template's ``gap`` apart into candidate spans.

    Any match containing one of a span's votes lies within the word range ``[first, stop)``.
    """
    diagonal_window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    diagonal = F.col("diagonal")
    max_edits = F.col("reach")
    starts_new_span = diagonal - F.lag(diagonal).over(diagonal_window) > F.col("gap")
    return (
        diagonals.withColumn("is_apart", starts_new_span)
        .withColumn("run", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*DOCUMENT_KEY, "template", "run")
        .agg(
            F.greatest(F.min(diagonal - max_edits), F.lit(0)).alias("first"),
            F.max(diagonal + F.col("size") + max_edits).alias("stop"),
            F.min(F.array_min("votes")).alias("first_vote"),
            F.max(F.array_max("votes")).alias("last_vote"),
        )
    )


def _extract_excerpts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's ``excerpt``: the document words that it covers."""
    span_struct = F.struct(*spans.drop(*DOCUMENT_KEY).columns)
    spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(span_struct).alias("spans")
    )

    def with_excerpt(span: Column) -> Column:
        words = F.slice("words", span["first"] + 1, span["stop"] - span["first"])
        return span.withField("excerpt", words)

    texts = documents.select("doc_id", "text")
    return (
        join_results(
            texts, materialize(spans_by_document, "spans"), document_key(), "inner"
        )
        .withColumns(document_key())
        .withColumn("words", _evaluate_once(tokenize_words(sanitize_text())))
        .select(*DOCUMENT_KEY, F.inline(F.transform("spans", with_excerpt)))
    )


def _verify_matches(excerpts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each excerpt's best-scoring word range around its votes, if it meets ``min_score``.

    Ties go to the shortest range. The fraction of a range's words that occur in the template is an
    upper bound on its score, which prunes most ranges before the edit distance is computed.
    """
    size, best, start, end = map(F.col, ("size", "best", "start", "end"))
    first_vote, last_vote = (
        F.col(name) - F.col("first") for name in ("first_vote", "last_vote")
    )

    def encode_word(word: Column) -> Column:
        position = F.array_position("words", word).cast("int")
        return F.when(position > 0, F.substr("spelling", position, F.lit(1))).otherwise(
            _UNKNOWN_WORD
        )

    def count_known_words_before(position: Column) -> Column:
        return F.length(F.replace(F.left("spelled", position), F.lit(_UNKNOWN_WORD)))

    def score_range(start: Column, end: Column) -> Column:
        edit_distance = F.levenshtein(
            F.substr("spelled", start + 1, end - start), F.col("spelling")
        )
        max_length = F.greatest(size, end - start)
        score = (max_length - edit_distance) / max_length
        return F.struct(
            score.alias("score"), (start - end).alias("brevity"), start.alias("start")
        )

    def find_best_match_from(start: Column) -> Column:
        def passes_score_bound(end: Column) -> Column:
            known_count = F.get("known", end) - F.get("known", start)
            return known_count / F.greatest(size, end - start) >= F.col("bar")

        ends = F.sequence(F.greatest(start, first_vote) + 1, F.size("excerpt"))
        candidate_ends = F.filter(ends, passes_score_bound)
        return F.array_max(
            F.transform(candidate_ends, lambda end: score_range(start, end))
        )

    encoded_excerpt = F.array_join(F.transform("excerpt", encode_word), "")
    positions = F.sequence(F.lit(0), F.size("excerpt"))
    starts = F.sequence(F.lit(0), last_vote)
    baseline_match = score_range(first_vote, last_vote + F.col("gram_words"))
    return (
        lookup_join(excerpts, catalog, ["template"], "inner")
        .withColumn("spelled", _evaluate_once(encoded_excerpt))
        .where(count_known_words_before(F.size("excerpt")) / size >= F.col("min_score"))
        .withColumn(
            "known", _evaluate_once(F.transform(positions, count_known_words_before))
        )
        .withColumn(
            "bar", _evaluate_once(F.greatest("min_score", baseline_match["score"]))
        )
        .withColumn(
            "best",
            _evaluate_once(F.array_max(F.transform(starts, find_best_match_from))),
        )
        .withColumns({"score": best["score"], "start": F.col("first") + best["start"]})
        .where(F.col("score") >= F.col("min_score"))
        .withColumn("end", start - best["brevity"])
        .withColumn(
            "edits", F.round((1 - F.col("score")) * F.greatest(size, end - start))
        )
        .withColumn("matched", size - F.col("edits"))
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap a column in a generator so Spark does not inline it into later filters and lambdas."""
    return F.explode(F.array(value))


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the match with the most matched words in each group of overlapping fuzzy matches."""
    start, end = F.col("start"), F.col("end")
    # Trim both ends, since mismatched words there may belong to an adjacent notice.
    trim = F.least("edits", F.floor((end - start) / 3))
    position_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "from", "to", "template", "run"
    )
    max_previous_end = F.max("to").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*DOCUMENT_KEY, "passage").orderBy(
        F.desc("matched"), F.desc("score"), "name", "template", "run"
    )
    return (
        matches.withColumns({"from": start + trim, "to": end - trim})
        .withColumn("is_apart", F.col("from") >= max_previous_end)
        .withColumn("passage", F.count_if("is_apart").over(position_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") == 1)
    )
