"""Derive token labels for the toxicity tagger from document-level labels.

A *cue* is a word, a word prefix, or several distinct words sharing a prefix. Spark counts the toxic
and clean documents containing each one, and cues are selected by sequential covering: first those
significantly associated with toxicity, then those that are significant among the documents not yet
covered, and so on. A rare word that merely co-occurs with a real cue is never selected, and a
mislabelled document stays uncovered. There is no built-in word list.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.batches import group_into_lists, map_slices, apply_text_udf
from txnlens.llm.crf import word_features
from txnlens.llm.parity_sketches import JaccardSimilarity, to_signed_list_array
from txnlens.llm.toxic_tokens import SPANS_TYPE, Tokens
from txnlens.sources.scratch import materialize

# Maximum number of candidate cues, ranked by how many toxic texts contain them.
MAX_CUES = 20_000

_MIN_HASHES = 2
_MIN_TEXTS = 2
_MIN_TOXIC_SHARE = 0.6
# A loose bound on the expected number of false positives: harmless cues selected by chance.
_EXPECTED_FALSE_CUES = 20
# Name suffix for a cue that requires several distinct words sharing its prefix.
_SEVERAL = "+"


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Reduce a ``labelled_sample`` to roughly one text per group of near-duplicates.

    Otherwise every rare word in a heavily duplicated toxic text would look like a cue. A text is
    dropped if an earlier text with the same label shares one of its smallest shingle hashes.
    """

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        return to_signed_list_array(
            [
                shingles[:_MIN_HASHES]
                for shingles in JaccardSimilarity().shingle_sets(texts)
            ]
        )

    hashes = apply_text_udf(compute_min_hashes, "array<bigint>", F.col("text"))
    min_text_id = F.min("text_id").over(Window.partitionBy("label", "hash"))
    duplicates = (
        sample.withColumn("hashes", hashes)
        .select("text_id", "label", F.explode("hashes").alias("hash"))
        .withColumn("earliest", min_text_id)
        .where(F.col("text_id") > F.col("earliest"))
    )
    return materialize(
        sample.join(F.broadcast(duplicates), "text_id", "left_anti"), "thinned"
    )


def mark_cue_spans(sample: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Add toxic ``spans`` to a ``labelled_sample``, marking the cues in texts with label 1.

    Cues in a clean text count as harmless uses. However, if most texts with a single cue are
    labelled clean, the labels tolerate an isolated insult, so those clean texts are dropped as
    uninformative.
    """
    cues = _select_cues(sample, max_cues)
    spans = apply_text_udf(partial(_find_cue_spans, cues), SPANS_TYPE, F.col("text"))
    annotated = materialize(sample.withColumn("spans", spans), "annotated")
    is_toxic = F.col("label") == 1
    has_single_span = F.size("spans") == 1
    n_toxic, n_texts = (
        annotated.where(has_single_span).agg(F.count_if(is_toxic), F.count("*")).first()
    )
    informative_texts = (
        annotated.where(is_toxic | ~has_single_span)
        if 2 * n_toxic < n_texts
        else annotated
    )
    return informative_texts.withColumn(
        "spans", F.when(is_toxic, F.col("spans")).otherwise(F.array())
    )


def _select_cues(sample: DataFrame, max_cues: int) -> pa.Array:
    """Select the words and prefixes that cover the toxic texts."""
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic, n_clean = sample.agg(
        *[F.count_if(F.col("label") == label) for label in (1, 0)]
    ).first()
    counts = materialize(
        map_slices(sample, _count_cues, "cue string, toxic bigint, clean bigint")
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic + clean >= _MIN_TEXTS),
        "cue-counts",
    )
    min_share = max(_MIN_TOXIC_SHARE, math.sqrt(_base_rate(n_toxic, n_clean)))
    eligible_cues = counts.where(
        (toxic >= _MIN_TEXTS) & (toxic > (toxic + clean) * min_share)
    )
    candidates = (
        eligible_cues.orderBy(toxic.desc(), clean, "cue").limit(max_cues).toArrow()
    )
    names = candidates["cue"].combine_chunks()

    cue_indices = apply_text_udf(
        partial(_find_candidate_indices, names), "array<int>", F.col("text")
    ).alias("cues")
    cue_lists = (
        sample.where("label = 1").select(cue_indices).toArrow()["cues"].combine_chunks()
    )
    is_selected = _greedy_set_cover(
        cue_lists, candidates["clean"].to_numpy(), n_clean, counts.count()
    )
    return pc.utf8_rtrim(names.filter(pa.array(is_selected, pa.bool_())), _SEVERAL)


def _base_rate(n_toxic: int, n_clean: int) -> float:
    return (n_toxic + 1) / (n_toxic + n_clean + 2)


def _greedy_set_cover(
    cue_lists: pa.Array, clean_counts: np.ndarray, n_clean: int, n_cues: int
) -> np.ndarray:
    """Return a mask of selected cues, given each toxic text's cues and each cue's clean text count.

    The likelihood ratio threshold grows with ``n_cues``, the number of cues tested.
    """
    cue_indices = cue_lists.flatten().to_numpy()
    text_indices = cue_lists.value_parent_indices().to_numpy()
    is_selected = np.zeros(len(clean_counts), bool)
    is_uncovered = np.ones(len(cue_lists), bool)
    while True:
        toxic_counts = np.bincount(
            cue_indices[is_uncovered[text_indices]], minlength=len(clean_counts)
        )
        base_rate = _base_rate(np.count_nonzero(is_uncovered), n_clean)
        rate = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
        log_ratio = toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
            (1 - rate) / (1 - base_rate)
        )
        is_significant = (rate > base_rate) & (
            log_ratio > math.log1p(n_cues / _EXPECTED_FALSE_CUES)
        )
        if not is_significant.any():
            return is_selected
        is_selected |= is_significant
        is_uncovered[text_indices[is_significant[cue_indices]]] = False


def _extract_cues(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the cue names and the distinct (cue index, text index) pairs for each cue type."""
    tokens, n_texts = Tokens.of(texts), len(texts)
    words = tokens.chains.vocabulary.dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)[tokens.chains.codes]
    word_indices, text_indices = np.divmod(
        pc.unique(codes * n_texts + tokens.owners).to_numpy(), n_texts
    )
    for feature in word_features(words.dictionary):
        encoded = feature.dictionary_encode(null_encoding="encode")
        cue_indices = encoded.indices.to_numpy().astype(np.int64)[word_indices]
        pairs, n_words = np.unique(
            cue_indices * n_texts + text_indices, return_counts=True
        )
        yield encoded.dictionary, *np.divmod(pairs, n_texts)
        multi_word_names = pc.binary_join_element_wise(encoded.dictionary, _SEVERAL, "")
        yield multi_word_names, *np.divmod(pairs[n_words > 1], n_texts)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for names, cue_indices, text_indices in _extract_cues(batch["text"]):
            toxic_counts, clean_counts = (
                np.bincount(
                    cue_indices[labels[text_indices] == label], minlength=len(names)
                )
                for label in (1, 0)
            )
            counts = pa.record_batch(
                [names, toxic_counts, clean_counts], ["cue", "toxic", "clean"]
            )
            yield counts.filter(toxic_counts + clean_counts > 0).drop_null()


def _find_candidate_indices(candidates: pa.Array, texts: pa.Array) -> pa.Array:
    """Return the indices of the candidate cues that each text contains."""
    matches = []
    for names, cue_indices, text_indices in _extract_cues(texts):
        candidate_indices = (
            pc.index_in(names, candidates).fill_null(-1).to_numpy()[cue_indices]
        )
        matches.append(
            np.column_stack([text_indices, candidate_indices])[candidate_indices >= 0]
        )
    matched_texts, matched_candidates = np.unique(np.concatenate(matches), axis=0).T
    return group_into_lists(
        matched_candidates.astype(np.int32), matched_texts, len(texts)
    )


def _find_cue_spans(cues: pa.Array, texts: pa.Array) -> pa.Array:
    tokens = Tokens.of(texts)
    cue_masks = [
        pc.is_in(feature, cues) for feature in word_features(tokens.chains.vocabulary)
    ]
    return tokens.spans(np.any(cue_masks, axis=0)[tokens.chains.codes].astype(float))
