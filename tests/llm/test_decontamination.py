"""Tests that decontamination detects all benchmark overlap with no false positives."""

import re

import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.llm import decontamination
from txnlens.sources.scratch import create_literal_df

ITEM = generate_text(1, 25)
OTHER = generate_text(2, 12)
BENCHMARK_ROWS = [
    (10, ITEM),
    (10, ITEM),
    (9, f"{OTHER} {ITEM}"),
    (3, "Ärger, QUIZ!"),
    (4, " ?! "),
    (5, None),
    (None, "nameless item"),
]
DOCUMENT_ROWS = [
    (
        1,
        f"{generate_text(3, 40)} {ITEM.upper().replace(' ', ' --\n')} {generate_text(4, 5)}",
    ),
    (2, " ".join(ITEM.split()[:9])),
    (3, " ".join(ITEM.split()[5:15])),
    (4, "Ärger quiz, but ärger quiz differs; Ärger_quiz"),
    (5, f"{generate_text(5, 250)} {OTHER} {generate_text(6, 30_000)} {OTHER}"),
    (6, ""),
    (7, None),
    (None, "a nameless item"),
    (8, OTHER),
    (8, OTHER),
    (8, generate_text(7, 30)),
]


@pytest.fixture
def benchmark(spark):
    return create_literal_df(spark, BENCHMARK_ROWS, "item_id bigint, text string")


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text):
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in BENCHMARK_ROWS
    ):
        ngram_size = min(10, len(item))
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            hit_positions |= set(range(i, i + ngram_size))
            item_ids |= {str(item_id)} - {"None"}
    return len(doc_words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_find_contamination_matches_brute_force(spark, benchmark, settings):
    with session_settings(spark, settings):
        documents = with_conflicting_columns(make_documents_df(spark, DOCUMENT_ROWS))
        result = decontamination.find_contamination(documents, benchmark)
        assert_same_rows(
            result.select(
                "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "_salt"
            ),
            [
                (doc_id, *brute_force_contamination(text), "extra")
                for doc_id, text in DOCUMENT_ROWS
            ],
        )


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, benchmark):
    documents = with_conflicting_columns(make_documents_df(spark, DOCUMENT_ROWS))
    result = decontamination.drop_contaminated(documents, benchmark)
    assert result.dtypes == documents.dtypes
    clean_rows = [
        row for row in DOCUMENT_ROWS if not brute_force_contamination(row[1])[-1]
    ]
    assert_same_rows(result.select("doc_id", "text"), clean_rows)


def test_span_removal_preserves_surrounding_text(spark, benchmark):
    rows = [
        (1, f"  Before,\n{OTHER} (Between!) Ärger quiz. End."),
        (2, OTHER),
        (3, None),
    ]
    result = decontamination.remove_contaminated_spans(
        make_documents_df(spark, rows), benchmark
    )
    first, second, third = result.orderBy("doc_id").collect()
    assert (first.text, second.text, third.text) == (
        "  Before,\nBetween!) End.",
        "",
        None,
    )
    assert first.spans == [(1, 13), (14, 16)]


def test_empty_tables(spark, benchmark):
    documents = make_documents_df(spark, DOCUMENT_ROWS[:3])
    assert (
        to_tuples(decontamination.find_contamination(documents.limit(0), benchmark))
        == []
    )
    assert_same_rows(
        decontamination.drop_contaminated(documents, benchmark.limit(0)),
        DOCUMENT_ROWS[:3],
    )
