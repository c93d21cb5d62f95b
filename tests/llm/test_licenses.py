"""Tests for exact matching of license names and fuzzy matching of license notices."""

import random

import pytest

from tests.compare import to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.llm.license_templates import NOTICES
from txnlens.llm.licenses import scan_licenses
from txnlens.sources.scratch import create_literal_df

TEMPLATE_SCHEMA = "name string, label string, text string, min_score double"


def run_license_scan(spark, texts, templates=None):
    documents = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    return scan_licenses(documents, templates).orderBy("doc_id").collect()


def best_score(words, template):
    scores = [0]
    for start in range(len(words)):
        row = list(range(len(template) + 1))
        for length, word in enumerate(words[start:], start=1):
            prev_row, row = row, [length]
            for i, template_word in enumerate(template):
                row.append(
                    min(
                        prev_row[i] + (word != template_word),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
            max_length = max(length, len(template))
            scores.append((max_length - row[-1]) / max_length)
    return max(scores)


def test_matches_every_occurrence_of_a_license_name(spark):
    repeated, long_doc, near_miss, empty, null = run_license_scan(
        spark,
        [
            "CC-BY cc by, CC BY-NC; the MIT\nLicense",
            f"{generate_text(1, 254)} GNU General Public License {generate_text(2, 30_000)} mit license",
            "gnu general license, mit licenses, éapache license",
            "",
            None,
        ],
    )
    assert [(match.start, match.label) for match in repeated.matches] == [
        (0, "cc-by"),
        (2, "cc-by"),
        (4, "cc-by"),
        (4, "cc-by-nc"),
        (8, "mit"),
    ]
    assert [(match.start, match.end) for match in long_doc.matches] == [
        (254, 258),
        (30_258, 30_260),
    ]
    assert near_miss.matches == empty.matches == null.matches == null.licenses == []
    assert (long_doc.n_words, null.n_words) == (30_260, 0)


def test_distinguishes_notices_that_differ_by_one_word(spark):
    results = run_license_scan(
        spark,
        [
            f"{generate_text(1, 20)} {notice} {generate_text(2, 20)}"
            for notice in NOTICES.values()
        ],
    )
    assert [row.licenses for row in results] == [[label] for label in NOTICES]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_merges_nearby_alignment_diagonals_into_one_verified_span(spark, settings):
    words = [f"w{i}" for i in range(40)]
    template = ("made up", "x", " ".join(words), 0.8)
    invalid_templates = [("blank", "y", "", 0.5), ("nameless", None, "w1", 1.0)]
    edited_words = (
        words[:10]
        + ["extra", "words"]
        + words[10:20]
        + words[21:30]
        + ["other"]
        + words[31:]
    )
    reordered_words = [words[i ^ 4] for i in range(40)]
    texts = [["intro", *edited_words], words + words, words[:25], reordered_words]
    with session_settings(spark, settings):
        templates = create_literal_df(
            spark, [template, template, *invalid_templates], TEMPLATE_SCHEMA
        )
        edited, repeated, truncated, reordered = run_license_scan(
            spark, map(" ".join, texts), templates
        )
    assert edited.matches == [(1, 42, "made up", "x", pytest.approx(1 - 4 / 41))]
    assert [(match.start, match.score) for match in repeated.matches] == [
        (0, 1.0),
        (40, 1.0),
    ]
    assert truncated.matches == reordered.matches == []


def test_score_includes_words_between_closely_spaced_edits(spark):
    # The edits to this notice are synthetic.
    edited = (
        "Redistribution or use in source or binary form, with or without modifications, is"
        " permitted provided that the following conditions are met"
    )
    truncated = NOTICES["bsd"].replace("use", "any use").removesuffix("are met")
    edited_row, adjacent_row = run_license_scan(
        spark, [edited, truncated + NOTICES["mit"]]
    )
    assert edited_row.matches == [(0, 21, "bsd notice", "bsd", pytest.approx(16 / 21))]
    assert adjacent_row.licenses == ["bsd", "mit"]


@pytest.mark.parametrize(("size", "min_score"), [(21, 0.7), (10, 0.7), (8, 0.5)])
def test_best_score_matches_brute_force(spark, size, min_score):
    rng = random.Random(size)
    template = [f"w{rng.randrange(size)}" for _ in range(size)]
    texts = []
    for _ in range(150):
        words = ["before", *template, "after"]
        for _ in range(rng.randrange(size)):
            i = rng.randrange(len(words))
            new_words = [f"w{rng.randrange(2 * size)}"]
            words[i : i + 1] = rng.choice([[], new_words, [words[i], *new_words]])
        texts.append(words)
    templates = create_literal_df(
        spark, [("made up", "x", " ".join(template), min_score)], TEMPLATE_SCHEMA
    )
    results = run_license_scan(spark, map(" ".join, texts), templates)
    expected = [best_score(words, template) for words in texts]
    assert [
        max((match.score for match in row.matches), default=None) for row in results
    ] == [score if score >= min_score else None for score in expected]


def test_duplicate_rows_and_null_ids_are_matched_independently(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "nothing"), (None, "a mit license")]
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    assert sorted((row.text, len(row.matches)) for row in results) == [
        ("a mit license", 1),
        ("cc by", 1),
        ("cc by", 1),
        ("nothing", 0),
    ]


def test_empty_tables(spark):
    assert to_tuples(scan_licenses(make_documents_df(spark, []))) == []
    assert (
        run_license_scan(
            spark, ["mit license"], create_literal_df(spark, [], TEMPLATE_SCHEMA)
        )[0].matches
        == []
    )
