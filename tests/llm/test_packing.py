"""Tests that packing places every token exactly once, in a near-minimal number of sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from txnlens.llm import packing
from txnlens.llm.packing_plan import plan_runs
from txnlens.llm.tokenization import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from txnlens.sources.scratch import create_literal_df


@pytest.fixture
def encoder():
    return Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def validate_plan_and_count_sequences(length_counts, capacity, groups, small):
    runs = plan_runs(length_counts, capacity, groups, small)
    placed_counts = Counter()
    for run in runs:
        assert (
            0
            < sum(length * num_pieces for length, num_pieces in run.contents)
            <= capacity
        )
        for length, num_pieces in run.contents:
            placed_counts[length] += num_pieces * run.sequences
    assert placed_counts == length_counts
    return sum(run.sequences for run in runs)


@given(
    length_counts=st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)
    ),
    groups=st.integers(1, 20),
    small=st.integers(0, 30),
)
def test_plan_places_every_piece_exactly_once(length_counts, groups, small):
    validate_plan_and_count_sequences(length_counts, 60, groups, small)


def test_configurations_solve_best_fit_decreasing_worst_case():
    length_counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        validate_plan_and_count_sequences(length_counts, 100, groups=10, small=10)
        == 900
    )
    assert (
        validate_plan_and_count_sequences(length_counts, 100, groups=10, small=100)
        == 1100
    )


def test_padding_overhead_is_negligible_on_realistic_corpus():
    rng = random.Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(6.4, 1.1)) % 2048 + 1 for _ in range(100_000)
    )
    small = int(packing.DEFAULT_SMALL_FRACTION * 2048)
    num_sequences = validate_plan_and_count_sequences(
        length_counts, 2048, packing.DEFAULT_NUM_GROUPS, small
    )
    assert num_sequences * 2048 < 1.002 * sum(length_counts.elements())


def test_packed_sequences_contain_every_piece(spark, as_if_huge, encoder):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (60, generate_text(0, 5000)),
        (61, None),
    ]
    rows += [
        (62, " a" * 63),
        (63, " a" * 64),
        (64, "twice"),
        (64, "twice"),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -64)})
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, stop - start, token_ids[start:stop].tobytes())
            )

    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), encoder, 64
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert_same_rows(packed_df.select(pieces_df.columns), expected)
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected
    )
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = create_literal_df(
        spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        packing.pack_pieces(pieces_df)


def test_empty_table(spark, encoder):
    pieces_df = packing.split_into_pieces(make_documents_df(spark, []), encoder)
    assert to_tuples(packing.pack_pieces(pieces_df)) == []
