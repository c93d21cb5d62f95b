"""Tests that encoding matches the reference tokenizer and that token files round-trip."""

import subprocess
import sys
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from txnlens.llm.token_files import Layout, TokenFiles, write_token_files
from txnlens.llm.tokenization import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from txnlens.sources.scratch import materialize

FRAGMENTS = [*"ab Z9 .,:;!?'|<>\n\t\r\x00\x1f\x85  ́éΣ語😀"]
FRAGMENTS += ["'s", "  ", " plain", " Éİ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path, end_id=7), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder, tokenizer = vocabulary
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [reference_token_ids(tokenizer, text, 7) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    token_ids, _ = Encoder(str(tmp_path / "prefixed.json"), 0).encode(
        pa.array(["One, two.\nThree"])
    )
    assert token_ids.tolist() == reference_token_ids(tokenizer, "One, two.\nThree", 0)


def test_broadcast_encoder_unpickles_without_package_installed(spark, tmp_path):
    broadcast_encoder = Encoder(
        get_tokenizer_path("byte_bpe_50k.json"), end_id=7
    ).broadcast(spark)
    load_script = "import pickle, sys; sys.modules['txnlens'] = None; pickle.load(open(sys.argv[1], 'rb'))"
    subprocess.run(
        [sys.executable, "-c", load_script, broadcast_encoder._path],
        cwd=tmp_path,
        check=True,
    )


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from(["byte", "bit"])
)
def test_byte_and_bit_shuffle_round_trip(token_ids, planes):
    layout = Layout(planes=planes)
    compressed = layout.shuffle(np.array(token_ids, TOKEN_ID_DTYPE))
    assert len(compressed) == {"byte": 4, "bit": 32}[planes]
    assert layout.unshuffle(compressed, len(token_ids)).tolist() == token_ids


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(block_ids=50, planes="bit")], ids=repr
)
def test_token_files_round_trip_in_doc_id_order(spark, as_if_huge, tmp_path, layout):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = [
        (-3, None),
        (0, ""),
        (1, "Twice"),
        (1, "Twice"),
        (2, generate_text(0, 20_000)),
    ]
    rows += [(3 + n, generate_text(n, 3 * n)) for n in range(30)] + [
        (2**62, "É 語"),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, reversed(rows)))
    write_token_files(documents_df, str(tmp_path), Encoder(path, end_id=1), layout)

    token_files = TokenFiles(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(path)
    token_ids_per_doc = [reference_token_ids(tokenizer, text, 1) for _, text in rows]
    doc_offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    assert to_tuples(token_files.documents().orderBy("start")) == [
        (doc_id, start, len(token_ids), np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
        for (doc_id, _), token_ids, start in zip(rows, token_ids_per_doc, doc_offsets)
    ]
    all_token_ids = sum(token_ids_per_doc, [])
    index = token_files.index().orderBy("start").collect()
    chunk_offsets = list(accumulate((chunk.n_ids for chunk in index), initial=0))
    assert [
        *(chunk.start for chunk in index),
        token_files.n_ids,
    ] == chunk_offsets and chunk_offsets[-1] == len(all_token_ids)
    for start, stop in [
        (0, 1),
        (49, 260),
        (len(all_token_ids) - 700, len(all_token_ids) + 5),
        (9, 9),
    ]:
        assert token_files.read_range(start, stop).tolist() == all_token_ids[start:stop]


def test_rejects_corrupt_and_incomplete_token_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path))
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    token_files = write_token_files(
        make_documents_df(spark, [(1, "some text")]), str(tmp_path), encoder
    )
    chunks_df = materialize(spark.read.parquet(f"{tmp_path}/chunks"), "chunks")
    corrupted_df = chunks_df.withColumn("crc32", F.col("crc32") + 1)
    corrupted_df.write.mode("overwrite").parquet(f"{tmp_path}/chunks")
    with pytest.raises(PythonException, match="checksum"):
        token_files.documents().collect()


def test_empty_table(spark, tmp_path):
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    token_files = write_token_files(
        make_documents_df(spark, []), str(tmp_path), encoder
    )
    assert (
        to_tuples(token_files.documents())
        == token_files.read_range(0, 5).tolist()
        == []
    )
