"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are packed into binary values as little-endian unsigned 32-bit integers, which Spark can slice,
concatenate and checksum without unpacking them.
"""

import os
import pickle
import struct
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnlens.llm.batches import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    bytes_isin,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Small enough to leave memory for whatever else an application runs in the same workers.
CACHE_BYTES = 46 << 20

_CACHE_ENTRY_BYTES = 120
_ENCODE_BATCH_SIZE = 256
# Bytes that never occur in a UTF-8 encoded whitespace character.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_PLAIN_WORD_PATTERN = r"^ [A-Za-zÀ-ÖØ-öø-ž]+$"
_PROBE_TEXT = "It's  a probe: of words, etc.\nOn lines.\n\n 12 345 (é É ß)\t ́ 語 言 ' s; so!?  end  "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def concat_token_ids(chunks: Column) -> Column:
    """Concatenate an array of packed token ids into a single binary value."""
    return F.aggregate(chunks, F.lit(b""), lambda acc, ids: F.concat(acc, ids))


class Encoder:
    """A caching tokenizer wrapper that appends an end-of-document id to each text.

    The tokenizer file is read on the driver. Operators broadcast the encoder, so a worker reuses
    it across tasks, along with a bounded cache of encoded words. Cache lookups are several times
    faster than encoding each text, and exact for tokenizers that split on spaces and punctuation.
    Other tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int, memo_bytes: int = CACHE_BYTES):
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._word_by_word = False
        self._memo: dict[bytes, bytes] = {}
        self._memo_room = memo_bytes

    def broadcast(self, spark: SparkSession) -> Broadcast["Encoder"]:
        """Broadcast this encoder so that tasks can share it."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._tokenizer is None:
            self._load()
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = (
            _word_offsets(data, text_offsets)
            if self._word_by_word
            else np.unique(text_offsets)
        )
        chunks = from_bytes_and_offsets(data, split_offsets).dictionary_encode()
        unique_chunk_ids = self._remembered(chunks.dictionary)
        ids, chunk_offsets = to_bytes_and_offsets(
            pa.array(unique_chunk_ids, pa.large_binary()).take(chunks.indices)
        )
        token_offsets = (
            chunk_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        terminated_ids = np.insert(
            ids.view(TOKEN_ID_DTYPE), token_offsets[1:], self.end_id
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    def _load(self) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
        data, offsets = to_bytes_and_offsets(pa.array([probe]))
        words = from_bytes_and_offsets(data, _word_offsets(data, offsets)).to_pylist()
        self._word_by_word = (
            tokenizer.pre_tokenizer is not None
            and len(tokenizer.pre_tokenizer.pre_tokenize_str("two words.")) == 3
            and [b"".join(self._ids(words))] == self._ids([probe])
        )

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def _ids_of_plain_words(self, words: list[bytes]) -> list[bytes]:
        """Like ``_ids``, but encode the words as one string to amortize the per-call overhead."""
        texts = [word.decode() for word in words]
        encoding = self._tokenizer.encode("".join(texts), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        offsets = (
            np.searchsorted(token_starts, sizes_to_offsets(list(map(len, texts))))
            * TOKEN_ID_DTYPE.itemsize
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _remembered(self, chunks: pa.Array) -> np.ndarray:
        keys = chunks.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._memo.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(ids, None))
        is_plain = np.array(
            pc.match_substring_regex(
                chunks.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
            )
        )
        strategies = (misses[is_plain], self._ids_of_plain_words), (
            misses[~is_plain],
            self._ids,
        )
        for indices, encode in strategies:
            for batch_indices in np.array_split(
                indices, len(indices) // _ENCODE_BATCH_SIZE + 1
            ):
                ids[batch_indices] = np.fromiter(
                    encode(keys[batch_indices].tolist()), object
                )
        # Frequent words are cached early, so a full cache needs no eviction.
        if self._memo_room > 0:
            self._memo.update(zip(keys[misses], ids[misses], strict=True))
            self._memo_room -= sum(map(len, [*keys[misses], *ids[misses]]))
            self._memo_room -= _CACHE_ENTRY_BYTES * len(misses)
        return ids


class _PickleByValue:
    """Unpickles as the wrapped value, like a task closure, even without this package installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word-adjacent whitespace or punctuation."""
    is_visible = np.pad(bytes_isin(data, _VISIBLE_BYTES), 1)
    follows_letter = np.pad(bytes_isin(data, ascii_letters.encode()), 1)[:-2]
    is_boundary = bytes_isin(data, b" \n") & is_visible[:-2]
    is_boundary |= (data == ord(" ")) & is_visible[2:]
    is_boundary |= bytes_isin(data, b",.:;!?") & follows_letter
    is_boundary = np.append(is_boundary, False)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
