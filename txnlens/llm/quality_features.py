"""Feature extraction for the quality ranker: style metrics, byte frequencies and hashed words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnlens.llm.batches import (
    Words,
    to_bytes_and_offsets,
    group_into_lists,
    splitmix64,
)

STYLE_FEATURES = (
    "shortness",
    "words_per_byte",
    "lines_per_word",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_triples",
    "repeated_lines",
)
NUM_DENSE_FEATURES = len(STYLE_FEATURES) + 256
WORD_BUCKETS = 1 << 16
FEATURES_TYPE = "struct<dense: array<float>, buckets: array<int>, shares: array<float>>"

# Repetition is measured within passages, because any text repeats itself if it is long enough.
_PASSAGE_WORDS = 200
_HASH_BITS = np.uint64(40)


@dataclass(frozen=True)
class Features:
    """Features for a batch of texts. Frequencies are square-rooted to stabilize their variance.

    ``dense`` has one row per text: ``STYLE_FEATURES``, then the relative frequency of each byte
    value. Word features are sparse (COO format): ``shares[i]`` is the relative frequency of hash
    bucket ``buckets[i]`` in text ``owners[i]``.
    """

    dense: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract features from texts. All features of an empty text are zero."""
        data, offsets = to_bytes_and_offsets(texts)
        words = Words.split(texts)
        lines = Words.split(texts, b"\r\n")
        hashes, text_ids = words.hashes(), words.owners
        n_bytes, n_words, n_lines = (
            sizes.clip(min=1)
            for sizes in (np.diff(offsets), words.counts, lines.counts)
        )
        bigrams = splitmix64(hashes[:-1]) + hashes[1:]
        trigrams = splitmix64(bigrams[:-1]) + hashes[2:]
        is_bigram = text_ids[1:] == text_ids[:-1]
        is_trigram = text_ids[2:] == text_ids[:-2]
        is_passage_start = (
            np.arange(len(text_ids)) - words.bounds[text_ids]
        ) % _PASSAGE_WORDS == 0
        passage_ids = np.cumsum(is_passage_start) - 1
        passage_to_text = text_ids[is_passage_start]

        def sqrt_freq(item_text_ids: np.ndarray, totals: np.ndarray) -> np.ndarray:
            return np.sqrt(np.bincount(item_text_ids, minlength=len(texts)) / totals)

        byte_counts = [
            np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
        ]
        dense = np.column_stack(
            [
                np.sqrt((words.counts > 0) / n_words),
                sqrt_freq(text_ids, n_bytes),
                sqrt_freq(lines.owners, n_words).clip(max=1),
                sqrt_freq(
                    text_ids[1:][is_bigram & (hashes[1:] == hashes[:-1])], n_words
                ),
                sqrt_freq(
                    passage_to_text[_duplicate_text_indices(passage_ids, hashes)],
                    n_words,
                ),
                sqrt_freq(
                    passage_to_text[
                        _duplicate_text_indices(
                            passage_ids[1:][is_bigram], bigrams[is_bigram]
                        )
                    ],
                    n_words,
                ),
                sqrt_freq(
                    passage_to_text[
                        _duplicate_text_indices(
                            passage_ids[2:][is_trigram], trigrams[is_trigram]
                        )
                    ],
                    n_words,
                ),
                sqrt_freq(
                    _duplicate_text_indices(lines.owners, lines.hashes()), n_lines
                ),
                np.sqrt(np.array(byte_counts) / n_bytes[:, None]),
            ]
        )
        word_buckets = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        flat_indices, counts = np.unique(
            text_ids * WORD_BUCKETS + word_buckets, return_counts=True
        )
        text_ids, buckets = np.divmod(flat_indices, WORD_BUCKETS)
        return cls(dense, text_ids, buckets, np.sqrt(counts / n_words[text_ids]))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one ``FEATURES_TYPE`` struct per text."""
        n_texts = len(self.dense)
        row_indices = np.repeat(np.arange(n_texts), NUM_DENSE_FEATURES)
        return pa.StructArray.from_arrays(
            [
                group_into_lists(
                    self.dense.astype(np.float32).ravel(), row_indices, n_texts
                ),
                group_into_lists(self.buckets.astype(np.int32), self.owners, n_texts),
                group_into_lists(self.shares.astype(np.float32), self.owners, n_texts),
            ],
            ["dense", "buckets", "shares"],
        )

    @classmethod
    def from_arrow(cls, values: pa.Array) -> "Features":
        """Rebuild features from the output of ``to_arrow``."""
        dense, buckets, frequencies = (
            field.flatten().to_numpy() for field in values.flatten()
        )
        text_ids = values.field("buckets").value_parent_indices().to_numpy()
        return cls(
            dense.reshape(-1, NUM_DENSE_FEATURES), text_ids, buckets, frequencies
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by ``weights``, which lists the dense weights first."""
        word_scores = weights[NUM_DENSE_FEATURES:][self.buckets] * self.shares
        dense_scores = self.dense @ weights[:NUM_DENSE_FEATURES]
        return dense_scores + np.bincount(self.owners, word_scores, len(self.dense))

    def summed(self, text_weights: np.ndarray) -> np.ndarray:
        """Return each feature's weighted sum over the texts (the transpose of ``times``)."""
        word_sums = np.bincount(
            self.buckets, text_weights[self.owners] * self.shares, WORD_BUCKETS
        )
        return np.concatenate([text_weights @ self.dense, word_sums])


def _duplicate_text_indices(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the text index of each item that duplicates an earlier item in the same text."""
    keys = np.sort(
        text_ids.astype(np.uint64) << _HASH_BITS
        | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS).astype(np.int64)
