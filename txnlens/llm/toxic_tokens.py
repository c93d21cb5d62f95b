"""Tokenization for the toxicity tagger: runs of letters and digits, with their offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlens.llm.batches import Words, to_bytes_and_offsets, group_into_lists
from txnlens.llm.crf import Chains

SPANS_TYPE = "array<struct<start: int, end: int, score: double>>"

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch with one CRF chain per text. Offsets are in code points within a text."""

    chains: Chains
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a batch of texts."""
        # Replace each separator code point with a single space to preserve the original offsets.
        normalized = pc.replace_substring_regex(texts, _OTHER_SEPARATOR, " ")
        words = Words.split(normalized, _ASCII_SEPARATORS)
        data, byte_offsets = to_bytes_and_offsets(normalized)
        code_points = np.append(0, np.cumsum(data & 0xC0 != 0x80, dtype=np.int32))
        text_indices = words.owners
        vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        text_starts = code_points[byte_offsets][text_indices]
        starts = code_points[words.starts] - text_starts
        ends = code_points[words.ends] - text_starts
        return cls(
            Chains.of(vocabulary, words.codes, text_indices),
            text_indices,
            starts,
            ends,
            len(texts),
        )

    def spans(self, marginals: np.ndarray) -> pa.Array:
        """Return each text's runs of tokens with marginals >= 0.5, scored by their maximum."""
        in_span = marginals >= 0.5
        first_tokens = np.flatnonzero(in_span & ~self.chains.of_previous(in_span))
        last_tokens = np.flatnonzero(in_span & ~self.chains.of_next(in_span))
        scores = np.maximum.reduceat(marginals * in_span, first_tokens)
        columns = [
            self.starts[first_tokens].astype(np.int32),
            self.ends[last_tokens].astype(np.int32),
            scores,
        ]
        flat_spans = pa.StructArray.from_arrays(columns, ["start", "end", "score"])
        return group_into_lists(flat_spans, self.owners[first_tokens], self.texts)

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap one of their text's ``(start, end)`` spans."""
        tags = np.zeros(len(self.owners), bool)
        offsets = np.searchsorted(self.owners, np.arange(self.texts + 1))
        for start, stop, text_spans in zip(offsets, offsets[1:], spans.to_pylist()):
            for span in text_spans:
                low = np.searchsorted(self.ends[start:stop], span["start"], "right")
                high = np.searchsorted(self.starts[start:stop], span["end"])
                tags[start + low : start + high] = True
        return tags
