"""Word tokenization, normalization and n-grams, using only built-in Spark functions."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-alphanumeric ASCII characters; everything else is part of a word. They are listed
# individually so that Java's regex engine uses a lookup table instead of testing each range.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

_WORDS_PER_SEGMENT = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def tokenize_words(text: Column) -> Column:
    """Split a text into an ordered array of words, lowercasing ASCII letters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words in a text, as defined by ``tokenize_words``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def explode_ngrams(tokenized: DataFrame, length: int | Column) -> DataFrame:
    """Explode ``words`` into n-grams of ``length``; a shorter, non-empty array yields one n-gram.

    The new columns match those of ``explode_rolling_ngrams``, which finds these n-grams in other
    texts.
    """
    n_words = F.size("words")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(0), F.greatest(n_words - length, F.lit(0)))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start + 1, length))
    return (
        tokenized.select("*", F.posexplode(ngrams).alias("start", "window"))
        .withColumn("hash", F.xxhash64(_hash_words(F.col("window"))))
        .drop("words")
    )


def collect_ngram_lengths(ngrams: DataFrame) -> list[int]:
    """Collect the sorted distinct n-gram lengths in the output of ``explode_ngrams``.

    The size of the result is bounded by the length of the longest n-gram.
    """
    return sorted(ngrams.agg(F.collect_set(F.size("window"))).first()[0])


def explode_rolling_ngrams(tokenized: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram, for each of the given ``lengths``.

    Each row has the zero-based word index ``start``, the n-gram as ``window``, and its ``hash``.
    Texts are first split into overlapping segments, so a long text is never copied into every row.
    """
    passthrough_cols = [name for name in tokenized.columns if name != "words"]
    segment_length = _WORDS_PER_SEGMENT + max(lengths, default=1) - 1
    last_index = F.greatest(F.size("words") - 1, F.lit(0))
    offset, length = F.col("place"), F.col("length")

    def build_segment(start: Column) -> Column:
        words = F.slice("words", start + 1, segment_length)
        return F.struct(start, words, _hash_words(words))

    segments = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(_WORDS_PER_SEGMENT)), build_segment
    )
    offsets = F.sequence(F.lit(0), F.least(last_index, F.lit(_WORDS_PER_SEGMENT - 1)))
    return (
        tokenized.select(
            *passthrough_cols, F.inline(segments).alias("first", "words", "hashes")
        )
        .withColumn("length", F.explode(F.lit(list(lengths)).cast("array<int>")))
        .withColumn("place", F.explode(offsets))
        .where(offset + length <= F.size("words"))
        .select(
            *passthrough_cols,
            (F.col("first") + offset).alias("start"),
            F.slice("words", offset + 1, length).alias("window"),
            F.xxhash64(F.slice("hashes", offset + 1, length)).alias("hash"),
        )
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))
