"""Tokenize text into words, labels and character n-grams."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.cleaning import expand_ampersand, non_alnum_to_space
from tillmark.functions.patterns import NON_ALNUM
from tillmark.settings import LABEL_PREFIX


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _label_pattern(prefix: str) -> str:
    escaped = re.escape(prefix)
    return rf"{escaped}(?<!\S{escaped})\S*"


def tokenize(text: Column) -> Column:
    """Split text on ASCII whitespace. Null input yields an empty array."""
    return F.array_remove(F.split(_null_to_empty(text), r"\s"), "")


def label_tokens(line: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Extract tokens that start with the label prefix, anywhere in the line."""
    return F.regexp_extract_all(_null_to_empty(line), F.lit(_label_pattern(prefix)), 0)


def word_tokens(line: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Extract the non-label tokens, preserving order."""
    return tokenize(F.regexp_replace(line, _label_pattern(prefix), ""))


def normalized_words(text: Column) -> Column:
    """Extract lowercase ASCII alphanumeric tokens, expanding ``&`` to ``and``."""
    normalized = F.lower(non_alnum_to_space(expand_ampersand(_null_to_empty(text))))
    return F.array_remove(F.split(normalized, " "), "")


def normalize_alphanumeric(text: Column) -> Column:
    """Keep only ASCII letters and digits, lowercased. Null input yields an empty string."""
    return F.lower(F.regexp_replace(_null_to_empty(text), NON_ALNUM, ""))


def extract_consonants(text: Column) -> Column:
    """Remove ASCII vowels, digits and punctuation, and lowercase the ASCII consonants."""
    consonants = re.sub("[aeiou]", "", string.ascii_lowercase)
    chars_to_remove = "aeiouAEIOU" + string.digits + string.punctuation
    return F.translate(text, consonants.upper() + chars_to_remove, consonants)


def substrings(text: Column, length: int) -> Column:
    """Return all substrings of ``length`` code points, including overlaps and duplicates."""
    return F.regexp_extract_all(
        _null_to_empty(text), F.lit(rf"(?s)(?=(.{{{length}}}))."), 1
    )


def trigrams(normalized_text: Column) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(substrings(normalized_text, 3))


def char_ngrams(word: Column, min_length: int, max_length: int) -> Column:
    """Return a word's character n-grams, using ``<`` and ``>`` as boundary markers."""
    wrapped = F.concat(F.lit("<"), word, F.lit(">"))
    return F.concat(
        *(substrings(wrapped, length) for length in range(min_length, max_length + 1))
    )


def hash_bucket(feature: Column, num_buckets: int) -> Column:
    """Hash a feature to a deterministic bucket index from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(feature), F.lit(num_buckets)).cast("int")


def word_id(word: Column) -> Column:
    """Hash a word to its vector ID. IDs are negative to avoid collisions with hash buckets."""
    return F.bitwise_not(F.shiftrightunsigned(F.xxhash64(word), 1))


def words_digest(words: Column) -> Column:
    """Hash a word sequence to a 128-bit join key to avoid joining on long strings."""
    return F.unhex(F.md5(F.array_join(words, " ")))
