"""Encode and decode training labels: a prefix followed by the whitespace-free merchant name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.settings import LABEL_PREFIX


def encode_label(merchant: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Prefix the merchant name and replace each sequence of ASCII whitespace with one ``-``."""
    return F.concat(F.lit(prefix), F.regexp_replace(merchant, r"\s+", "-"))


def decode_label(label: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Remove every occurrence of the prefix and replace each ``-`` with a space.

    This is lossy for hyphenated names: ``7-Eleven`` decodes to ``7 Eleven``. To recover exact
    names, look labels up with ``operators.labeling.resolve_labels``.
    """
    return F.replace(F.replace(label, F.lit(prefix)), F.lit("-"), F.lit(" "))


def labeled_line(merchant: Column, text: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Build a labeled training line, or return null if the merchant or text is null."""
    return F.concat(encode_label(merchant, prefix), F.lit(" "), text)


def to_single_line(text: Column) -> Column:
    """Format text for file output: line breaks become spaces and null becomes an empty string."""
    without_cr = F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit(" "))
    return F.replace(without_cr, F.lit("\n"), F.lit(" "))
