"""Reduce a narrative to plain words. Every step is a native expression: no Python runs per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions import patterns

MISSING_NARRATIVE = "None"


def fill_missing(text: Column, null_text: str = MISSING_NARRATIVE) -> Column:
    """Stand ``null_text`` in for a missing narrative, so that its absence is a word to learn."""
    return F.coalesce(text, F.lit(null_text))


def scrub_numeric_dates(text: Column) -> Column:
    """Replace dates such as ``2021-03-04`` or ``04032021``, and their neighbours, by a space."""
    return F.regexp_replace(text, patterns.NUMERIC_DATE, " ")


def scrub_worded_dates(text: Column) -> Column:
    """Replace dates such as ``3rd of March 21`` or ``xx/xx/2021`` by a space."""
    return F.regexp_replace(text, patterns.TEXTUAL_DATE, " ")


def scrub_times(text: Column) -> Column:
    """Replace times such as ``10:30 pm``, ``10h30`` or ``12.50`` by a space."""
    return F.regexp_replace(text, patterns.TIME, " ")


def scrub_datetimes(text: Column) -> Column:
    """Replace every date, with the times next to it, and every lone time by one space.

    This is one pass. It differs from the three scrubs in turn, because a match uses up the
    character that the next date would need as its neighbour.
    """
    return F.regexp_replace(text, patterns.DATE_OR_TIME, " ")


def strip_prices(text: Column) -> Column:
    """Delete amounts such as ``12.99 gbp`` or ``1.234,50 %``."""
    return F.regexp_replace(text, patterns.PRICE, "")


def strip_parentheses(text: Column) -> Column:
    """Delete ``(`` and ``)`` without leaving a space."""
    return F.replace(F.replace(text, F.lit("(")), F.lit(")"))


def expand_ampersand(text: Column) -> Column:
    """Spell ``&`` as a word."""
    return F.replace(text, F.lit("&"), F.lit(" and "))


def non_alnum_to_space(text: Column) -> Column:
    """Turn each run of anything but ASCII letters and digits into one space."""
    return F.regexp_replace(text, patterns.NON_ALNUM, " ")


def collapse_spaces(text: Column) -> Column:
    """Turn each run of ASCII white space into one space."""
    return F.regexp_replace(text, r"\s+", " ")


def strip_mask_runs(text: Column) -> Column:
    """Drop masked card digits: two or more lower-case ``x`` with white space on both sides."""
    return F.regexp_replace(text, r"\s(?<!\s\s)\s*+xx++\s+", " ")


def trim_text(text: Column) -> Column:
    """Drop leading and trailing spaces."""
    return F.trim(text)


CLEANING_STEPS: tuple[Callable[[Column], Column], ...] = (
    scrub_datetimes,
    strip_prices,
    strip_parentheses,
    expand_ampersand,
    non_alnum_to_space,
    collapse_spaces,
    strip_mask_runs,
    trim_text,
)


def normalize(text: Column) -> Column:
    """Keep ASCII words and drop card masks, but leave the digits of dates and prices in.

    One pattern does the work of ``non_alnum_to_space``, ``collapse_spaces`` and
    ``strip_mask_runs``: a gap between words takes along the mask that follows it.
    """
    gap = f"{patterns.NON_ALNUM}(?:xx++{patterns.NON_ALNUM})?"
    return trim_text(
        F.regexp_replace(expand_ampersand(strip_parentheses(text)), gap, " ")
    )


def clean_narrative(text: Column, null_text: str = MISSING_NARRATIVE) -> Column:
    """The result of all ``CLEANING_STEPS``: never null, possibly empty, with case kept."""
    return normalize(strip_prices(scrub_datetimes(fill_missing(text, null_text))))


def is_blank(text: Column) -> Column:
    """Whether the text is empty or only ASCII white space; null for null."""
    return ~text.rlike(r"\S")
