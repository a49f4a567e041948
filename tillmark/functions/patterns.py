"""Java regular expressions for the dates, times and prices in payment narratives.

The date and time patterns are case-insensitive and match Unicode digits and whitespace. A date
match consumes its boundary characters, and alternatives are tried left to right, so their order
affects the result. Lookaheads and possessive quantifiers never change what matches: they only
reject non-matching positions early and prevent backtracking over long digit or space sequences.
"""

from string import ascii_letters

# Month names and ordinal days. Note that the spelling matched is "nineth", not "ninth".
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep sept oct nov dec".split()
ORDINAL_WORDS = "first second third fourth fifth sixth seventh eighth nineth".split()

# Patterns for the individual date fields.
DAY_NUMBER = r"[0-3]?\d"
MONTH_NUMBER = r"(?:1[0-2]|0?[1-9])"
RECENT_YEAR = r"(?:19|20)\d\d"
FULL_YEAR = r"[12]\d\d\d"
ANY_YEAR = r"(?:[12]?\d|')?\d\d"
DAY = rf"(?:[23]?1st|22?nd|\d\d?th|2?3rd|{'|'.join(ORDINAL_WORDS)}|{DAY_NUMBER})"
MONTH = rf"(?:{'|'.join(MONTH_NAMES + MONTH_ABBREVIATIONS)})"

# Ignore case, use Unicode classes, and match `$` only at the end or before a trailing line feed.
_FLAGS = "(?iUd)"
_SPACE = r"[\s\x1c-\x1f]"
_NON_WORD = r"[^\p{L}\p{N}_]"
_SEPARATOR = rf"(?:{_SPACE}*+(?:[.\\/,-]|of){_SPACE}*+|{_SPACE}++)"


def _build_prefix_pattern(words: list[str]) -> str:
    """Build three character classes that match the first three letters of any of ``words``."""
    return "".join(
        f"[{''.join(sorted({word[i] for word in words}))}]" for i in range(3)
    )


def _join_with_same_separator(
    group_name: str, first: str, second: str, third: str
) -> str:
    """Join three field patterns, requiring the same optional separator in both positions."""
    return rf"{first}(?<{group_name}>[/._-]?){second}\k<{group_name}>{third}"


_TIME = rf"(?:[0-5]?\d[:.h][0-5]\d(?::[0-5]\d)?(?:{_SPACE}*+[ap]\.?m\.?)?)"

_NUMERIC_FORMATS = (
    _join_with_same_separator("ymd", RECENT_YEAR, MONTH_NUMBER, DAY_NUMBER),
    _join_with_same_separator("ydm", RECENT_YEAR, DAY_NUMBER, MONTH_NUMBER),
    _join_with_same_separator("dmy", DAY_NUMBER, MONTH_NUMBER, RECENT_YEAR),
    _join_with_same_separator("mdy", MONTH_NUMBER, DAY_NUMBER, RECENT_YEAR),
)
_NUMERIC_DATE = rf"(?:^|\D)(?=\d[\d/._-]{{5}})(?:{'|'.join(_NUMERIC_FORMATS)})(?:\D|$)"

_MONTH = rf"(?={_build_prefix_pattern(MONTH_NAMES)}){MONTH}"
_TEXTUAL_FORMATS = (
    rf"(?:{FULL_YEAR}{_SEPARATOR})?(?:{DAY}{_SEPARATOR}{_MONTH}|{_MONTH}{_SEPARATOR}{DAY})(?:{_SEPARATOR}{ANY_YEAR})?",
    rf"{_MONTH}{_SEPARATOR}{ANY_YEAR}",
    rf"{DAY}{_MONTH}{ANY_YEAR}",
    rf"xx{_SEPARATOR}xx{_SEPARATOR}{FULL_YEAR}",
)
_TEXTUAL_DATE_LOOKAHEAD = (
    rf"(?=\d|xx|{_build_prefix_pattern(MONTH_NAMES + ORDINAL_WORDS)})"
)
_TEXTUAL_DATE = rf"(?:^|{_NON_WORD}){_TEXTUAL_DATE_LOOKAHEAD}(?:{'|'.join(_TEXTUAL_FORMATS)})(?:$|{_NON_WORD})"

# After the start of the text, a match can only begin at a letter if a digit follows. Letters are
# enumerated because Java checks an explicit set in one lookup but checks ranges sequentially.
_NOT_WITHIN_WORD = rf"(?![{ascii_letters}][{ascii_letters} ](?<!^..))"

TIME = _NOT_WITHIN_WORD + _FLAGS + _TIME
NUMERIC_DATE = _NOT_WITHIN_WORD + _FLAGS + _NUMERIC_DATE
TEXTUAL_DATE = _NOT_WITHIN_WORD + _FLAGS + _TEXTUAL_DATE
DATE_OR_TIME = (
    _NOT_WITHIN_WORD
    + _FLAGS
    + rf"(?:{_TIME}?{_TEXTUAL_DATE}{_TIME}?|{_TIME}?{_NUMERIC_DATE}{_TIME}?|{_TIME})"
)

# A decimal amount followed by "gbp" or "%". Case-sensitive; digits and whitespace are ASCII-only.
# A match starts at a number's first digit, or at its first digit group if it has a decimal comma.
_DECIMAL_COMMA_SUFFIX = r"(?<!\d\.\d)\d*+(?:\.\d++)*+,\d++"
_DECIMAL_POINT_SUFFIX = r"\d*+\.\d++"
PRICE = (
    rf"\d(?<!\d\d)(?:{_DECIMAL_COMMA_SUFFIX}|{_DECIMAL_POINT_SUFFIX})[/\s]*+(?:gbp|%)"
)

# One or more characters other than ASCII letters and digits. On Java 17 the equivalent
# [^a-zA-Z0-9] is about ten times slower when several tasks on an executor use it.
NON_ALNUM = r"\P{Alnum}+"
