"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries define expected results independently of the Spark code, so the regex patterns are
written out here in their plain form rather than imported.
"""

_ASCII_WHITESPACE = r"\t\n\x0b\f\r "

# DuckDB regexes cannot look ahead to a trailing newline. Interior newlines are replaced with this
# private-use character during matching, so that `$` in multiline mode sees only a trailing one.
_INNER_BREAK = chr(0xE000)
_UNICODE_WHITESPACE = rf"{_ASCII_WHITESPACE}\x1c-\x1f\x85\pZ{_INNER_BREAK}"


def _build_text_date_pattern() -> str:
    day = (
        r"([23]?1st|22?nd|\d\d?th|2?3rd"
        r"|first|second|third|fourth|fifth|sixth|seventh|eighth|nineth|[0-3]?\d)"
    )
    month = (
        "(jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?"
        "|sep(t|tember)?|oct(ober)?|nov(ember)?|dec(ember)?)"
    )
    year = r"(([12]?\d|')?\d\d)"
    full_year = r"([12]\d\d\d)"
    sep = rf"([{_UNICODE_WHITESPACE}]*([{_UNICODE_WHITESPACE}.\\/,-]|of)[{_UNICODE_WHITESPACE}]*)"
    return (
        rf"((^|[^\pL\pN_])(({full_year}{sep})?({day}{sep}{month}|{month}{sep}{day})({sep}{year})?"
        rf"|{month}{sep}{year}|{day}{month}{year}|xx{sep}xx{sep}{full_year})((?m:$)|[^\pL\pN_]))"
    )


def _build_numeric_date_pattern() -> str:
    year = r"((19|20)\d\d)"
    month = "(11|12|10|0?[1-9])"
    day = r"([0-3]?\d)"
    orders = [
        (year, month, day),
        (year, day, month),
        (day, month, year),
        (month, day, year),
    ]
    patterns = [
        sep.join(order) for order in orders for sep in ("/", r"\.", "_", "-", "")
    ]
    return rf"((^|\D)({'|'.join(patterns)})(\D|$))"


TEXT_DATE = _build_text_date_pattern()
NUMERIC_DATE = _build_numeric_date_pattern()
TIME = rf"([0-5]?\d[:.h][0-5]\d(:[0-5]\d)?([{_UNICODE_WHITESPACE}]*[ap]\.?m\.?)?)"
DATE_OR_TIME = f"{TIME}?{TEXT_DATE}{TIME}?|{TIME}?{NUMERIC_DATE}{TIME}?|{TIME}"


def replace_all(text: str, pattern: str, replacement: str) -> str:
    """Return SQL that replaces every match of a regex."""
    escaped_pattern = pattern.replace("'", "''")
    return f"regexp_replace({text}, '{escaped_pattern}', '{replacement}', 'g')"


def scrubbed(text: str, pattern: str) -> str:
    """Return SQL that replaces every match of a date or time pattern with a space."""
    masked_text = replace_all(
        f"replace({text}, chr(10), '{_INNER_BREAK}')", f"{_INNER_BREAK}$", "\n"
    )
    unicode_pattern = "(?i)" + pattern.replace(r"\d", r"\p{Nd}").replace(
        r"\D", r"\P{Nd}"
    )
    return f"replace({replace_all(masked_text, unicode_pattern, ' ')}, '{_INNER_BREAK}', chr(10))"


# The (pattern, replacement) cleaning steps that follow date and time removal.
CLEANING_STEPS = {
    "prices": (rf"((\d+\.)*\d+,\d+|\d+\.\d+)[/{_ASCII_WHITESPACE}]*(gbp|%)", ""),
    "parentheses": ("[()]", ""),
    "ampersand": ("&", " and "),
    "non_alnum": ("[^a-zA-Z0-9]+", " "),
    "spaces": (f"[{_ASCII_WHITESPACE}]+", " "),
    "masks": (f"[{_ASCII_WHITESPACE}]+xx+[{_ASCII_WHITESPACE}]+", " "),
    "trim": ("^ +| +$", ""),
}


def clean_narrative(steps: int = 8) -> str:
    """Return SQL that applies the first ``steps`` cleaning steps to ``tr_description``."""
    text = "coalesce(tr_description, 'None')"
    if steps:
        text = scrubbed(text, DATE_OR_TIME)
        for step in list(CLEANING_STEPS.values())[: steps - 1]:
            text = replace_all(text, *step)
    return text


def encode_label(merchant: str) -> str:
    """Return SQL that encodes a merchant name as a label."""
    return f"('__label__' || {replace_all(merchant, f'[{_ASCII_WHITESPACE}]+', '-')})"


def decoded(label: str) -> str:
    """Return SQL that decodes a label to a merchant name."""
    return f"replace(replace({label}, '__label__', ''), '-', ' ')"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text on ASCII whitespace."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_ASCII_WHITESPACE}]+')"


def month_start(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


PAYMENTS = "(SELECT * FROM card_transactions WHERE tr_merchant IS NOT NULL)"

MERCHANT_ROW_COUNTS = (
    f"(SELECT tr_merchant, count(*) AS row_count FROM {PAYMENTS} GROUP BY ALL)"
)

CLEAN_PAYMENTS = (
    f"(SELECT *, {clean_narrative()} AS tr_description_clean FROM {PAYMENTS})"
)

PARSED_LINES = f"""(
    SELECT line_id,
           [t FOR t IN {tokens("line_text")} IF starts_with(t, '__label__')] AS labels,
           [t FOR t IN {tokens("line_text")} IF NOT starts_with(t, '__label__')] AS words
    FROM training_lines)"""

EXAMPLES = f"(SELECT line_id, labels[1] AS label, words FROM {PARSED_LINES} WHERE len(labels) = 1)"

WORD_OCCURRENCES = f"""(
    SELECT line_id, label, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM {EXAMPLES})"""

CHECKED_PREDICTIONS = f"""(
    SELECT *, {decoded("predicted_label")} AS predicted_merchant,
           coalesce(predicted_merchant = target_merchant, false) AS is_right
    FROM prediction_log WHERE target_merchant IS NOT NULL)"""
