"""Check cleaning, labels and tokens against known cases and plain Python. All texts are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tillmark.functions import cleaning, labels, tokens
from tillmark.plans.cleaning import clean_narratives
from tillmark.sources.tables import create_small_dataframe

CLEANING_CASES = {
    None: "None",
    "": "",
    "COFFEE LONDON 1233-242-43 2021": "COFFEE LONDON 1233 242 43 2021",
    "SHOP 2021-03-04": "SHOP",
    "SHOP2021-03-04X": "SHO",
    "CAB 12 March 2021 TRIP": "CAB TRIP",
    "CAFE 10:30 pm": "CAFE",
    "PAY 12.50 gbp": "PAY gbp",
    "PAY 12.99 gbp": "PAY",
    "PAY 12,50 gbp": "PAY",
    "PAY 12.99 GBP": "PAY 12 99 GBP",
    "PAY 1.234,99 %": "PAY",
    "SHOP (LEEDS)": "SHOP LEEDS",
    "A(B)C": "ABC",
    "A&B FOOD": "A and B FOOD",
    "CAFÉ VERT": "CAF VERT",
    "CARD xxxx 1234": "CARD 1234",
    "CARD xx xx 12": "CARD xx 12",
    "CARD XXXX 12": "CARD XXXX 12",
    "xxxx SHOP": "xxxx SHOP",
    "SHOP xx": "SHOP xx",
    "PAID xx/xx/2021 SHOP": "PAID SHOP",
    "TRIP of 1st May": "TRIP of",
    "MTG ninth May": "MTG ninth May",
    "STORE 202112 X": "STORE X",
    "TO 2021-03-04 2021-05-06": "TO 2021 05 06",
    "TO 2021-03-04 12 May": "TO 12 May",
    "A 2021-03-04 10:15 B": "A B",
    "MEET 3rd of March 21": "MEET",
    "REF 2021/03-04 Z": "REF 2021 03 04 Z",
    "AT 10H30": "AT",
    "  SHOP   EXTRA ": "SHOP EXTRA",
    "BILL Sept 2020": "BILL",
    "FEE 12MAR2021 Z": "FEE Z",
}

FRAGMENTS = [
    *"1 3 04 12 31 59 99 2021 1999 '21 1st 22nd 3RD 14th first Nineth May sept MARCH Dec".split(),
    *"10:30 7h05 :15 pm a.m. 2021-03-04 4.3.2021 04032021 xx xxx of gbp % 1.234,5 SHOP é".split(),
    *"/-._,:()&\\\t\n\r\x1c  ٣²𝟗🛒",
    *"        ",
]


def _build_reference_patterns() -> dict[str, str]:
    """Build reference patterns for Python's ``re``, without the Java patterns' optimisations."""
    year = r"(?:19|20)\d\d"
    month = "(?:11|12|10|0?[1-9])"
    day = r"[0-3]?\d"
    field_orders = [
        (year, month, day),
        (year, day, month),
        (day, month, year),
        (month, day, year),
    ]
    date_formats = (
        f"{a}(?P<s{i}>[/._-]?){b}(?P=s{i}){c}"
        for i, (a, b, c) in enumerate(field_orders)
    )
    numeric_date = rf"(?:^|\D)(?:{'|'.join(date_formats)})(?:\D|$)"
    textual_date = r"(^|\W)((FS)?(DSM|MSD)(SY)?|MSY|DMY|xxSxxSF)($|\W)".translate(
        {
            ord(
                "D"
            ): r"([23]?1st|22?nd|\d\d?th|2?3rd|first|second|third|fourth|fifth|sixth"
            r"|seventh|eighth|nineth|[0-3]?\d)",
            ord(
                "M"
            ): "(jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?"
            "|sep(t|tember)?|oct(ober)?|nov(ember)?|dec(ember)?)",
            ord("Y"): r"(([12]?\d|')?\d\d)",
            ord("F"): r"[12]\d\d\d",
            ord("S"): r"\s*([\s.\\/,-]|of)\s*",
        }
    )
    time = r"([0-5]?\d[:.h][0-5]\d(:[0-5]\d)?(\s*[ap]\.?m\.?)?)"
    return {
        "scrub_numeric_dates": numeric_date,
        "scrub_worded_dates": textual_date,
        "scrub_times": time,
        "scrub_datetimes": f"{time}?{textual_date}{time}?|{time}?{numeric_date}{time}?|{time}",
    }


REFERENCE_PATTERNS = _build_reference_patterns()
PRICE_PATTERN = re.compile(r"((\d+\.)*\d+,\d+|\d+\.\d+)[/\s]*(gbp|%)", re.ASCII)


def _clean_in_python(text: str) -> str:
    text = re.sub(REFERENCE_PATTERNS["scrub_datetimes"], " ", text, flags=re.IGNORECASE)
    text = PRICE_PATTERN.sub("", text)
    text = re.sub("[^a-zA-Z0-9]+", " ", re.sub("[()]", "", text).replace("&", " and "))
    return re.sub(" xx+ ", " ", text).strip()


def _apply_to_texts(spark, column_fn, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return {
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 10))) for _ in range(20_000)
    }


def test_cleans_known_narratives(spark):
    assert (
        _apply_to_texts(spark, cleaning.clean_narrative, CLEANING_CASES)
        == CLEANING_CASES
    )


@pytest.mark.parametrize("scrub", REFERENCE_PATTERNS)
def test_scrub_matches_reference_regex(spark, jumbles, scrub):
    reference_regex = re.compile(REFERENCE_PATTERNS[scrub], re.IGNORECASE)
    scrubbed = _apply_to_texts(spark, getattr(cleaning, scrub), jumbles)
    assert [
        text for text in jumbles if scrubbed[text] != reference_regex.sub(" ", text)
    ] == []
    assert sum(scrubbed[text] != text for text in jumbles) > 100


def test_clean_narrative_matches_python_reference(spark, jumbles):
    cleaned = _apply_to_texts(spark, cleaning.clean_narrative, jumbles)
    assert [text for text in jumbles if cleaned[text] != _clean_in_python(text)] == []


def test_strip_prices_matches_reference_regex_on_all_short_texts(spark):
    texts = ["".join(chars) + "%" for chars in product("9.,% ", repeat=7)]
    stripped = _apply_to_texts(spark, cleaning.strip_prices, texts)
    assert [
        text for text in texts if stripped[text] != PRICE_PATTERN.sub("", text)
    ] == []


def test_cleans_very_long_texts_without_truncation(spark):
    expected = {
        "A" + " " * 200_000 + "B 10:30": "A B",
        "7" * 200_000 + " END": "7" * 200_000 + " END",
        "9." * 200_000 + "9 gbp": " ".join("9" * 199_999),
        "SHOP 1 May 2021 " * 10_000: " ".join(["SHOP"] * 10_000),
    }
    assert _apply_to_texts(spark, cleaning.clean_narrative, expected) == expected


def test_null_narrative_placeholder_is_configurable(spark):
    assert _apply_to_texts(
        spark, lambda text: cleaning.clean_narrative(text, ""), [None]
    ) == {None: ""}


def test_cleaning_avoids_python_udfs_and_prunes_columns(spark, odd_tables):
    plan = get_physical_plan(clean_narratives(spark, odd_tables.folder))
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(tr_merchant)]" in plan
    assert "tr_amount" not in plan


def test_label_round_trip_loses_hyphens_and_spacing(spark):
    def round_trip(name):
        return F.array(
            labels.encode_label(name), labels.decode_label(labels.encode_label(name))
        )

    assert _apply_to_texts(
        spark, round_trip, ["A B", " A \t B", "9-Stop", "A B", "", None]
    ) == {
        "A B": ["__label__A-B", "A B"],
        " A \t B": ["__label__-A-B", " A B"],
        "9-Stop": ["__label__9-Stop", "9 Stop"],
        "A B": ["__label__A B", "A B"],
        "": ["__label__", ""],
        None: [None, None],
    }


def test_custom_label_prefix_is_matched_literally(spark):
    def split_labels_and_words(line):
        return F.array(tokens.label_tokens(line, "c."), tokens.word_tokens(line, "c."))

    line = "c.one cat\tabc.d c.two"
    assert _apply_to_texts(spark, split_labels_and_words, [line]) == {
        line: [["c.one", "c.two"], ["cat", "abc.d"]]
    }


def test_char_ngrams_count_code_points(spark):
    ngrams = _apply_to_texts(
        spark, lambda word: tokens.char_ngrams(word, 3, 6), ["ab", "🛒"]
    )
    assert ngrams == {"ab": ["<ab", "ab>", "<ab>"], "🛒": ["<🛒>"]}
