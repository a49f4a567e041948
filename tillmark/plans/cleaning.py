"""Jobs that clean narratives, run individual cleaning steps, and report on their effects.

Single-step jobs process every transaction, including those without a merchant.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import cleaning
from tillmark.operators import narratives
from tillmark.operators.labeling import with_clean_narrative
from tillmark.operators.staging import ensure_min_partitions
from tillmark.plans import sql
from tillmark.sources.tables import load, load_payments


def _transform_narratives(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[Column], Column],
    name: str,
    heavy: bool = False,
) -> DataFrame:
    transactions = load(spark, data_dir, "card_transactions", "tr_id", "tr_description")
    transactions = ensure_min_partitions(transactions) if heavy else transactions
    return transactions.select("tr_id", step(F.col("tr_description")).alias(name))


def _cleaning_steps_sql(name: str, *steps: str) -> str:
    expr = "tr_description"
    for step in steps:
        expr = sql.replace_all(expr, *sql.CLEANING_STEPS[step])
    return f"SELECT tr_id, {expr} AS {name} FROM card_transactions"


def _scrub_sql(pattern: str, text: str = "tr_description") -> str:
    return f"SELECT tr_id, {sql.scrubbed(text, pattern)} AS scrubbed FROM card_transactions"


def clean_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned narrative for each payment that has a merchant."""
    payments = load_payments(spark, data_dir, "tr_id", "tr_merchant", "tr_description")
    return with_clean_narrative(ensure_min_partitions(payments))


CLEAN_NARRATIVES_SQL = f"""
SELECT tr_id, tr_merchant, tr_description, tr_description_clean FROM {sql.CLEAN_PAYMENTS}
"""


def scrub_numeric_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove numeric dates from narratives."""
    return _transform_narratives(
        spark, data_dir, cleaning.scrub_numeric_dates, "scrubbed"
    )


SCRUB_NUMERIC_DATES_SQL = _scrub_sql(sql.NUMERIC_DATE)


def scrub_worded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dates that use month names, ordinals or masks from narratives."""
    return _transform_narratives(
        spark, data_dir, cleaning.scrub_worded_dates, "scrubbed", heavy=True
    )


SCRUB_WORDED_DATES_SQL = _scrub_sql(sql.TEXT_DATE)


def scrub_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove times of day from narratives."""
    return _transform_narratives(spark, data_dir, cleaning.scrub_times, "scrubbed")


SCRUB_TIMES_SQL = _scrub_sql(sql.TIME)


def scrub_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dates and times from narratives in one pass. Nulls become the string ``None``."""

    def scrub(text: Column) -> Column:
        return cleaning.scrub_datetimes(cleaning.fill_missing(text))

    return _transform_narratives(spark, data_dir, scrub, "scrubbed", heavy=True)


SCRUB_DATETIMES_SQL = _scrub_sql(sql.DATE_OR_TIME, sql.clean_narrative(steps=0))


def strip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove amounts followed by ``gbp`` or ``%`` from narratives."""
    return _transform_narratives(spark, data_dir, cleaning.strip_prices, "stripped")


STRIP_PRICES_SQL = _cleaning_steps_sql("stripped", "prices")


def strip_parentheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove parentheses from narratives."""
    return _transform_narratives(
        spark, data_dir, cleaning.strip_parentheses, "stripped"
    )


STRIP_PARENTHESES_SQL = _cleaning_steps_sql("stripped", "parentheses")


def expand_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spell out ``&`` in narratives."""
    return _transform_narratives(spark, data_dir, cleaning.expand_ampersand, "expanded")


EXPAND_AMPERSAND_SQL = _cleaning_steps_sql("expanded", "ampersand")


def non_alnum_to_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each run of characters other than ASCII letters and digits with a space."""
    return _transform_narratives(spark, data_dir, cleaning.non_alnum_to_space, "spaced")


NON_ALNUM_TO_SPACE_SQL = _cleaning_steps_sql("spaced", "non_alnum")


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in narratives to a single space."""
    return _transform_narratives(spark, data_dir, cleaning.collapse_spaces, "collapsed")


COLLAPSE_SPACES_SQL = _cleaning_steps_sql("collapsed", "spaces")


def strip_mask_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove masked card digits (standalone runs of ``x``) from narratives."""
    return _transform_narratives(spark, data_dir, cleaning.strip_mask_runs, "stripped")


STRIP_MASK_RUNS_SQL = _cleaning_steps_sql("stripped", "masks")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from narratives."""
    return _transform_narratives(spark, data_dir, cleaning.trim_text, "trimmed")


TRIM_TEXT_SQL = _cleaning_steps_sql("trimmed", "trim")


def normalize_punctuation_and_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce narratives to ASCII words without card masks, keeping date and price digits."""
    return _transform_narratives(spark, data_dir, cleaning.normalize, "normalized")


NORMALIZE_PUNCTUATION_AND_MASKS_SQL = _cleaning_steps_sql(
    "normalized", "parentheses", "ampersand", "non_alnum", "masks", "trim"
)


def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows changed and before/after character counts for each of the eight steps."""
    payments = load_payments(spark, data_dir, "tr_merchant", "tr_description")
    return narratives.audit_cleaning_steps(ensure_min_partitions(payments))


CLEANING_STEP_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT {step} AS step, count(*) FILTER (earlier <> later) AS rows_changed,
           coalesce(sum(length(earlier)), 0)::BIGINT AS chars_before,
           coalesce(sum(length(later)), 0)::BIGINT AS chars_after
    FROM (SELECT {sql.clean_narrative(step - 1)} AS earlier, {sql.clean_narrative(step)} AS later
          FROM {sql.PAYMENTS})
    """ for step in range(1, 9))


def cleaning_effect_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's raw and cleaned variant counts and most frequent cleaned narrative."""
    payments = load_payments(spark, data_dir, "tr_merchant", "tr_description")
    return narratives.summarize_cleaning_effect(payments)


CLEANING_EFFECT_BY_MERCHANT_SQL = f"""
WITH clean AS {sql.CLEAN_PAYMENTS},
commonest AS (
    SELECT tr_merchant, tr_description_clean AS top_narrative, count(*) AS top_rows
    FROM clean WHERE tr_description_clean <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY tr_merchant ORDER BY top_rows DESC, top_narrative) = 1)
SELECT tr_merchant, count(*) AS row_count, count(DISTINCT tr_description) AS raw_variants,
       count(DISTINCT tr_description_clean) AS clean_variants,
       count(*) FILTER (tr_description_clean = '') AS empty_rows,
       min(top_narrative) AS top_narrative, coalesce(min(top_rows), 0) AS top_rows
FROM clean LEFT JOIN commonest USING (tr_merchant) GROUP BY tr_merchant
"""


def ambiguous_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned narratives shared by multiple merchants, a source of irreducible error."""
    payments = load_payments(spark, data_dir, "tr_merchant", "tr_description")
    return narratives.find_shared_narratives(payments)


AMBIGUOUS_NARRATIVES_SQL = f"""
SELECT tr_description_clean, count(*) AS merchants, sum(n)::BIGINT AS row_count,
       first(tr_merchant ORDER BY n DESC, tr_merchant) AS top_merchant,
       (sum(n) - max(n))::BIGINT AS other_rows
FROM (SELECT tr_description_clean, tr_merchant, count(*) AS n
      FROM {sql.CLEAN_PAYMENTS} GROUP BY ALL)
GROUP BY 1 HAVING count(*) > 1
"""
