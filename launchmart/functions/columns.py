"""Column expressions shared by the launch pipeline.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python per
row. Conversions use the ``try_`` family because ANSI mode is on by default:
a bad value must become null and be reported, never abort the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome classes of the launch status codes. 3 and 9 are successes, 4 is a
# failure, 7 a partial failure; 1, 2, 5, 6 and 8 are schedule states whose
# outcome is not known yet.
SUCCESS_STATUSES = (3, 9)
FAILURE_STATUSES = (4,)
PARTIAL_FAILURE_STATUSES = (7,)
CENSORED_STATUSES = (1, 2, 5, 6, 8)
KNOWN_OUTCOMES = ("success", "failure", "partial_failure")

# Date precision names from finest to coarsest. A null or unlisted name ranks
# as coarsest of all.
PRECISION_ORDER = ("Second", "Minute", "Hour", "Day", "Month", "Year")

# z for a two-sided 95% Wilson score interval.
WILSON_Z = 1.96

# \z and not $, which also matches before a final line end.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)\z"
INTEGER_TEXT_PATTERN = r"^-?\d+(\.0+)?\z"
SECONDS_PER_DAY = 86400.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ingest_date_of(source_file: str | Column) -> Column:
    """Second underscore-separated token of a page file name, as text."""
    return F.try_element_at(F.split(col_of(source_file), "_", -1), F.lit(2))


def page_number_of(source_file: str | Column) -> Column:
    """Integer after ``page`` in a page file name, or null."""
    digits = F.regexp_extract(col_of(source_file), r"page(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_utc_timestamp(text: str | Column) -> Column:
    """ISO-8601 UTC text (``Z`` or ``+00:00``, optional fraction) to a timestamp."""
    c = col_of(text)
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c))


def integer_from_text(text: str | Column, type_name: str = "bigint") -> Column:
    """Decimal text to an integer; a trailing point with only zeros is accepted."""
    c = col_of(text)
    return F.when(
        c.rlike(INTEGER_TEXT_PATTERN),
        F.regexp_replace(c, r"\.0+$", "").try_cast(type_name),
    )


def date_from_text(text: str | Column, pattern: str, regex: str) -> Column:
    """Text in ``pattern`` to a date; anything that does not match ``regex`` or is no real date gives null."""
    c = col_of(text)
    return F.when(c.rlike(regex), F.try_to_timestamp(c, F.lit(pattern)).cast("date"))


def yyyymmdd_to_date(text: str | Column) -> Column:
    return date_from_text(text, "yyyyMMdd", r"^\d{8}$")


def iso_date_to_date(text: str | Column) -> Column:
    return date_from_text(text, "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$")


def outcome_of(status_id: str | Column) -> Column:
    """Status code to success, failure, partial_failure, censored or invalid."""
    s = col_of(status_id)
    return (
        F.when(s.isin(*SUCCESS_STATUSES), F.lit("success"))
        .when(s.isin(*FAILURE_STATUSES), F.lit("failure"))
        .when(s.isin(*PARTIAL_FAILURE_STATUSES), F.lit("partial_failure"))
        .when(s.isin(*CENSORED_STATUSES), F.lit("censored"))
        .otherwise(F.lit("invalid"))
    )


def is_outcome_known(outcome: str | Column) -> Column:
    return col_of(outcome).isin(*KNOWN_OUTCOMES)


def precision_rank(name: str | Column, order: tuple[str, ...] = PRECISION_ORDER) -> Column:
    """Rank of a date precision name, finest first; null or unlisted ranks coarsest."""
    c = col_of(name)
    expr = F.when(c.isNull(), F.lit(len(order)))
    for i, p in enumerate(order):
        expr = expr.when(c == p, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def decade_of(ts: str | Column) -> Column:
    """UTC year rounded down to a multiple of ten (session time zone is UTC)."""
    return (F.floor(F.year(col_of(ts)) / 10) * 10).cast("int")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed difference of two timestamps in days with fractions."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return micros / F.lit(SECONDS_PER_DAY * 1_000_000)


def normalized_name(name: str | Column) -> Column:
    """Unicode lower case, outer white space removed, and every run of spaces
    and hyphens folded into one space. Other punctuation stays, so 'Heron 1'
    and 'Heron-1' agree while 'Heron 1+' does not."""
    trimmed = F.regexp_replace(F.lower(col_of(name)), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"[ \-]+", " ")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def wilson_bounds(successes: str | Column, n: str | Column, z: float = WILSON_Z) -> tuple[Column, Column]:
    """Wilson score interval for ``successes`` out of ``n``; null when n is 0."""
    s = col_of(successes).cast("double")
    nn = col_of(n).cast("double")
    p = F.try_divide(s, nn)
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * nn)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / nn + F.lit(z2) / (F.lit(4.0) * nn * nn))
    denom = F.lit(1.0) + F.lit(z2) / nn
    low = F.when(nn > 0, (centre - spread) / denom)
    high = F.when(nn > 0, (centre + spread) / denom)
    return low, high
