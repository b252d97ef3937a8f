"""Column expressions shared by the jobs.

All are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search keywords tracked by the enrichment, as they are fetched.
TRACKED_KEYWORDS = ("flu symptoms", "fever", "A&E wait times", "emergency room", "cold and flu")

# Daily signal column for each tracked keyword.
KEYWORD_COLUMNS = {
    "trend_ae_wait": "A&E wait times",
    "trend_cold_flu": "cold and flu",
    "trend_emergency": "emergency room",
    "trend_fever": "fever",
    "trend_flu_symptoms": "flu symptoms",
}

# Temperature band labels, lower edge included: below 0, 0-5, 5-10, 10-15, 15 and above.
TEMPERATURE_BANDS = (
    "< 0°C (Freezing)",
    "0-5°C (Very Cold)",
    "5-10°C (Cold)",
    "10-15°C (Mild)",
    "> 15°C (Warm)",
)

# Labels of the trust-against-region comparison.
STATUS_ABOVE = "Above Average (+5%)"
STATUS_BELOW = "Below Average (-5%)"
STATUS_WITHIN = "Within Normal Range"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Characters trimmed from workbook header text.
HEADER_TRIM = " \t\r\n"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupancy_rate(used: Column | str, cap: Column | str) -> Column:
    """``used / cap`` when capacity is positive, else 0; NULL when only ``used`` is missing."""
    used, cap = col(used), col(cap)
    return F.when(cap > 0, used.cast("double") / cap).otherwise(F.lit(0.0))


def null_safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with NULL instead of an error when ``b`` is zero or NULL."""
    return F.try_divide(col(a).cast("double"), col(b))


def pressure_flag(rate: Column | str, over: float = 0.85) -> Column:
    """1 when the rate is strictly above ``over``, otherwise 0 (NULL included)."""
    return F.when(col(rate) > F.lit(float(over)), F.lit(1)).otherwise(F.lit(0))


def scenario_uplift(c: Column | str, factor: float = 1.05) -> Column:
    """What-if column: the measure scaled by ``factor``."""
    return col(c) * F.lit(float(factor))


def sunday_week(d: Column | str) -> tuple[Column, Column]:
    """(year, week_num) with weeks starting on Sunday and week 1 holding 1 January.

    Weeks are cut at the year end, so numbers reach 53 or 54.
    """
    d = col(d)
    week = F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    return F.year(d), week.cast("int")


def temperature_band(t: Column | str, edges: tuple[float, float, float, float] = (0.0, 5.0, 10.0, 15.0)) -> Column:
    t = col(t)
    e0, e1, e2, e3 = (F.lit(float(e)) for e in edges)
    return (
        F.when(t < e0, TEMPERATURE_BANDS[0])
        .when(t < e1, TEMPERATURE_BANDS[1])
        .when(t < e2, TEMPERATURE_BANDS[2])
        .when(t < e3, TEMPERATURE_BANDS[3])
        .when(t.isNotNull(), TEMPERATURE_BANDS[4])
    )


def tolerance_status(x: Column | str, base: Column | str, tol: float = 0.05) -> Column:
    """Above, below or within an absolute band of ``tol`` around ``base``."""
    x, base = col(x), col(base)
    return (
        F.when(x > base + F.lit(tol), STATUS_ABOVE)
        .when(x < base - F.lit(tol), STATUS_BELOW)
        .otherwise(STATUS_WITHIN)
    )


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """Percent change against ``prev`` when it is positive, otherwise 0."""
    cur, prev = col(cur), col(prev)
    return F.when(prev > 0, (cur - prev) * 100.0 / prev).otherwise(F.lit(0.0))


def norm_key(c: Column | str) -> Column:
    """Text key compared without surrounding spaces and case."""
    return F.lower(F.trim(col(c)))


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an integer."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def format_date(d: Column | str) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(seconds) / 86400).cast("int"))


def is_decimal_number(text: Column | str) -> Column:
    """True when the text, trimmed of spaces, tabs and line breaks, is a decimal number."""
    return F.coalesce(F.btrim(col(text), F.lit(HEADER_TRIM)).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The number written in a cell, or NULL when it is not a decimal number."""
    t = F.btrim(col(text), F.lit(HEADER_TRIM))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def metric_label(sheet: Column | str, header: Column | str) -> Column:
    """``<sheet>_<header>`` with the header trimmed of spaces, tabs and line breaks."""
    return F.concat(col(sheet), F.lit("_"), F.btrim(col(header), F.lit(HEADER_TRIM)))


def season(d: Column | str) -> Column:
    m = F.month(col(d))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def join_sorted(values: Column | str, sep: str) -> Column:
    """Distinct values sorted and joined into one string (for small value sets)."""
    return F.array_join(F.array_sort(F.array_distinct(col(values))), sep)


def guarded_correlation(x: Column | str, y: Column | str) -> tuple[Column, Column, Column]:
    """(n_pairs, correlation, slope) aggregates over complete (x, y) pairs.

    Correlation is covariance over the product of sample deviations and the slope is
    covariance over the variance of x; both are NULL below two pairs or when a
    deviation is zero, instead of failing on a constant series.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    cov = F.covar_samp(xs, ys)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    vx = F.var_samp(xs)
    corr = F.when((n >= 2) & (sx != 0) & (sy != 0), cov / (sx * sy))
    slope = F.when((n >= 2) & (vx != 0), cov / vx)
    return n, corr, slope
