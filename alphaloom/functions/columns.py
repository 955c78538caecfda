"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alphaloom.schema import BEAR_THRESHOLD, BULL_THRESHOLD, EPS, PERIODS_PER_YEAR

# Strict ISO day text: four-digit year from 0001 on, two-digit month and day, nothing else.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# White space stripped from both ends of ticker text: blank, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks).

    ``btrim`` over a character set runs several times faster than a regular
    expression on every line.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def normalize_symbol(col: Column | str) -> Column:
    """Ticker text as requested -> canonical ticker: trimmed and upper-cased.

    Class suffixes such as ``.B`` are kept.
    """
    return F.upper(strip_ws(col))


def parse_bar_date(col: Column | str) -> Column:
    """Parse delivered date text strictly as ``yyyy-MM-dd`` naming a real day.

    Anything else (slashes, day-first, padding, empty text, 2019-02-30) gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # A cast is many times faster than parsing by a format, and the pattern leaves it no choice.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def clean_double(col: Column | str) -> Column:
    """Turn NaN into NULL so that comparisons such as ``NaN > 0`` cannot fire."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def regime_signal(
    prob: Column | str = "prob",
    regime: Column | str = "market_regime",
    bull: float | Column = BULL_THRESHOLD,
    bear: float | Column = BEAR_THRESHOLD,
) -> Column:
    """Long (1) when the probability is strictly above the regime's threshold, else flat (0)."""
    p = clean_double(prob)
    r = F.col(regime) if isinstance(regime, str) else regime
    threshold = F.when(r == 1, F.lit(bull) if not isinstance(bull, Column) else bull).otherwise(
        F.lit(bear) if not isinstance(bear, Column) else bear
    )
    return F.when(p > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def fixed_signal(prob: Column | str = "prob", threshold: float = 0.5) -> Column:
    """Long (1) when the probability is strictly above one fixed threshold, else flat (0)."""
    return F.when(clean_double(prob) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation aggregate that is NULL (not an error) for a constant column.

    Spark's ``corr`` divides by zero under ANSI mode when a column is constant;
    here the ratio is taken only when both sample deviations are positive.
    """
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    sa = F.stddev_samp(ca)
    sb = F.stddev_samp(cb)
    return F.when((sa > 0) & (sb > 0), F.try_divide(F.covar_samp(ca, cb), sa * sb))


def self_correlation(a: Column | str) -> Column:
    """Correlation of a column with itself: 1.0, or NULL when it is constant."""
    ca = F.col(a) if isinstance(a, str) else a
    return F.when(F.stddev_samp(ca) > 0, F.lit(1.0))


def annual_return(final: Column, rows: Column, periods: int = PERIODS_PER_YEAR) -> Column:
    """``final ** (periods / rows) - 1``; NULL when final equity is not positive."""
    return F.when(final > 0, F.pow(final, F.lit(float(periods)) / rows) - 1)


def sharpe(mean: Column, std: Column, periods: int = PERIODS_PER_YEAR, eps: float = EPS) -> Column:
    """Annualised ratio ``mean / (std + eps) * sqrt(periods)``."""
    return mean / (std + F.lit(eps)) * F.lit(float(periods) ** 0.5)
