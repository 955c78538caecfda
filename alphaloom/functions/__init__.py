"""Reusable column expressions built from Spark's JVM-side functions."""

from alphaloom.functions.columns import (
    annual_return,
    clean_double,
    fixed_signal,
    normalize_symbol,
    parse_bar_date,
    pearson,
    regime_signal,
    strip_ws,
)

__all__ = [
    "annual_return",
    "clean_double",
    "fixed_signal",
    "normalize_symbol",
    "parse_bar_date",
    "pearson",
    "regime_signal",
    "strip_ws",
]
