"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from tickerflow.functions.columns import (
    LABELS,
    as_double,
    as_long,
    clean_ticker,
    finite,
    implied_label,
    label_code,
    normalise_label,
    parse_compact_time,
    parse_iso_date,
    round_decimal,
    site_of,
    title_of,
    utc_date,
    utc_instant,
)

__all__ = [
    "LABELS",
    "as_double",
    "as_long",
    "clean_ticker",
    "finite",
    "implied_label",
    "label_code",
    "normalise_label",
    "parse_compact_time",
    "parse_iso_date",
    "round_decimal",
    "site_of",
    "title_of",
    "utc_date",
    "utc_instant",
]
