"""Scalar column expressions: ticker cleaning, lenient numbers, labels, URLs, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The five sentiment bands of the news feed, from most negative to most positive.
# A label's position in this list is its ordinal code (0 to 4).
LABELS = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish"]

# Upper bounds of the bands: <= -0.35, <= -0.15, < 0.15, < 0.35, else Bullish.
BEARISH_MAX = -0.35
SOMEWHAT_BEARISH_MAX = -0.15
NEUTRAL_BELOW = 0.15
SOMEWHAT_BULLISH_BELOW = 0.35


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ticker(c: Column | str) -> Column:
    """Trim and upper-case a ticker; an empty result becomes NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def finite(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL. Spark orders NaN above every number,
    so this must run before any comparison or aggregate."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def as_double(c: Column | str) -> Column:
    """Lenient text-to-number: None, empty, nan, inf and garbage give NULL."""
    return finite(_col(c).try_cast("double"))


def as_long(c: Column | str) -> Column:
    """Lenient text-to-integer; a whole number written with a fraction part is accepted."""
    c = _col(c)
    return F.coalesce(c.try_cast("bigint"), as_double(c).try_cast("bigint"))


def round_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text or number rounded half away from zero to `scale` places, as DECIMAL(precision, scale).

    Text goes through an exact decimal first, so no binary rounding sneaks in.
    """
    exact = _col(c).try_cast(DecimalType(38, 12))
    return F.round(exact, scale).try_cast(DecimalType(precision, scale))


def parse_compact_time(c: Column | str) -> Column:
    """Feed time stamps `yyyyMMddTHHmmss`, or `yyyyMMddTHHmm` with seconds 0."""
    c = _col(c)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyyMMdd'T'HHmmss")),
        F.try_to_timestamp(c, F.lit("yyyyMMdd'T'HHmm")),
    )


def parse_iso_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` text to DATE; None, empty, 0000-00-00 and garbage give NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def utc_date(c: Column | str) -> Column:
    """Calendar day of an instant. Jobs pin the session time zone to UTC."""
    return F.to_date(_col(c))


def utc_instant(value) -> Column:
    """A literal instant from text like `2023-07-01` or `2023-07-01 00:00:00` (UTC)."""
    return F.lit(str(value)).cast("timestamp")


def site_of(url: Column | str) -> Column:
    """Text between the `http://` or `https://` scheme and the next slash; empty if none."""
    return F.regexp_extract(_col(url), r"^https?://([^/]*)", 1)


def title_of(url: Column | str) -> Column:
    """Last URL path segment (query string included) with hyphens read as spaces."""
    return F.regexp_replace(F.substring_index(_col(url), "/", -1), "-", " ")


def implied_label(score: Column | str) -> Column:
    """The five-band label a sentiment score implies; NULL for a NULL score."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s <= BEARISH_MAX, F.lit(LABELS[0]))
        .when(s <= SOMEWHAT_BEARISH_MAX, F.lit(LABELS[1]))
        .when(s < NEUTRAL_BELOW, F.lit(LABELS[2]))
        .when(s < SOMEWHAT_BULLISH_BELOW, F.lit(LABELS[3]))
        .otherwise(F.lit(LABELS[4]))
    )


def normalise_label(label: Column | str, every_underscore: bool = False) -> Column:
    """Spell `Somewhat_Bullish` and `Somewhat_Bearish` with a hyphen.

    With `every_underscore`, every underscore reads as a hyphen.
    """
    c = _col(label)
    if every_underscore:
        return F.translate(c, "_", "-")
    return (
        F.when(c == "Somewhat_Bullish", F.lit("Somewhat-Bullish"))
        .when(c == "Somewhat_Bearish", F.lit("Somewhat-Bearish"))
        .otherwise(c)
    )


def label_code(label: Column | str) -> Column:
    """Ordinal code 0 (Bearish) to 4 (Bullish); unknown or NULL labels give NULL."""
    pos = F.array_position(F.array(*[F.lit(x) for x in LABELS]), _col(label))
    return (F.nullif(pos, F.lit(0)) - 1).cast("int")
