"""Key-value item exports: records whose every value is text, migrated to typed tables.

Older stores kept one item per key with every attribute written as a string
(numbers as text, `nan` for a gap, dates with a time part) and spelt some
attribute names differently. Items land as JSON lines; parsing each line to a
`map<string, string>` accepts any attribute set, and the import takes every
typed column from the first of its known attribute names that is present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tickerflow.functions import as_double, as_long

ITEM_TYPE = MapType(StringType(), StringType())

# Attribute names a price item may use for each bar column, tried in this order.
PRICE_ITEM_NAMES = {
    "stock": ["Stock", "stock"],
    "date": ["Date", "date"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "adj_close": ["adj_close", "adjusted_close"],
    "volume": ["volume"],
    "dividend": ["dividend", "dividend_amount"],
    "split": ["split", "split_coefficient"],
}
PRICE_NUMBERS = ["open", "high", "low", "close", "adj_close", "dividend", "split"]


def parse_item_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """One `item` map per JSON object line; lines that are not JSON objects are dropped."""
    return lines.select(F.from_json(F.col(col), ITEM_TYPE).alias("item")).where(F.col("item").isNotNull())


def item_field(names: Sequence[str], item: str = "item") -> Column:
    """The value of the first attribute name present in the item."""
    return F.coalesce(*[F.col(item).getItem(n) for n in names])


def item_date(c: Column) -> Column:
    """`yyyy-MM-dd` with or without a time part to DATE; anything else gives NULL."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def price_item_rows(items: DataFrame) -> DataFrame:
    """Bar rows from price items, every value converted leniently; repeated keys are kept."""

    def field(name: str) -> Column:
        return item_field(PRICE_ITEM_NAMES[name])

    return items.select(
        field("stock").alias("stock"),
        item_date(field("date")).alias("date"),
        *[as_double(field(c)).alias(c) for c in PRICE_NUMBERS[:5]],
        as_long(field("volume")).alias("volume"),
        *[as_double(field(c)).alias(c) for c in PRICE_NUMBERS[5:]],
    )
