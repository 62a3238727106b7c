"""Column helpers shared by the corpus jobs: local bindings, running totals and match positions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running totals are summed in blocks of this many values, so that long arrays stay cheap.
TOTAL_BLOCK = 256

# Words are runs without a blank, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column) -> Column:
    """The sum of an integer array; 0 when it is empty."""
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """For each element of an integer array, the sum up to and including it."""
    size = F.lit(TOTAL_BLOCK)

    def from_blocks(blocks: Column) -> Column:
        return bind(
            F.transform(blocks, total),
            lambda sums: F.flatten(
                F.transform(
                    blocks,
                    lambda block, b: bind(
                        total(F.slice(sums, F.lit(1), b)),
                        lambda before: F.transform(
                            block, lambda _, i: before + total(F.slice(block, F.lit(1), i + 1))
                        ),
                    ),
                )
            ),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), size)
    return from_blocks(F.transform(starts, lambda s: F.slice(values, s, size)))


def regex_spans(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match as struct(start, end, match).

    Positions count code points and `end` is exclusive. The pattern must not match the
    empty string. The matches come from one scan and the gaps between them from another.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def place(found: Column) -> Column:
        steps = F.zip_with(
            F.transform(found, F.length), gaps, lambda n, gap: F.coalesce(n, F.lit(0)) + gap
        )
        return bind(
            running_totals(steps),
            lambda ends: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    m.alias("match"),
                ),
            ),
        )

    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    return bind(matches, lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, comma-joined in the order given."""
    names = F.lit(list(kinds))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def map_by_id(
    rows: DataFrame, work: Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str
) -> DataFrame:
    """`mapInPandas` that returns doc_id, exactly as it was, and `columns`.

    Ids travel as text: pandas would turn all numbers of a batch with a null id into floats.
    """
    kind = rows.schema["doc_id"].dataType
    named = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    return named.mapInPandas(work, f"doc_id string, {columns}").withColumn("doc_id", F.col("doc_id").cast(kind))
