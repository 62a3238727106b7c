"""Trailing row frames that yield a value only when the frame is full.

Spark returns partial frames at the start of a series; the jobs here want NULL
until the frame holds `n` rows whose values are all present, which is exactly
`count(x) over frame = n`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tickerflow.functions import finite


def by_stock(order: Sequence[str | Column] = ("date",), key: str = "stock") -> WindowSpec:
    """Each stock's series in time order."""
    return Window.partitionBy(key).orderBy(*order)


def full_frame(
    agg: Callable[[Column], Column], col: str | Column, window: WindowSpec, n: int
) -> Column:
    """`agg` over the current row and the n-1 before it, NULL unless all n are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    frame = window.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def previous_full_frame(
    agg: Callable[[Column], Column], col: str | Column, window: WindowSpec, n: int
) -> Column:
    """`agg` over the n rows before the current one, NULL unless all n are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    frame = window.rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def carry_forward(col: str | Column, window: WindowSpec) -> Column:
    """Last non-null value up to and including the current row."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last(c, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose listed columns all hold a value; NaN and infinities count as missing."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    present = [(finite(c) if c in floating else F.col(c)).isNotNull() for c in columns]
    return df.where(reduce(and_, present)) if present else df


def materialize(df):
    """Compute `df` once into the shared checkpoint folder and continue from the stored copy.

    Used where several aggregates read the same expensive rows: they then read
    the checkpoint instead of recomputing the plan, and a lost executor costs
    a re-read, not a recomputation from the landed tables.
    """
    from tickerflow.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_trailing_stats(
    df: DataFrame,
    col: str,
    window: WindowSpec,
    means: dict[str, int],
    extremes: dict[str, int],
) -> DataFrame:
    """Adds full-frame trailing means, highs and lows of `col`, in time linear in the frame widths' logs.

    `means` maps an output name to a row count n; `extremes` maps a suffix to
    n and yields `high_<suffix>` and `low_<suffix>`. Each value is NULL unless
    the current row and the n-1 before it all hold a value, exactly like
    `full_frame`.

    A sliding frame re-aggregates its whole width for every row, so wide
    frames cost rows times width. Here a mean is the difference of two running
    sums, and the non-null guard the difference of two running counts. A high
    or low over n rows is the larger (smaller) of two overlapping blocks of 2^k
    rows, where 2^k <= n, and the 2^k-row blocks are built by doubling from lags.
    Every step keeps the one partitioning and sort of `window`.
    """
    x = F.col(col)
    grow = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.select("*", F.sum(x).over(grow).alias("_run_sum"), F.count(x).over(grow).alias("_run_n"))

    def block(n: int) -> int:
        return 1 << (n.bit_length() - 1)

    top = max((block(n) for n in extremes.values()), default=1)
    out = out.withColumns({"_hi_1": x, "_lo_1": x})
    size = 1
    while size < top:
        nxt = size * 2
        out = out.withColumns({
            f"_hi_{nxt}": F.greatest(F.col(f"_hi_{size}"), F.lag(f"_hi_{size}", size).over(window)),
            f"_lo_{nxt}": F.least(F.col(f"_lo_{size}"), F.lag(f"_lo_{size}", size).over(window)),
        })
        size = nxt

    def full(n: int) -> Column:
        return F.col("_run_n") - F.coalesce(F.lag("_run_n", n).over(window), F.lit(0)) == n

    cols = {}
    for name, n in means.items():
        total = F.col("_run_sum") - F.coalesce(F.lag("_run_sum", n).over(window), F.lit(0.0))
        cols[name] = F.when(full(n), total / n)
    for name, n in extremes.items():
        k = block(n)
        cols[f"high_{name}"] = F.when(
            full(n), F.greatest(F.col(f"_hi_{k}"), F.lag(f"_hi_{k}", n - k).over(window))
        )
        cols[f"low_{name}"] = F.when(
            full(n), F.least(F.col(f"_lo_{k}"), F.lag(f"_lo_{k}", n - k).over(window))
        )
    scratch = ["_run_sum", "_run_n"] + [c for c in out.columns if c.startswith(("_hi_", "_lo_"))]
    return out.withColumns(cols).drop(*scratch)
