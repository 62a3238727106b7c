"""Tables that a corpus job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerflow.session import new_store_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` below the shared checkpoint folder and read them back.

    The table outlives the executors that wrote it, cuts the lineage and gives Spark the
    true size of what follows.
    """
    spark = rows.sparkSession
    path = new_store_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
