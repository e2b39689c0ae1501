"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new table in the shared working folder, and read from there.

    What follows survives lost executors, reads only the columns that it needs and knows the table's size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
