"""Intermediate tables in the shared folder, so that lost executors cost no earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
