"""A key for each row, for tables whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.session import scratch_path


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called that."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a different whole number for each row, and that column's name.

    The rows are written and read again, because numbers given on the fly could
    change whenever Spark computes a part once more.
    """
    path, row = scratch_path(docs.sparkSession, "keyed-rows"), free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row
