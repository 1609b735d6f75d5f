"""A folder of JSON-lines files as the message stream.

Each line is one message.  Spark's file source tracks which files each
micro-batch consumed in the query checkpoint, so a folder that producers
append files to can stand in for the broker (and a backlog of files can be
drained after an outage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    stream: bool = True) -> DataFrame:
    """Messages as a ``value`` text column, one per line."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("wholetext", "false")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value")
