"""brewflow: order-stream analytics on Spark.

JSON coffee-shop orders arrive on a Kafka topic or Kinesis streams.  The
library decodes them against fixed schemas, prices them, archives them as
partitioned Parquet and keeps one-minute per-product amount statistics, both
as Structured Streaming jobs and as batch backfills over the same
DataFrame functions.
"""

__version__ = "0.1.0"
