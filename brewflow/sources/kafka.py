"""Kafka topic reader options, and a reader for the topic.

Spark's built-in ``kafka`` source (package ``spark-sql-kafka-0-10``) does the
reading; this module builds its options.  A broker list whose port is
exactly 9098 is an IAM-authenticated MSK endpoint and gets the SASL_SSL
options of the ``aws-msk-iam-auth`` library, which must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONSUMER_GROUP_PREFIX = "source-group"
IAM_PORT = 9098

# Client options for IAM-authenticated brokers.
IAM_OPTIONS = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "AWS_MSK_IAM",
    "kafka.sasl.jaas.config": "software.amazon.msk.auth.iam.IAMLoginModule required;",
    "kafka.sasl.client.callback.handler.class":
        "software.amazon.msk.auth.iam.IAMClientCallbackHandler",
}


def broker_ports(bootstrap_servers: str) -> list[int | None]:
    """The port of each ``host:port`` entry of a broker list."""
    ports = []
    for entry in bootstrap_servers.split(","):
        entry = entry.strip()
        host, sep, port = entry.rpartition(":")
        ports.append(int(port) if sep and port.isdigit() else None)
    return ports


def needs_iam(bootstrap_servers: str, override: bool | None = None) -> bool:
    """IAM auth when every broker listens on port 9098 exactly (unless overridden)."""
    if override is not None:
        return override
    ports = broker_ports(bootstrap_servers)
    return bool(ports) and all(p == IAM_PORT for p in ports)


def source_options(topic: str, bootstrap_servers: str, starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None,
                   iam: bool | None = None, extra: dict | None = None) -> dict:
    """Options of Spark's Kafka source for the order topic."""
    opts = {
        "subscribe": topic,
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": CONSUMER_GROUP_PREFIX,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if needs_iam(bootstrap_servers, iam):
        opts.update(IAM_OPTIONS)
    for k, v in (extra or {}).items():
        # Consumer properties have dots in their names and take the prefix 'kafka.';
        # options of the source itself, such as minPartitions, have none.
        opts[f"kafka.{k}" if "." in k and not k.startswith("kafka.") else k] = v
    return opts


def sink_options(topic: str, bootstrap_servers: str, iam: bool | None = None) -> dict:
    opts = {"topic": topic, "kafka.bootstrap.servers": bootstrap_servers}
    if needs_iam(bootstrap_servers, iam):
        opts.update(IAM_OPTIONS)
    return opts


def read_kafka(spark: SparkSession, topic: str, bootstrap_servers: str,
               stream: bool = True, **kwargs) -> DataFrame:
    """The topic's records (key, value, topic, partition, offset, timestamp,
    timestampType) as a streaming or batch DataFrame."""
    opts = source_options(topic, bootstrap_servers, **kwargs)
    reader = spark.readStream if stream else spark.read
    if not stream:
        opts.pop("maxOffsetsPerTrigger", None)
        opts.pop("groupIdPrefix", None)
    return reader.format("kafka").options(**opts).load()
