"""Readers for the order feeds: recorded tables, Kafka, Kinesis and files."""
