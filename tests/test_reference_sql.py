"""Each job against its DuckDB reference statement over the recorded tables."""

import pytest

import oracle
from brewflow.plans import archive, operations, orders, sharing, stats, watermark_delays

CASES = [
    (operations, "kafka_source"), (orders, "decode_priced_orders"),
    (orders, "decode_unpriced_orders"), (orders, "quarantine_priced_messages"),
    (orders, "quarantine_unpriced_records"), (orders, "quarantine_summary"),
    (orders, "repeated_deliveries"),
    (orders, "enrich_orders"), (orders, "line_totals"), (orders, "price_orders"),
    (orders, "verify_supplied_totals"), (orders, "event_date_parts"),
    (orders, "window_assignment"), (stats, "window_stats_priced"),
    (stats, "window_stats_unpriced"), (stats, "daily_product_stats"),
    (stats, "late_order_audit"), (stats, "late_order_minutes"),
    (stats, "unpriced_late_order_audit"),
    (stats, "kinesis_priced_window_stats"), (stats, "daily_revenue_by_currency"),
    (archive, "archive_priced_orders"), (archive, "archive_enriched_orders"),
    (archive, "write_priced_window_stats"), (archive, "write_unpriced_window_stats"),
    (archive, "archive_partition_sizes"), (archive, "kafka_priced_backfill"),
    (archive, "kinesis_priced_backfill"), (archive, "kinesis_unpriced_backfill"),
    (operations, "checkpoint_status"), (operations, "kafka_consumer_lag"),
    (operations, "kafka_resume_backlog"), (operations, "kinesis_shard_order"),
    (operations, "commit_partitions"), (operations, "kinesis_source"),
    (operations, "files_after_marker"), (sharing, "unified_orders"),
    (sharing, "schema_drift_report"), (watermark_delays, "watermark_delay_choice"),
]


def _check(spark, tables, module, name):
    got = oracle.rows_of_spark(getattr(module, name)(spark, tables))
    want = oracle.rows_of_sql(oracle.duck(tables), getattr(module, name.upper() + "_SQL"))
    assert not oracle.diff(got, want), oracle.diff(got, want)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sf001(spark, sf001, module, name):
    _check(spark, sf001, module, name)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_odd(spark, odd, module, name):
    _check(spark, odd, module, name)
