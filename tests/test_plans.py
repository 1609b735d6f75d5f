"""The physical plans keep the properties the jobs rely on at scale."""

from brewflow.operators.decode import quarantine
from brewflow.plans import archive, operations, orders, stats
from brewflow.schemas import PRICED_FIELDS
from brewflow.sources.tables import topic_messages


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_stats_read_one_column_and_parse_once(spark, sf001, capsys):
    plan = _plan(stats.window_stats_priced(spark, sf001), capsys)
    assert "ReadSchema: struct<value:binary>" in plan
    assert plan.count("parseJson") == 1
    assert "partial_stddev_pop" in plan            # map-side combine before the shuffle


def test_unpriced_stats_push_the_stream_filter(spark, sf001, capsys):
    plan = _plan(stats.window_stats_unpriced(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(stream_name), EqualTo(stream_name,coffee-unpriced-stream)]" \
        in plan
    assert plan.count("parseJson") == 1


def test_supplied_total_check_parses_once(spark, sf001, capsys):
    assert _plan(orders.verify_supplied_totals(spark, sf001), capsys).count("parseJson") == 1


def test_resume_join_is_broadcast(spark, sf001, capsys):
    plan = _plan(operations.kafka_resume_backlog(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_archive_sizes_aggregate_partially(spark, sf001, capsys):
    plan = _plan(archive.archive_partition_sizes(spark, sf001), capsys)
    assert plan.count("partial_count") == 2


def test_quarantine_parses_once(spark, sf001, capsys):
    bad = quarantine(topic_messages(spark, sf001), PRICED_FIELDS, "value", ["partition", "offset"])
    plan = _plan(bad, capsys)
    assert plan.count("parseJson") == 1
