"""What is shared outside the order jobs.  Messages, mails and card numbers are made up."""

import os

from pyspark.sql import functions as F

from brewflow.plans.sharing import SHARED_COLUMNS, sent_fields, shareable_enriched_archive
from brewflow.schemas import Field


def test_field_report_counts_types_and_absent_fields(spark):
    rows = ['{"a": 1, "b": null, "a": "x"}', '{"a": 2.5, "c": {"d": [1]}, "e": [1], "f": true}',
            '{"a": 1, "a": 2, "b": ""}', '{} {}', '[1]', '', None, '{"a": ']
    df = spark.createDataFrame([(None if r is None else r.encode(), i) for i, r in enumerate(rows)], "value binary, at int")
    got = {(r.field, r.json_type): (r.declared, r.messages, r.first_seen, r.last_seen)
           for r in sent_fields(df, "value", "at", [Field("a", "text"), Field("b", "text")]).collect()}
    assert got == {("a", "number"): (True, 3, 0, 2), ("a", "string"): (True, 1, 0, 0),
                   ("b", "null"): (True, 1, 0, 0), ("b", "missing"): (True, 1, 1, 1),
                   ("b", "string"): (True, 1, 2, 2), ("c", "object"): (False, 1, 1, 1),
                   ("e", "array"): (False, 1, 1, 1), ("f", "boolean"): (False, 1, 1, 1)}


def test_shared_archive_has_stable_tokens_and_no_personal_data(spark, sf0001, tmp_path):
    from brewflow.plans.archive import archive_enriched_orders

    first = shareable_enriched_archive(spark, sf0001, b"one", str(tmp_path / "first"))
    again = shareable_enriched_archive(spark, sf0001, b"one", str(tmp_path / "again"))
    other = shareable_enriched_archive(spark, sf0001, b"two", str(tmp_path / "other"))
    source = archive_enriched_orders(spark, sf0001, str(tmp_path / "archive"))
    tokens = [{r.customer_token for r in df.select("customer_token").distinct().collect()} - {None}
              for df in (first, again, other)]
    assert tokens[0] == tokens[1] and not tokens[0] & tokens[2]
    assert len(tokens[0]) == source.select("email").filter("email IS NOT NULL").distinct().count()
    assert first.filter("card_token IS NULL").count() == source.filter("ccnum IS NULL").count()
    same = [*SHARED_COLUMNS, "r_year", "r_month", "r_day", "r_hour"]
    assert first.select(same).exceptAll(source.select(same)).isEmpty() and first.count() == source.count()
    stored = spark.read.parquet(str(tmp_path / "first")).columns
    assert sorted(stored) == sorted([*same, "customer_token", "card_token"])
