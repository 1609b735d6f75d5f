"""An archive that goes on with a new field, over made-up orders."""

import json

from brewflow.plans import new_fields
from brewflow.sinks.datasets import read_enriched_archive


def test_old_and_new_files_read_together(spark, tmp_path):
    # Made-up orders for the test; some devices are of the wrong type.
    devices = [{"os": "kiosk", "v": 7}, {"os": 3, "v": "7"}, "kiosk", None, {"v": 2.5}, [1], {"os": " ", "v": -1}]
    rows = [(json.dumps({"myuuid": str(i), "event_time": "2024-03-01 10:00:00", "device": d}),)
            for i, d in enumerate(devices)]
    records, path = spark.createDataFrame(rows + [("not json",)], "data string"), str(tmp_path / "archive")
    new_fields.append_orders(records, path, ())
    before = sorted(read_enriched_archive(spark, path).collect(), key=str)
    new_fields.append_orders(records, path, new_fields.DEVICE)
    found = [(r.myuuid, r.device_os, r.device_v) for r in new_fields.read_archive(spark, path, new_fields.DEVICE)
             .filter("device_os is not null or device_v is not null").collect()]
    assert sorted(found) == [("0", "kiosk", 7), ("6", " ", -1)]
    assert sorted(read_enriched_archive(spark, path).collect(), key=str) == sorted(before * 2, key=str)
