"""Decoding rules on small hand-made messages (made up for the tests)."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st


from brewflow.functions.codec import encode_json, wire_columns
from brewflow.operators import decode as dec
from brewflow.schemas import PRICED_FIELDS, UNPRICED_FIELDS

PRICED = {"uuid": "order-1", "event_time": "2024-01-02 09:00:10", "name": "Test User",
          "address": "1 Test St\nTestville", "tel": "555-0100", "aba": "000000000",
          "bankaccount": "TEST0001", "creditcardinfo": "TEST CARD",
          "datereceived": "2023-12-30 09:00:10", "r_year": 2023, "r_month": 12, "r_day": 30,
          "product": "pour", "number": 3, "total_amount": 7.5}


def _decode_priced(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    return {r["i"]: r for r in dec.decode_priced(df, "value", keep=["i"]).collect()}


def test_priced_fields_and_truncation(spark):
    msgs = [json.dumps(PRICED), json.dumps({**PRICED, "total_amount": 5.0}),
            json.dumps({**PRICED, "total_amount": -7.5}),
            json.dumps({**PRICED, "total_amount": "20.00"}),
            json.dumps({**PRICED, "r_month": 1, "coupon": "X"}),
            json.dumps({**PRICED, "event_time": "2024-01-01 00:00:07.123956"}),
            json.dumps({k: v for k, v in PRICED.items() if k != "name"}),
            json.dumps({**PRICED, "product": 5, "number": "3"})]
    rows = _decode_priced(spark, msgs)
    assert rows[0]["total_amount"] == 7 and rows[0]["r_year"] == "2023"
    assert rows[0]["address"] == "1 Test St\nTestville"
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 2, 9, 0, 10)
    assert rows[1]["total_amount"] == 5
    assert rows[2]["total_amount"] == -7
    assert rows[3]["total_amount"] is None and rows[3]["uuid"] == "order-1"
    assert rows[4]["r_month"] == "1"
    assert rows[5]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 7, 123000)
    assert rows[6]["name"] is None and rows[6]["product"] == "pour"
    assert rows[7]["product"] is None and rows[7]["number"] is None
    assert rows[7]["total_amount"] == 7


@pytest.mark.parametrize("payload", ["", "   ", "{'uuid': 'x'}", '{"uuid": "x", "ev', "[1, 2]",
                                     None])
def test_bad_messages_decode_to_nulls(spark, payload):
    row = _decode_priced(spark, [payload])[0]
    assert all(row[f.name] is None for f in PRICED_FIELDS)


def test_unpriced_keeps_text_and_rejects_quoted_quantity(spark):
    base = {"myuuid": "o1", "event_time": "2024-01-02 09:00:10", "zipcode": "00001",
            "coffee": "latte", "num_ordered": 3, "device": {"os": "x"}, "city": "Zürich"}
    df = spark.createDataFrame([(json.dumps(base, ensure_ascii=False),),
                                (json.dumps({**base, "num_ordered": "3"}),),
                                (json.dumps({**base, "num_ordered": 3.5}),)], "data string")
    rows = dec.decode_unpriced(df, "data").collect()
    assert rows[0]["zipcode"] == "00001" and rows[0]["num_ordered"] == 3
    assert rows[0]["city"] == "Zürich"
    assert rows[1]["num_ordered"] is None and rows[2]["num_ordered"] is None


def test_quarantine_reasons(spark):
    payloads = ["", " \t\n", "not json", "[1]", json.dumps({"uuid": "a"}),
                json.dumps({**PRICED, "event_time": None}),
                json.dumps({**PRICED, "event_time": "02/01/2024"}),
                json.dumps({**PRICED, "event_time": 17}), json.dumps(PRICED)]
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, value string")
    got = {r["i"]: r["reason"] for r in dec.quarantine(df, PRICED_FIELDS, "value", ["i"]).collect()}
    assert got == {0: "empty", 1: "empty", 2: "malformed", 3: "malformed", 4: "no_event_time",
                   5: "no_event_time", 6: "no_event_time", 7: "no_event_time"}


@pytest.mark.parametrize("after", ["x", ",0", ",0] junk", ",0]", "]", " {}", ",1,0"])
def test_nothing_may_follow_the_object(spark, after):
    df = spark.createDataFrame([(json.dumps(PRICED) + after,), (json.dumps(PRICED) + " \n",)], "value string")
    assert [r["uuid"] for r in dec.decode_priced(df).collect()] == [None, PRICED["uuid"]]
    assert [r["reason"] for r in dec.quarantine(df, PRICED_FIELDS, "value", []).collect()] == ["malformed"]


def test_strict_decode(spark):
    good = spark.createDataFrame([(json.dumps(PRICED),)], "value string")
    assert dec.strict_decode(good, PRICED_FIELDS).collect() == \
        dec.decode_priced(good).collect()
    bad = spark.createDataFrame([(json.dumps(PRICED),), ("",)], "value string")
    with pytest.raises(Exception):
        dec.strict_decode(bad, PRICED_FIELDS).collect()


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=25, deadline=None)
@given(name=text, product=st.one_of(st.none(), text), number=st.one_of(st.none(), st.integers(0, 99)),
       seconds=st.integers(0, 86399), micros=st.integers(0, 999999))
def test_encode_decode_round_trip(spark, name, product, number, seconds, micros):
    when = dt.datetime(2024, 2, 29) + dt.timedelta(seconds=seconds, microseconds=micros)
    msg = {**PRICED, "name": name, "product": product, "number": number,
           "event_time": when.isoformat(sep=" ")}
    df = spark.createDataFrame([(json.dumps(msg, ensure_ascii=False),)], "value string")
    orders = dec.decode_priced(df)
    encoded = orders.select(encode_json(wire_columns(PRICED_FIELDS)).alias("value"))
    again = dec.decode_priced(encoded).collect()[0].asDict()
    first = orders.collect()[0].asDict()
    assert again.pop("event_time") == first.pop("event_time").replace(microsecond=0)
    assert again == first


def test_unpriced_round_trip_keeps_zeros(spark):
    msg = {"myuuid": "o1", "event_time": "2024-01-02 09:00:10.5", "zipcode": "00001",
           "num_ordered": 2, "ip": None}
    df = spark.createDataFrame([(json.dumps(msg),)], "data string")
    orders = dec.decode_unpriced(df, "data")
    out = orders.select(encode_json(wire_columns(UNPRICED_FIELDS)).alias("j")).collect()[0]["j"]
    obj = json.loads(out)
    assert list(obj) == [f.name for f in UNPRICED_FIELDS]
    assert obj["zipcode"] == "00001" and obj["num_ordered"] == 2 and obj["ip"] is None
    assert obj["event_time"] == "2024-01-02 09:00:10"


def test_only_one_whole_object_is_an_order(spark):
    good = json.dumps(PRICED)
    rows = _decode_priced(spark, [good, good + " trailing", good + good, good + "],[5", good[:-1] + ', "product": "latte"}', " " + good + "\n"])
    assert [rows[i]["product"] for i in range(6)] == ["pour", None, None, None, "latte", "pour"]
    bad = spark.createDataFrame([(0, good), (1, good + " trailing"), (2, good + good)], "i int, value string")
    assert {r["i"]: r["reason"] for r in dec.quarantine(bad, PRICED_FIELDS, "value", ["i"]).collect()} == {
        1: "malformed", 2: "malformed"}


def test_strict_decoding_fails_even_if_only_counted(spark):
    bad = spark.createDataFrame([("{",)], "value string")
    with pytest.raises(Exception, match="bad order message"):
        dec.strict_decode(bad, PRICED_FIELDS).count()


def test_fractional_date_parts_survive_encoding(spark):
    message = spark.createDataFrame([(json.dumps({**PRICED, "r_year": 2024.5}),)], "value string")
    sent = dec.decode_priced(message, "value").select(encode_json(wire_columns(PRICED_FIELDS)).alias("j")).first().j
    assert json.loads(sent)["r_year"] == 2024.5 and json.loads(sent)["r_month"] == 12
