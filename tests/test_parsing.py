"""Message, time and money parsing on hand-made rows, including malformed ones."""

import json
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from txnwatch.functions.parsing import (
    as_text,
    hour_of_day,
    is_json_document,
    is_json_object,
    parse_money_text,
    parse_timestamp,
    parse_transaction,
    to_money,
)
from txnwatch.plans.messages import message_reasons, parsed_fields
from txnwatch.sources.topic import topic_scan
from txnwatch.plans.messages import topic_of


def _typed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["t"] for r in df.select(parse_transaction("v").alias("t")).collect()]


def test_decimal_amounts_round_half_up_and_reject_bad_values(spark):
    rows = _typed(spark, ['{"Amount": 1.50}', '{"Amount": "12.50"}', '{"Amount": 1.005}', '{"Amount": "x", "Merchant": "M"}',
                          '{"Amount": 1e20, "Merchant": "M"}', '{"amount": 3}', '{"Amount": 1234567890123456.0}'])
    amounts = [r["Amount"] if r else None for r in rows]
    assert amounts == [Decimal("1.50"), Decimal("12.50"), Decimal("1.01"), None, None, None,
                       Decimal("1234567890123456.00")]
    assert rows[3]["Merchant"] == "M" and rows[4]["Merchant"] == "M"


def test_anything_but_one_object_gives_null_fields(spark):
    rows = _typed(spark, ['[{"Amount": 1}]', '{"Amount": 1', "", "null", "42", '{"Amount": 1} junk',
                          "{'Amount': 2}", '{"transaction": "hello"}'])
    assert all(r is None for r in rows[:7])
    assert rows[7] is not None and all(rows[7][f] is None for f in rows[7].__fields__)


def test_text_is_kept_exactly(spark):
    # Made-up values with spaces, an apostrophe and decomposed Unicode.
    value = json.dumps({"Merchant": "  Merchant A ", "Location": "Qu'anet", "TransactionType": "Café"})
    row = _typed(spark, [value])[0]
    assert row["Merchant"] == "  Merchant A " and row["Location"] == "Qu'anet" and row["TransactionType"] == "Café"


def test_bare_nan_keeps_other_fields_but_is_not_standard_json(spark):
    df = spark.createDataFrame([('{"Amount": NaN, "Merchant": "M"}',)], "v string")
    row = df.select(parse_transaction("v").alias("t"), is_json_document("v", strict=True).alias("strict"),
                    is_json_object("v").alias("lenient")).first()
    assert row["t"]["Amount"] is None and row["t"]["Merchant"] == "M"
    assert row["strict"] is False and row["lenient"] is True


def test_invalid_utf8_is_not_text(spark):
    df = spark.createDataFrame([(bytearray(b'{"Merchant": "\xff"}'),), (bytearray(b'{"Merchant": "ok"}'),)], "b binary")
    texts = [r[0] for r in df.select(as_text("b")).collect()]
    assert texts == [None, '{"Merchant": "ok"}']


@pytest.mark.parametrize(
    "text,expected",
    [
        ("13-01-2023 08:00", "2023-01-13 08:00:00"),
        ("29-02-2024 23:59", "2024-02-29 23:59:00"),
        ("31-02-2023 08:00", None),
        ("30-02-2024 10:00", None),
        ("2024-03-05T10:22:00", None),
        ("1-01-2024 10:00", None),
        ("01-01-2024 24:00", None),
        (" 01-01-2024 10:00", None),
        ("", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_time_text_is_read_strictly(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_timestamp("t").alias("ts"), hour_of_day("t").alias("h")).first()
    got = None if row["ts"] is None else row["ts"].strftime("%Y-%m-%d %H:%M:%S")
    assert got == expected
    assert row["h"] == (None if expected is None else int(expected[11:13]))


def test_money_conversion(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (0.0,), (float("nan"),), (None,), (1e20,), (87.87,)], "a double")
    got = [r[0] for r in df.select(to_money("a")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.68"), Decimal("0.00"), None, None, None, Decimal("87.87")]
    text = spark.createDataFrame([("1,234.567",), ("x",), ("",), ("12",)], "s string")
    assert [r[0] for r in text.select(parse_money_text("s")).collect()] == [Decimal("1234.57"), None, None, Decimal("12.00")]


def _python_reason(raw):
    """Brute-force classification with Python's standard JSON parser."""
    fields = ["Timestamp", "TransactionID", "AccountID", "Amount", "Merchant", "TransactionType", "Location"]
    if raw is None:
        return "not_json"
    try:
        text = bytes(raw).decode("utf-8")
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if not any(k in obj for k in fields):
        return "no_fields"
    amount = obj.get("Amount")
    if amount is None:
        return "missing_amount"
    try:
        value = Decimal(str(amount)) if isinstance(amount, (int, float, str)) and not isinstance(amount, bool) else None
    except Exception:
        value = None
    if value is None or not value.is_finite() or abs(value) >= Decimal(10) ** 16:
        return "bad_amount"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_reasons_match_python_json(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = duckdb.connect().execute(f"SELECT value FROM '{folder}/txn_topic.parquet'").fetchall()
    expected = Counter(_python_reason(r[0]) for r in raw)
    got = Counter(r["reason"] for r in message_reasons(topic_scan(spark, topic_of(folder))).collect())
    assert got == expected


def test_typed_parse_keeps_every_message(spark, sf001):
    messages = topic_scan(spark, topic_of(sf001))
    parsed = parsed_fields(messages, typed=True)
    assert parsed.count() == messages.count()
    assert parsed.select("topic", "partition", "offset").distinct().count() == messages.count()


def test_text_parse_reads_numbers_back(spark):
    df = spark.createDataFrame([('{"Amount": 1.50}',), ('{"Amount": "x"}',), ('{"Amount": NaN}',), (r'{"Amount": "\"NaN\""}',)], "v string")
    from txnwatch.functions.parsing import text_field

    got = [r[0] for r in df.select(text_field(parse_transaction("v", typed=False), "Amount", F.col("v"))).collect()]
    assert float(got[0]) == 1.5 and got[1:] == ["x", "NaN", '"NaN"']


def test_encode_json_keeps_nulls(spark):
    from txnwatch.sinks.topic import message_values

    df = spark.createDataFrame([("a", None, float("nan"))], "Merchant string, Location string, Amount double")
    value = message_values(df, ["Merchant", "Location", "Amount"]).select(F.col("value").cast("string")).first()[0]
    assert json.loads(value) == {"Merchant": "a", "Location": None, "Amount": None}


def _python_status(raw):
    """Brute-force scoring status with Python's JSON parser (NaN accepted, as a number)."""
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError, TypeError):
        return "unparsed"
    if not isinstance(obj, dict):
        return "unparsed"
    amount = obj.get("Amount")
    if isinstance(amount, bool) or amount is None:
        return "no_amount"
    if isinstance(amount, str):
        if amount != amount.strip():
            return "no_amount"
        amount = amount.replace(",", "")
    elif not isinstance(amount, (int, float)):
        return "no_amount"
    try:
        value = Decimal(str(amount))
    except Exception:
        return "no_amount"
    if not value.is_finite() or abs(value.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) >= Decimal(10) ** 16:
        return "no_amount"
    return "ok"


def test_typed_amounts_match_python_decimal(spark, sf001):
    from txnwatch.plans.messages import parse_messages_typed

    raw = duckdb.connect().execute(
        f"SELECT partition, \"offset\", value FROM '{sf001}/txn_topic.parquet'").fetchall()
    expected = {}
    for part, off, value in raw:
        if _python_status(value) == "ok":
            amount = json.loads(bytes(value).decode("utf-8"))["Amount"]
            text = amount.replace(",", "") if isinstance(amount, str) else str(amount)
            expected[(part, off)] = Decimal(text).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    got = {(r.partition, r.offset): r.Amount for r in parse_messages_typed(spark, sf001).collect()
           if r.Amount is not None}
    assert got == expected


# Corrupted on purpose: each closes the object early, goes on after it, or holds two.
TRAILING = ['{"Amount":1}}', '{"Amount":1}} junk', '{"Amount":1},"x":2', '{"Amount":1},{"Amount":2}', '{"Amount":1}]', '{"Amount":1}]}']


def test_text_after_an_object_gives_null_fields(spark):
    rows = spark.createDataFrame([(t,) for t in [*TRAILING, '{"Amount":1} ']], "s string")
    parsed = [r[0] for r in rows.select(parse_transaction("s")["Amount"].cast("double")).collect()]
    assert parsed == [None] * len(TRAILING) + [1.0]


def test_a_line_end_after_a_time_makes_it_unreadable(spark):
    rows = spark.createDataFrame([("01-02-2024 10:00\n",), ("01-02-2024 10:00",)], "s string")
    assert [r[0] is None for r in rows.select(parse_timestamp("s")).collect()] == [True, False]
