"""Answering logged questions: refused, failing and answered statements over small tables."""

import pytest
from txnwatch.plans.dashboard import answer_dashboard_questions

# Made-up statements, and what is expected of each: status and rows.
STATEMENTS = [
    ("SELECT * FROM places", "answered", 5),
    ("SELECT name, count(*) FROM places GROUP BY name", "answered", 4),
    ("select NAME, name from Places where name = 'QU''ANET  ';", "answered", 2),
    ("SELECT * FROM places WHERE name = 'nobody'", "answered", 0),
    ("SELECT * FROM elsewhere", "failed", None),
    ("SELECT nothing FROM places", "failed", None),
    ("SELECT FROM WHERE", "failed", None),
    ("SELECT raise_error(name) FROM places", "failed", None),
    ("DROP VIEW places", "refused", None),
    ("SELECT 1; DROP VIEW places", "refused", None),
    (None, "refused", None),
]


def test_dashboard_log_of_the_tables(spark, sf001):
    rows = {r["ask_id"]: r for r in answer_dashboard_questions(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/ask_log.parquet").collect()
    stored = [r["Location"] for r in spark.read.parquet(f"{sf001}/flagged_store.parquet").collect()]
    assert rows.keys() == {r["ask_id"] for r in log}
    for question in log:
        text, answer = question["sql_text"] or "", rows[question["ask_id"]]
        if text.strip(" ;").lower() == "select * from fraudtrans":
            assert tuple(answer)[1:] == ("answered", len(stored))
        elif "WHERE Location" in text:
            place = text.split(" = ")[1].strip("'").replace("''", "'").lower()
            assert answer["answer_rows"] == sum((v or "").lower().rstrip(" ") == place for v in stored)
        elif "products" in text or "orders" in text:
            assert answer["status"] == "failed"
