from datetime import datetime, timedelta

from pyspark.sql import functions as F

from txnwatch.llm import url_lists

DAY = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
CHANGES = [("bad.example", True, 0), ("bad.example", False, 10), ("bad.example", True, 20), ("bad.example", True, 25),
           ("www.bad.example", True, 5), ("gone.example", False, 3), ("both.example", True, 4), ("both.example", False, 4),
           (None, True, 0), ("example", None, 0), ("UPPER.example", True, 1)]
URLS = ["http://bad.example/a", "https://user@www.bad.example:80/?x", "http://notbad.example/", "ftp://gone.example", "no url", None,
        "http://both.example.", "http://upper.EXAMPLE/#x", "http:///path"]


def blocking(host, day):
    """The longest entry whose last change up to that day added it."""
    found = []
    for entry in {e.lower() for e, _, _ in CHANGES if e}:
        if host and (host == entry or host.endswith(f".{entry}")):
            known = [(d, on) for e, on, d in CHANGES if e and e.lower() == entry and on is not None and d <= day]
            if known and max(known)[1]:
                found.append(entry)
    return max(found, key=len, default=None)


def test_captures_meet_the_entries_of_their_time(spark):
    hosts = ["bad.example", "www.bad.example", "notbad.example", "gone.example", None, None, "both.example", "upper.example", None]
    rows = [(i * 40 + day, url, DAY(day)) for i, url in enumerate(URLS) for day in range(30)]
    captures = spark.createDataFrame(rows + [(999, "http://bad.example/", None)], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([(e, on, DAY(d)) for e, on, d in CHANGES], "entry string, listed boolean, changed_at timestamp")
    found = {r["page_id"]: r for r in url_lists.judge_captures(captures.withColumn("entry", F.lit(1)), changes).collect()}
    assert len(found) == len(rows) + 1 and not found[999]["blocked"]
    for page_id, _, _ in rows:
        expected = blocking(hosts[page_id // 40], page_id % 40)
        assert (found[page_id]["host"], found[page_id]["entry"]) == (hosts[page_id // 40], expected), page_id
        assert found[page_id]["blocked"] == (expected is not None)
    assert url_lists.judge_captures(captures, changes.limit(0)).where("blocked").count() == 0
    assert url_lists.judge_captures(captures.limit(0), changes).count() == 0
