"""The store audit and repair on small tables with planted faults, against plain Python."""

import json
from collections import Counter

from txnwatch.plans.audit import reconcile, repair_result_table, repaired
from txnwatch.plans.tables import load
from txnwatch.schema import ENVELOPE, STORE


def _messages(spark, positions):
    # Made-up messages; the fields other than Amount and Merchant are absent.
    return spark.createDataFrame(
        [(None, bytearray(json.dumps({"Amount": o, "Merchant": f"M{o}"}).encode()), t, p, o, None, 0)
         for t, p, o in positions], ENVELOPE)


def _row(position, merchant=None, amount=None):
    return (None, None, None, amount, merchant, None, None, *position)


def _planted(spark):
    from decimal import Decimal

    messages = _messages(spark, [("t", 0, o) for o in range(5)] + [("t", 1, 7)])
    right = lambda o: _row(("t", 0, o), f"M{o}", Decimal(o))
    rows = [right(0), right(1), right(1), right(1),                       # one as it should be, one stored three times
            _row(("t", 0, 3), "m3", Decimal(3)), right(3),                # once altered, once right
            _row(("t", 0, 99), "gone"), _row(("t", 0, 99), "gone"), _row(("t", 2, 0), "gone"),
            _row((None, 0, 1), "old"), _row((None, 0, 1), "old"), _row(("t", None, None), "old")]
    return spark.createDataFrame(rows, STORE), messages, right


def test_audit_counts_planted_repeats_changes_and_orphans(spark):
    stored, messages, _ = _planted(spark)
    got = {(r["topic"], r["partition"]): tuple(r)[2:] for r in reconcile(stored, messages).collect()}
    assert got == {
        ("t", 0): (5, 3, 3, 1, 2, 4, 3),
        ("t", 1): (1, 0, 0, 0, 0, 7, None),
        ("t", 2): (0, 0, 0, 0, 1, None, None),
        (None, None): (0, 0, 0, 0, 3, None, None),
    }


def test_repair_keeps_one_right_row_per_message_and_is_stable(spark):
    stored, messages, right = _planted(spark)
    once = repaired(stored, messages)
    expected = Counter([right(0), right(1), right(3), _row(("t", 0, 99), "gone"), _row(("t", 2, 0), "gone"),
                        *[_row((None, 0, 1), "old")] * 2, _row(("t", None, None), "old")])
    assert Counter(map(tuple, once.collect())) == expected
    assert Counter(map(tuple, repaired(once, messages).collect())) == expected


def test_repair_of_the_stored_table_satisfies_its_audit(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        messages = load(spark, folder, "txn_topic")
        before = reconcile(load(spark, folder, "flagged_store"), messages).collect()
        after = reconcile(repair_result_table(spark, folder), messages).collect()
        assert sum(r["stored_messages"] for r in after) == sum(r["stored_messages"] for r in before) > 0
        assert sum(r["extra_rows"] + r["altered_rows"] for r in after) == 0
