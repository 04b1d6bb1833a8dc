"""Property checks against brute force on generated inputs, each batch in one Spark job."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txnwatch.functions.parsing import parse_timestamp

_digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
_time_text = st.one_of(
    st.builds(lambda d, m, y, h, mi, sep: f"{d}-{m}-{y}{sep}{h}:{mi}", _digits, _digits, _digits, _digits, _digits,
              st.sampled_from([" ", "T", "  "])),
    st.text(max_size=20),
)


def _python_time(text):
    if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y %H:%M")
    except ValueError:
        return None


@settings(max_examples=3, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_time_text, min_size=1, max_size=300))
def test_time_parsing_matches_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [_python_time(t) for t in texts]
