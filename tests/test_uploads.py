"""CSV upload lines against a brute-force reading with Python's csv module."""

import csv
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from txnwatch.plans.messages import typed_uploads
from txnwatch.plans.tables import load


def _money(text):
    if text is None:
        return None
    try:
        value = Decimal(text.replace(",", "").strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def _time(text):
    import re

    if text is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y %H:%M")
    except ValueError:
        return None


def _brute_force(folder):
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{folder}/upload_lines.parquet' ORDER BY file_name, line_no").fetchall()
    out, first = [], {}
    for name, no, _ in rows:
        first[name] = min(first.get(name, no), no)
    for name, no, line in rows:
        if no == first[name]:
            continue
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        if fields and fields[0].lstrip("\ufeff") in ("Timestamp", "time"):
            continue
        fields = (fields + [None] * 7)[:7]
        fields = [None if f == "" else f for f in fields]
        out.append((name, no, _time(fields[0]), fields[1], fields[2], _money(fields[3]), fields[4], fields[5], fields[6]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uploads_match_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in typed_uploads(load(spark, folder, "upload_lines")).collect()]
    expected = _brute_force(folder)
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))
