"""Parsing and serialising transactions as column expressions.

Everything here stays inside the JVM: JSON is parsed with ``from_json``,
times with ``try_make_timestamp`` and money with ``try_cast``, so the
expressions run in whole-stage code generation on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.schema import TEXT_MESSAGE, TIME_FORMAT, TYPED_MESSAGE

_TIME_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})\z"
_OBJECT_START = r"^[ \t\r\n]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(value: Column | str) -> Column:
    """Binary message bytes as text, or null when they are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_document(text: Column | str, strict: bool = False) -> Column:
    """True when the text is exactly one JSON value.

    The text is wrapped as the value of a one-field object and parsed with a
    corrupt-record column, so empty, truncated or trailing text is caught.  Text
    that closes the object itself, or adds a field to it, does not pass as the
    only element of an array, which is checked as well.
    Single quotes are never accepted.  With ``strict`` the JSON standard is
    applied to numbers too, so a bare ``NaN`` makes the text invalid.
    """
    text = _col(text)
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false" if strict else "true",
    }
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _corrupt_record string", options)
    element = F.from_json(
        F.concat(F.lit('{"v":['), text, F.lit("]}")), "v array<string>, _corrupt_record string", options)
    whole = field["_corrupt_record"].isNull() & element["_corrupt_record"].isNull() & (F.size(element["v"]) == 1)
    return F.coalesce(text.isNotNull() & whole, F.lit(False))


def is_json_object(text: Column | str, strict: bool = False) -> Column:
    """True when the text is exactly one JSON object."""
    text = _col(text)
    return F.coalesce(is_json_document(text, strict) & text.rlike(_OBJECT_START), F.lit(False))


def parse_json(text: Column | str, schema: T.StructType = TYPED_MESSAGE) -> Column:
    """Parse message text into a struct; anything but one JSON object gives a null struct.

    Field names match exactly.  A decimal field takes JSON numbers and numeric
    text, rounded half up; other values, NaN and numbers too large for the type
    leave that field null and keep the rest.  Text fields keep their exact text;
    a non-text JSON value in a text field comes back as its JSON text.
    """
    text = _col(text)
    parsed = F.from_json(text, schema, {"allowSingleQuotes": "false"})
    return F.when(is_json_object(text), parsed)


def text_field(parsed: Column, name: str, text: Column) -> Column:
    """A text field of a struct parsed from ``text``.

    A bare NaN or Infinity comes back in quotes that the message does not have;
    they go, while those of a JSON string stay.
    """
    bare = text.rlike(rf'"{name}"\s*:\s*[+-]?(NaN|Infinity)')
    return F.when(bare, F.regexp_replace(parsed[name], r'^"([+-]?(?:NaN|Infinity))"$', "$1")).otherwise(parsed[name])


def parse_transaction(text: Column | str, typed: bool = True) -> Column:
    """A message parsed into the seven fields, with a decimal or a text amount."""
    return parse_json(text, TYPED_MESSAGE if typed else TEXT_MESSAGE)


def encode_json(*columns: Column | str) -> Column:
    """Serialise columns as one JSON object; nulls are written as JSON null."""
    return F.to_json(F.struct(*[_col(c) for c in columns]), {"ignoreNullFields": "false"})


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_money(c: Column | str) -> Column:
    """Two-place money: rounded half away from zero, null for NaN and overflow."""
    return _col(c).try_cast(T.DecimalType(18, 2))


def parse_money_text(c: Column | str) -> Column:
    """Money from text that may carry thousands separators; null when not numeric."""
    return F.regexp_replace(_col(c), ",", "").try_cast(T.DecimalType(18, 2))


def _time_parts(c: Column) -> list[Column]:
    return [F.regexp_extract(c, _TIME_PATTERN, i).try_cast("int") for i in range(1, 6)]


def parse_timestamp(c: Column | str, fmt: str = TIME_FORMAT, tz: str = "UTC") -> Column:
    """Text time to a timestamp read as wall-clock time in ``tz``; unreadable text gives null.

    The default layout is checked exactly: two-digit day, month, hour and
    minute, four-digit year, nothing before or after, and a date that exists.
    Other layouts go through ``try_to_timestamp``.
    """
    c = _col(c)
    if fmt == TIME_FORMAT:
        day, month, year, hour, minute = _time_parts(c)
        return F.when(
            c.rlike(_TIME_PATTERN),
            F.try_make_timestamp(
                years=year, months=month, days=day, hours=hour, mins=minute, secs=F.lit(0), timezone=F.lit(tz)
            ),
        )
    return F.try_to_timestamp(c, F.lit(fmt))


def hour_of_day(c: Column | str) -> Column:
    """The hour of a text time in the default layout, null when the time is unreadable."""
    c = _col(c)
    hour = _time_parts(c)[3]
    return F.when(parse_timestamp(c).isNotNull(), hour)

