"""Finding credentials by their form and by how badly a tokenizer compresses them.

Assignments, access keys and long hexadecimal runs are found by pattern.
Other random strings show in the number of characters per token: text made of
words averages well over two, random letters and digits under that.  Long words
come closer to random letters of one case, which therefore need fewer characters
per token; about one in eight random strings of small letters alone passes for a
word.  Strings that look random for a known reason are left out: digests, UUIDs,
numbers, dates and spelled-out words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.packing import END_OF_TEXT, encoder
from txnwatch.llm.text import map_batches, shared

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
MARK = "[secret]"

_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Every assignment holds one of these, and looking for them is much faster.
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER = re.compile(r"[A-Za-z]")
# Digits, or a capital after a small letter, hardly occur in ordinary words.
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Of 1,185 long words in multilingual text, 2 have fewer characters per token.
ONE_CASE = 1.85
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|(?:sha(?:1|256|384|512)|md5)[-=][A-Za-z0-9+/_=-]+"  # named digests
    r"|[A-Za-z](?:[-_/+=]+[A-Za-z])+"  # spelled-out words
    r"|[A-Za-z]{0,8}[-_]?[0-9]+(?:[-_/][0-9]+)*)")  # numbered identifiers, dates

Span = tuple[str, int, int]


def _outside(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a run outside the taken spans, without the mark that joins them to one."""
    at = start
    for a, b in [*sorted(t for t in taken if t[0] < end and start < t[1]), (end, end)]:
        left = at + (start < at < a and text[at] in "/_-+=")
        right = a - (left < a < end and text[a - 1] in "/_-")
        if left < right:
            yield left, right
        at = max(at, b)


def spans_in(text: str, tokens_of, most_chars_per_token: float) -> list[Span]:
    """The secrets of a text as (kind, start, end), by start, then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = [span[1:] for span in found]
    for m in _LONG.finditer(text):
        if _KNOWN.fullmatch(m[0]):
            continue
        for start, end in _outside(text, *m.span(), taken):
            part = text[start:end]
            if len(part) < 16 or not _LETTER.search(part) or _KNOWN.fullmatch(part):
                continue
            most = most_chars_per_token if _MIXED.search(part) else min(ONE_CASE, most_chars_per_token)
            if len(part) / (len(tokens_of(part)) // 4) <= most:
                found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: Sequence[Span]) -> str:
    """The text with every secret replaced by a mark; overlapping ones share it."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _finder(docs: DataFrame, ranks_file: str, most_chars_per_token: float):
    """For a task: makes the function from a text to its spans."""
    with open(ranks_file, "rb") as file:
        ranks = shared(docs.sparkSession, file.read())

    def start():
        tokens_of = encoder(ranks.value, END_OF_TEXT).encode
        return lambda text: spans_in(text or "", tokens_of, most_chars_per_token)

    return start


def scan(docs: DataFrame, ranks_file: str, most_chars_per_token: float = 2.0) -> DataFrame:
    """Secrets of every document, by kind and place.

    Places count code points, ends exclusive.  A null or empty text has no
    secrets.  ``base_sha256`` covers the kinds found by pattern, ``spans``
    all of them.
    """
    finder = _finder(docs, ranks_file, most_chars_per_token)
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS[:3]),
                        ("base_sha256", pa.string()), ("spans", pa.string()), ("n_random", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = finder()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spans = spans_of(text.as_py())
                n = [sum(s[0] == kind for s in spans) for kind in KINDS]
                by_pattern = _joined([s for s in spans if s[0] != "random"])
                rows.append((doc_id, *n[:3], hashlib.sha256(by_pattern.encode()).hexdigest(), _joined(spans), n[3]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)],
                schema=schema)

    return map_batches(docs.select("doc_id", "text"), find,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                       "n_random long")


def mask(docs: DataFrame, ranks_file: str, most_chars_per_token: float = 2.0) -> DataFrame:
    """The documents with their secrets masked, every row and column kept.

    Texts without a secret, null ones included, stay as they are; ``n_chars``,
    where there is one, follows the text.
    """
    finder = _finder(docs, ranks_file, most_chars_per_token)
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = finder()
        for batch in batches:
            texts = [text.as_py() for text in batch.column(at)]
            clean = [text and masked(text, spans_of(text)) for text in texts]
            columns = [*batch.columns[:at], pa.array(clean, batch.schema.field(at).type), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    out = map_batches(docs, replace, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in out.columns else out
