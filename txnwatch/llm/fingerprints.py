"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of passages.

A fingerprint is a small table of cells.  Each passage of the text adds its
digest to three of them.  Subtracting two fingerprints cancels the passages
that both texts have, and the digests left over are recovered by peeling cells
that hold a single one.  When too many are left to peel, larger tables are
built from the texts until it works.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, written

# Cells of a stored fingerprint, and how much larger the next table is after a failure.
CELLS = 12
GROWTH = 4
# A passage may end after a word from this many characters on, and ends by itself at the second number.
LEAST, MOST = 128, 1_024
# One word in so many ends a long passage.
ENDING = 4
_WORD = re.compile(r"\w{1,64}\W{0,64}|\W{1,64}")
_PASSAGE = re.compile(r"[^\n]+?(?:[.!?](?= )|(?=\n)|$)")
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _cut(passage: str) -> Iterator[str]:
    """Long passages in parts that end after words chosen by their hash.

    An edit therefore changes the parts around it alone: those before it stay,
    and later ones soon end at the same words again.
    """
    at = 0
    while len(passage) - at > LEAST:
        for word in _WORD.finditer(passage, at + LEAST):
            if xxhash.xxh3_64_intdigest(word[0]) % ENDING == 0 or word.end() - at >= MOST:
                break
        yield passage[at:word.end()]
        at = word.end()
    if at < len(passage):
        yield passage[at:]


def passages(text: str) -> np.ndarray:
    """A digest for each line or sentence, or part of a long one; a repeated one counts as the second, third and so on."""
    seen: dict[str, int] = {}
    digests = []
    for passage in (part for whole in _PASSAGE.findall(text) for part in _cut(whole)):
        n = seen[passage] = seen.get(passage, 0) + 1
        digests.append(xxhash.xxh3_64_intdigest(f"{n} {passage}"))
    return np.array(digests, dtype=np.uint64)


def _checks(digests: np.ndarray) -> np.ndarray:
    return ((digests * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def _places(digests: np.ndarray, cells: int) -> np.ndarray:
    """Each digest's cell in each third of the table."""
    third = np.uint64(cells // 3)
    mixed = digests[None, :] * _MIX[:, None]
    return ((mixed >> np.uint64(33)) % third + np.arange(3, dtype=np.uint64)[:, None] * third).astype(np.int64)


def sketch(digests: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """The table of cells with every digest added."""
    table, places = np.zeros(cells, dtype=_CELL), _places(digests, cells).ravel()
    table["count"] = np.bincount(places, minlength=cells)
    np.bitwise_xor.at(table["digests"], places, np.tile(digests, 3))
    np.bitwise_xor.at(table["checks"], places, np.tile(_checks(digests), 3))
    return table


def difference(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests only in one and only in the other of two sketches, or None when they cannot be peeled."""
    count = one["count"] - other["count"]
    digests, checks = one["digests"] ^ other["digests"], one["checks"] ^ other["checks"]
    left, right = [], []
    while True:
        pure = (np.abs(count) == 1) & (_checks(digests) == checks)
        if not pure.any():
            break
        found, first = np.unique(digests[pure], return_index=True)
        signs = count[pure][first]
        left.append(found[signs > 0])
        right.append(found[signs < 0])
        places = _places(found, len(count)).ravel()
        np.subtract.at(count, places, np.tile(signs, 3))
        np.bitwise_xor.at(digests, places, np.tile(found, 3))
        np.bitwise_xor.at(checks, places, np.tile(_checks(found), 3))
    if count.any() or digests.any():
        return None
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


class Sketched:
    """A text's passage digests, with each size of table built once."""

    def __init__(self, text: str):
        self.digests, self.tables = passages(text), {}

    def table(self, cells: int = CELLS) -> np.ndarray:
        if cells not in self.tables:
            self.tables[cells] = sketch(self.digests, cells)
        return self.tables[cells]


def likeness(one: Sketched, other: Sketched) -> float:
    """The share of passages, by digest, that two texts have in common; 1 for two texts without any."""
    n = len(one.digests)
    if not n or not len(other.digests):
        return float(n == len(other.digests))
    cells = CELLS
    while (differing := difference(one.table(cells), other.table(cells))) is None:
        cells *= GROWTH
    common = n - len(differing[0])
    return common / (common + len(differing[0]) + len(differing[1]))


def encoded(table: np.ndarray) -> str:
    """The fingerprint as text."""
    return base64.b64encode(table.tobytes()).decode()


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of another."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


_OUT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("first_text", pa.string()), ("last_text", pa.string())])
COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(doc_id: int | None, text: str, following: str, own: Sketched, next_own: Sketched) -> dict:
    version = edited(text, following)
    changed = Sketched(version)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(version.encode()).hexdigest(),
        "fingerprint": encoded(own.table()), "edited_fingerprint": encoded(changed.table()),
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_own)}


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next; its ends keep their texts for later."""
    last, first_text = None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            own = Sketched(text)
            if last:
                rows.append(_compared(*last[:2], text, last[2], own) | {"first_text": first_text})
            first_text = text if last is None else None
            last = (doc_id, text, own)
        yield pa.RecordBatch.from_pylist(rows, schema=_OUT)
    if last:
        yield pa.RecordBatch.from_pylist(
            [{"doc_id": last[0], "first_text": first_text, "last_text": last[1]}], schema=_OUT)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(_OUT)[:7])
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_compared(r["doc_id"], r["text"], r["following"], Sketched(r["text"]), Sketched(r["following"]))
             for r in batch.to_pylist()], schema=schema)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and compare it with an edited version and with the next document.

    The next document is the one with the next larger ``doc_id``, after the
    last the first; the edited version takes its last quarter from there.
    Null texts count as empty.  A lone document is its own next one.  Texts
    are shuffled once, sorted by id; only where two partitions meet are pairs
    made by a join.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    compared = written(map_batches(ordered, _compare_neighbours,
                                   f"{COMPARED}, first_text string, last_text string"), "neighbours")
    # One row per partition on either side.
    order = Window.orderBy("doc_id")
    place = F.row_number().over(order)
    firsts = compared.where("first_text is not null").select("doc_id", "first_text").withColumn("place", place)
    lasts = compared.where("last_text is not null").select("doc_id", "last_text").withColumn("place", place)
    ends = lasts.withColumn("place", F.col("place") % F.count("*").over(Window.partitionBy()) + 1)
    pairs = ends.join(firsts.drop("doc_id"), "place").select(
        "doc_id", F.col("last_text").alias("text"), F.col("first_text").alias("following"))
    within = compared.where("last_text is null").drop("first_text", "last_text")
    return within.unionByName(map_batches(pairs, _compare_pairs, COMPARED))
