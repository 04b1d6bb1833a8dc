"""Packing tokenized documents into training sequences by best fit over a histogram of lengths.

Only the number of pieces of each length reaches the planner, at most one
number per length up to the sequence length.  The plan is a list of slot runs:
so many pieces of one length go to consecutive sequences at one offset.
Pieces then find their slot by joining on their rank within their length.
"""

from __future__ import annotations

import base64
import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, shared, written

# How byte-level BPE vocabularies of this family split a text before merging.
WORDS = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
LAST_SPACE, SPACES = r"|\s+(?!\S)", r"|\s+"
ADJACENT_SPACE = re.compile(r"\s\s")
END_OF_TEXT = {"<|endoftext|>": 50256}
# Pieces of one length are numbered in groups of about this size.
RANKED_TOGETHER = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class Encoder:
    """A byte-level BPE vocabulary with special tokens.

    White space before a word is split off by looking ahead, which is slow.
    It makes no difference where white space stands alone, so such texts take
    the pattern without it.
    """

    def __init__(self, ranks: bytes, special_tokens: Mapping[str, int]):
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.simple, self.full = (
            tiktoken.Encoding("pieces", pat_str=p, mergeable_ranks=tokens, special_tokens=dict(special_tokens))
            for p in (WORDS + SPACES, WORDS + LAST_SPACE + SPACES))
        self.special = list(special_tokens)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        encoding = self.full if ADJACENT_SPACE.search(text) else self.simple
        if any(token in text for token in self.special):
            return _packed(encoding.encode(text, allowed_special="all"))
        return _packed(encoding.encode_ordinary(text))


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


_ENCODERS: dict[tuple, Encoder] = {}


def encoder(ranks: bytes, special_tokens: Mapping[str, int]) -> Encoder:
    """The worker's encoder for a vocabulary, kept from task to task."""
    key = (zlib.crc32(ranks), *special_tokens.items())
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks, special_tokens)
    return _ENCODERS[key]


def token_pieces(
    docs: DataFrame, ranks_file: str, end_id: int, capacity: int, special_tokens: Mapping[str, int] = END_OF_TEXT
) -> DataFrame:
    """Each document's tokens and an end token, as pieces that fit one sequence.

    A null text counts as empty, so its one piece holds the end token alone.
    Longer documents are cut so that every piece but the first is full.
    ``ranks_file`` lists a byte-level BPE vocabulary, a base64 token and its id
    a line; it is read once, by the caller.
    """
    with open(ranks_file, "rb") as file:
        ranks = shared(docs.sparkSession, file.read())
    end = _packed([end_id])
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value, special_tokens).encode
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                stop, piece, start = (len(ids) - 1) % width + 1, 0, 0
                while start < len(ids):
                    rows.append((doc_id, piece, start // 4, (stop - start) // 4, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + width, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit over counts, longest pieces first.

    Each result (length, first_rank, pieces, first_sequence, offset) puts the
    pieces of that length ranked from first_rank on into consecutive sequences
    at the offset.  Sequences with equal room are handled as runs, so the work
    follows the number of lengths, not the number of pieces.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    opened = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            spare = min(left - full * each, each) if full < n else 0
            for k in range(each):
                taking = full + (k < spare)
                if taking:
                    slots.append((length, rank, taking, first, capacity - room + k * length))
                    rank += taking
                    left -= taking
            leave(room - each * length, first, full)
            if spare:
                leave(room - spare * length, first + full, 1)
            leave(room, first + full + bool(spare), n - full - bool(spare))
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and an offset in it, leaving no gap before the last piece.

    Equal rows are interchangeable, so repeated documents each get a slot of
    their own.  An empty table gives no rows.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    groups = max(64, pieces.count() // RANKED_TOGETHER)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = grouped.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        grouped.withColumn("within", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn("rank", F.col("within") + F.col("ranked_before"))
    )
    # Its rows follow the sequence length, not the corpus.
    slots = spark.createDataFrame(
        plan_slots(counts, capacity),
        "slot_length long, first_rank long, n long, first_sequence long, offset long",
    )
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("first_rank") + F.col("n"))
    return ranked.join(F.broadcast(slots), fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
