"""Packing documents into training windows of nearly equal length by multiway differencing.

A task takes the documents it reads in groups of some dozen windows.  Stretches
that fill a window alone go out at once.  The rest is cut into pieces of at most a
quarter window and divided by the Karmarkar-Karp method: every piece starts as a
division of its own, with one full side and else empty ones, and the two most
uneven divisions are merged again and again so that the fullest sides of one meet
the emptiest of the other.  If a window exceeds its capacity after that, the
group is divided among one window more.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txnwatch.llm.text import map_batches, shared

# A group is divided when its pieces would fill this many windows.
WINDOWS_TOGETHER = 128
DOCUMENTS_TOGETHER = 256
WORDS_REMEMBERED = 500_000
# Python splits words at these characters, the vocabulary does not.
CONTROL_SPACE = re.compile("[\x1c-\x1f]")
# Lower-case Latin letters, then ASCII signs: each of the two is one word to the vocabulary.
PLAIN = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]*)([!-/:-@\[-`{-~]*)")
END_OF_WORD, END_MARK = "</w>", "\x1f"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _bytes_of_characters() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: printable ones themselves, others from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token ids under a lower-case byte-level vocabulary with word ends, which never joins tokens across white space.

    Each word is encoded once and remembered.  New words of plain letters and
    signs are encoded together by tiktoken, with a mark for the end of a word;
    all others by the vocabulary's own tokenizer.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special, of = self.tokenizer.get_added_tokens_decoder(), _bytes_of_characters()
        ranks, self.ends_word = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            if i not in special:
                self.ends_word[i] = token.endswith(END_OF_WORD)
                mark = END_MARK if self.ends_word[i] else ""
                ranks[bytes(of[c] for c in token.removesuffix(END_OF_WORD)) + mark.encode()] = i
        self.plain = tiktoken.Encoding("words", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.ids: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        plain, marked = [], []
        for word in words:
            parts = PLAIN.fullmatch(word)
            if parts:
                parts = [part + END_MARK for part in parts.groups() if part]
                plain.append((word, len(parts)))
                marked += parts
            else:
                self.ids[word] = self._encode(word)
        ids = np.array(self.plain.encode_ordinary("".join(marked)), "<u4")
        ends = [0, *(np.flatnonzero(self.ends_word[ids]) + 1).tolist()]
        packed, at = ids.tobytes(), 0
        for word, parts in plain:
            self.ids[word] = packed[4 * ends[at]:4 * ends[at + parts]]
            at += parts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # A text that may hold special tokens, or has other white space, is encoded as a whole.
        whole = [bool("<|" in t or CONTROL_SPACE.search(t)) for t in texts]
        # Capitals A to Z make no difference, so words are remembered without them.
        split = [[] if w else t.encode().lower().decode().split() for t, w in zip(texts, whole)]
        if len(self.ids) > WORDS_REMEMBERED:
            self.ids.clear()
        self._learn(set().union(*split) - self.ids.keys())
        return [self._encode(t) if w else b"".join(map(self.ids.__getitem__, words))
                for t, w, words in zip(texts, whole, split)]


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, kept from task to task."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def differencing(lengths: list[int], windows: int) -> list[int]:
    """The window of each piece, so that all windows get nearly the same length."""
    if not lengths:
        return []
    heap, sums, merges = [], {}, []
    for i, length in enumerate(lengths):
        sums[i] = np.zeros(windows, np.int64)
        sums[i][0] = length
        heap.append((-length if windows > 1 else 0, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-merged, kind="stable")
        node = len(lengths) + len(merges)
        merges.append((a, b, order))
        sums[node] = merged[order]
        heapq.heappush(heap, (int(sums[node][-1] - sums[node][0]), node))
    # Going back from the last merge tells where each side of a division ended up.
    places = {heap[0][1]: np.arange(windows)}
    for node in range(len(lengths) + len(merges) - 1, len(lengths) - 1, -1):
        a, b, order = merges[node - len(lengths)]
        at = np.empty(windows, np.int64)
        at[order] = places.pop(node)
        places[a], places[b] = at, at[::-1]
    return [int(places[i][0]) for i in range(len(lengths))]


@dataclass
class Piece:
    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens, and the others."""
        return (Piece(self.doc_id, self.start, self.ids[:4 * length], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[4 * length:], self.doc_tokens))


def divide(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold all the pieces, as few as differencing allows."""
    lengths = [p.length for p in pieces]
    count = -(-sum(lengths) // capacity)
    while True:
        windows: list[list[Piece]] = [[] for _ in range(count)]
        for piece, window in zip(pieces, differencing(lengths, count)):
            windows[window].append(piece)
        if all(sum(p.length for p in w) <= capacity for w in windows):
            return [w for w in windows if w]
        count += 1


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's tokens and an end token, as pieces with a place in a window (``sequence_id``, ``offset``).

    A null text counts as empty, so it has the
    end token alone; repeated rows are packed each for itself, and an empty table
    gives no rows.  Other columns than ``doc_id`` and ``text`` are not read.

    A task packs what it reads, so no row is shuffled and no group grows with the
    corpus.  A lost task packs the same again if its rows come in the same order,
    as they do from files.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = shared(docs.sparkSession, file.read())
    end = np.array([end_id], "<u4").tobytes()
    types = [pa.int64()] * 7

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder, waiting, tokens = word_encoder(vocabulary.value), [], 0
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_TOGETHER):
                some = batch.slice(at, DOCUMENTS_TOGETHER)
                ids = encoder.encode([text or "" for text in some.column(1).to_pylist()])
                for doc_id, packed in zip(some.column(0).to_pylist(), ids):
                    piece = Piece(doc_id, 0, packed + end, len(packed) // 4 + 1)
                    while piece.length >= capacity:
                        full, piece = piece.cut(capacity)
                        yield [full]
                    tokens += piece.length
                    while piece.length:
                        quarter, piece = piece.cut(max(1, capacity // 4))
                        waiting.append(quarter)
                if tokens >= WINDOWS_TOGETHER * capacity:
                    yield from divide(waiting, capacity)
                    waiting, tokens = [], 0
        yield from divide(waiting, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def placed() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in PIECES.split(", ")])

        for window in windows(batches):
            offset = 0
            for p in window:
                rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset))
                offset += p.length
            sequence += 1
            if len(rows) >= 10_000:
                yield placed()
                rows.clear()
        yield placed()

    return map_batches(docs.select("doc_id", "text"), place, PIECES)
