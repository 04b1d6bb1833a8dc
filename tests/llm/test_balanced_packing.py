import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txnwatch.llm import balanced_packing as packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", None, "a", "It's  The\n\tdogs', Été straße!?", "ends <|endoftext|> inside", "<|EndOfText|>", "a\x1cb c\x1fd",
         "word " * 3000, "word " * 3000, "x" * 5000, "é İI ΣΣ 12 ½_", " , ".join("abc" * 700)]


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY, encoding="utf-8") as file:
        return packing.WordEncoder(file.read())


def plain_ids(encoder, text):
    return np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_the_tokenizers_own(encoder, odd_documents):
    texts = [t or "" for t in TEXTS] + [r["text"] or "" for r in odd_documents.collect()]
    assert encoder.encode(texts) == [plain_ids(encoder, t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aZ.,'s \néß́<|>"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_ids_of_any_text_equal_the_tokenizers_own(encoder, text):
    assert encoder.encode([text]) == [plain_ids(encoder, text)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 6))
def test_differencing_is_more_even_than_the_largest_piece(lengths, windows):
    sums = [0] * windows
    for length, window in zip(lengths, packing.differencing(lengths, windows)):
        sums[window] += length
    assert max(sums) - min(sums) <= max(lengths, default=0)


def test_differencing_follows_the_textbook_example():
    sums = defaultdict(int)
    for length, window in zip([8, 7, 6, 5, 4], packing.differencing([8, 7, 6, 5, 4], 2)):
        sums[window] += length
    assert sorted(sums.values()) == [14, 16]


def test_every_token_has_one_place_and_windows_are_nearly_full(documents, encoder):
    texts = TEXTS + [f"word{i} and more, " * (i * 37 % 400) for i in range(300)]
    rows = packing.pack(documents(texts), VOCABULARY, end_id=1, capacity=2048).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_window[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = plain_ids(encoder, text) + b"\1\0\0\0", 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) // 4
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"]:4 * at])
        assert 4 * at == len(ids)
    lengths = []
    for places in by_window.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 2048
    # Three tasks pack for themselves, each with less than a window to spare beside what differencing leaves.
    assert len(lengths) <= sum(lengths) / 2048 * 1.03 + 3


def test_repeated_rows_and_an_empty_table(documents):
    docs = documents(["same text"] * 5)
    rows = packing.pack(docs.union(docs), VOCABULARY, 1, 16).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(5)] * 2)
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 10
    assert packing.pack(docs.limit(0), VOCABULARY, 1, 16).count() == 0
