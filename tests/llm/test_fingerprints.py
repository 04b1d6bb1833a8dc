import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txnwatch.llm import fingerprints


def common_share(one, other):
    a, b = set(fingerprints.passages(one).tolist()), set(fingerprints.passages(other).tolist())
    return len(a & b) / len(a | b) if a | b else 1.0


@settings(max_examples=150, deadline=None)
@given(st.sets(st.integers(1, 2**64 - 1), max_size=120), st.sets(st.integers(1, 2**64 - 1), max_size=120), st.integers(0, 60))
def test_subtraction_recovers_the_difference(left, right, n):
    shared = set(range(10**6, 10**6 + n))
    a, b = (np.array(sorted(s | shared), dtype=np.uint64) for s in (left, right))
    found = fingerprints.difference(fingerprints.sketch(a, 3000), fingerprints.sketch(b, 3000))
    assert tuple(set(x.tolist()) for x in found) == (left - right - shared, right - left - shared)


def test_short_repeated_passages_stay_apart():
    text = "\n".join(chr(97 + i % 26) for i in range(20_000))
    assert len(set(fingerprints.passages(text).tolist())) == 20_000


def test_edits_of_long_lines_leave_the_other_parts_alike():
    words = [f"w{x}" for x in np.random.default_rng(4).integers(0, 5000, 2000)]
    line = " ".join(words)
    for long in (line, "x" * 20_000, "w " * 10_000):
        assert common_share(long, fingerprints.edited(long, "é" * len(long))) > 0.5
    assert common_share(line, " ".join([*words[:1000], "new", *words[1000:]])) > 0.9
    assert common_share(" ".join(words[:60]), " ".join(words[:45])) > 0
    assert "".join(fingerprints._cut(line)) == line


def test_documents_compare_as_their_passages_do(documents):
    texts = [None, "", "one line", "A b. C d. E f.\nG h.\nG h.\nG h.", "Same.\nText.", "Same.\nText.", "é" * 10, "p. " * 3000, "\n\n"]
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(documents(texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, following, r = text or "", texts[(i + 1) % len(texts)] or "", rows[i]
        n = len(text) // 4
        version = text[:len(text) - n] + following[:n]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(version.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(common_share(text, version))
        assert r["near_next"] == pytest.approx(common_share(text, following))
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] != rows[6]["fingerprint"]
    assert rows[4]["near_next"] == 1


def test_one_document_and_none(documents):
    (row,) = fingerprints.compare_with_edits(documents(["a b\nc d"])).collect()
    assert row["near_next"] == 1
    assert fingerprints.compare_with_edits(documents(["a"]).limit(0)).count() == 0


def test_edits_are_nearer_than_neighbours(odd_documents):
    rows = fingerprints.compare_with_edits(odd_documents).where("n_chars > 500").collect()
    assert np.mean([r["near_edited"] > r["near_next"] for r in rows]) > 0.95
