import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import recurrent_lm as lm


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def held(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = lm.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()
    counts = Counter(t for i, text in texts.items() if not held(i) for t in split(text))
    total = sum(counts.values())
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        tokens = split(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert (r["held_out"], r["train_tokens"]) == (held(r["doc_id"]), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    return rows


def test_counts_match_a_plain_count(odd_documents):
    check(odd_documents)


def test_held_out_texts_are_predicted_better_than_by_counts(spark, data_root):
    rows = check(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_odd_texts(documents):
    check(documents([None, "", "É É é a A", "one\x0btwo\x1cthree", "w " * 30_000, *["same text"] * 8]))
    assert lm.score(documents(["a"]).limit(0), F.lit(False)).count() == 0


N_WORDS = 5_000


def vocabulary(n_words):
    """Words with falling counts; the end token comes first."""
    return lm.Vocabulary([(b"%d" % i if i else lm.END, 10**6 // (i + 1)) for i in range(n_words)], 10**8, n_words + 50)


def random_weights(rng, n_words=N_WORDS):
    return {name: value + rng.normal(0, 0.0 if name.startswith("counts") else 0.3, value.shape)
            for name, value in vocabulary(n_words).start().items()}


def test_probabilities_of_all_words_sum_to_one():
    for n_words in (1, 3, 256, 257, N_WORDS):
        w = random_weights(np.random.default_rng(2), n_words)
        every = np.arange(n_words + 1)[None]
        inputs, flags = np.full_like(every, n_words), np.ones(every.shape, bool)
        logs = lm.window(w, np.zeros((n_words + 1, lm.HIDDEN), np.float32), inputs, flags, every, flags)[0]
        assert np.exp(logs).sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("first", [256, 1_024, 4_096])
def test_context_decides_between_equally_frequent_rare_words(first):
    pairs = np.arange(first, first + 400).reshape(-1, 2)
    words = lm.Vocabulary([(lm.END, 9_000), *((b"%d" % i, 9_000 if i < first else 20) for i in range(1, pairs.max() + 1))], 10**8, 9_000)
    w, texts = words.start(), [np.append(pair, 0).astype(np.int32) for pair in pairs]
    moments, step = tuple({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2)), 0
    for _ in range(300):
        step = lm.learn(w, texts, moments, step)
    swapped = [np.array([a, b, 0], np.int32) for a, b in zip(pairs[:, 0], np.roll(pairs[:, 1], 1))]
    assert np.mean(lm.log_likelihoods(w, texts) > lm.log_likelihoods(w, swapped) + 1) > 0.95


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w, shape = random_weights(rng), (5, 3)
    state = rng.normal(size=(3, lm.HIDDEN))
    inputs, targets = (rng.integers(0, N_WORDS + 1, shape) for _ in range(2))
    fresh, real = rng.random(shape) < 0.2, rng.random(shape) < 0.8
    loss = lambda: -lm.window(w, state, inputs, fresh, targets, real)[0][real].sum() / real.sum()
    grads = lm.window(w, state, inputs, fresh, targets, real, learn=True)[2]
    assert set(grads) == {name for name in w if not name.startswith("counts")}
    for name, (rows, values) in grads.items():
        grad = np.zeros_like(w[name])
        grad[rows] = values
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        old = w[name][at]
        w[name][at] = old + 1e-2
        up = loss()
        w[name][at] = old - 1e-2
        down = loss()
        w[name][at] = old
        assert (up - down) / 2e-2 == pytest.approx(grad[at], rel=0.02, abs=1e-4), name


def test_state_is_carried_through_whole_texts():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float32) for k, v in random_weights(rng).items()}
    texts = [rng.integers(0, N_WORDS + 1, n).astype(np.int32) for n in (1, 700, 31, 32, 33, 90)] * 120
    together = lm.log_likelihoods(w, texts)
    for i in range(6):
        alone = lm.log_likelihoods(w, [texts[i]])[0]
        assert together[i] == pytest.approx(alone, rel=1e-4)
        one = texts[i][None].T
        before = np.vstack([[[0]], one[:-1]])
        fresh = np.arange(len(one))[:, None] == 0
        whole = lm.window(w, np.zeros((1, lm.HIDDEN), np.float32), before, fresh, one, np.ones(one.shape, bool))[0]
        assert alone == pytest.approx(whole.sum(), rel=1e-4)


def test_a_long_text_is_not_scored_in_many_small_windows():
    texts = [np.ones(n, np.int32) for n in (20_000, *[250] * 4_000)]
    windows = list(lm.lanes_of(texts, lm.LONGER))
    assert sum(real.sum() for *_, real, _ in windows) == sum(map(len, texts))
    assert len(windows) < 350
    assert max(inputs.size for _, inputs, *_ in windows) <= lm.LANES * lm.STEPS
