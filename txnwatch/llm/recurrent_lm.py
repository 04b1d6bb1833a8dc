"""A gated recurrent language model with class-factored output, trained and applied in numpy.

Every word of a large table has a learned embedding and a place in the output.
Words are split into classes by frequency, small ones for frequent words and
larger ones for the rest.  The recurrent state predicts the class and then the
word in it; in a large class, whose words lie in a square, it predicts the row
and then the column.  Any two words differ in class, row or column, so context
can tell them apart.  Counts cover the whole training corpus; only a table of
bounded size goes to the executors.  Rarer words are one class, inside of which
the counts decide, met in a join.

Training passes over every training document.  Each partition trains from the
same start, and the weights are averaged by tokens on the cluster, each row over
the partitions that changed it.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, shared, written

HIDDEN = 16
# Frequency bands: the rank at which each ends, and the rows and columns of words in its classes.
# The last end also bounds the table.
BANDS = ((256, 16, 1), (1_024, 64, 1), (4_096, 16, 16), (16_384, 32, 32), (65_536, 64, 64), (262_144, 128, 128))
TABLE = BANDS[-1][0]
# Distinct words that a task counts before it passes its counts on.
COUNTED = 300_000
LANES, STEPS = 512, 32
# Where few lanes run on, windows that only score take more steps, up to so many times as many.
LONGER = 16
# Texts take fewer lanes where they would fill fewer windows than this, so that little text also trains in many steps.
WINDOWS = 256
# Tokens laid out together, so many that the longest texts seldom run on alone.
LOT = 2_000_000
ROUNDS = 2
# Rows of weights that are averaged together.
BLOCK = 4_096
RATE = 0.01
END = b""
# Numbers in a word's embedding, and in the weights of a choice with its bias.
WIDTH = HIDDEN + 1
# Stands for the logarithm of no occurrences.
NEVER = 1e-12
Weights = dict[str, np.ndarray]
# Rows of a weight matrix and their gradients.
Gradients = dict[str, tuple[slice | np.ndarray, np.ndarray]]


# Band, number in the band and first word of each class.
PLACES = [(band, i, first) for band, (start, (end, rows, columns)) in enumerate(zip([0, *(b[0] for b in BANDS)], BANDS))
          for i, first in enumerate(range(start, end, rows * columns))]
FIRSTS = np.array([first for _, _, first in PLACES])
# The first class of each band.
BEGINS = [at for at, (_, i, _) in enumerate(PLACES) if i == 0]


def shapes(n_words: int) -> dict[str, tuple[int, ...]]:
    """The weights for a table of so many words; one more embedding stands for all others."""
    found = {
        "inputs": (n_words + 1, WIDTH), "gates": (WIDTH, 3 * HIDDEN), "gate_bias": (3 * HIDDEN,),
        "state": (HIDDEN, 3 * HIDDEN), "classes": (WIDTH, len(PLACES) + 1)}
    for band, (_, rows, columns) in enumerate(BANDS):
        classes = sum(place[0] == band for place in PLACES)
        found[f"rows{band}"] = classes, WIDTH, rows
        if columns > 1:
            found[f"columns{band}"] = classes, HIDDEN, columns
            # Logarithms of counts, which training leaves as they are.
            found[f"counts{band}"] = classes, rows, columns
    return found


def classes_of(words: np.ndarray, n_words: int) -> np.ndarray:
    """The class of each word number; the last one holds all words outside the table."""
    return np.where(words < n_words, np.searchsorted(FIRSTS, words, side="right") - 1, len(PLACES))


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of each one's values."""
    order = np.argsort(rows)
    used, first = np.unique(rows[order], return_index=True)
    return used, np.add.reduceat(values[order], first) if len(used) else values


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token; bytes split at ASCII white space alone."""
    return [*(text or b"").lower().split(), END]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _choose(x: np.ndarray, chosen: np.ndarray, scale: np.float32) -> tuple[np.ndarray, np.ndarray]:
    """Each row's log-probability of its choice under a softmax, and the scaled gradient of its loss, in place of x."""
    rows = np.arange(len(x))
    # Within these limits no sum of exponentials overflows or vanishes.
    if x.max(initial=0) > 80 or x.min(initial=0) < -80:
        np.clip(x, -80, 80, out=x)
    logs = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if scale:
        x *= (scale / total)[:, None]
        x[rows, chosen] -= scale
    return logs - np.log(total), x


def _by_class(states: np.ndarray, weights: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Each class's states times that class's own weights; a span is a class and where its states begin and end."""
    found = np.empty((len(states), weights.shape[2]), weights.dtype)
    for i, a, b in spans:
        np.matmul(states[a:b], weights[i], out=found[a:b])
    return found


def predict(w: Weights, states: np.ndarray, words: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray, Gradients]:
    """Log-probability of each state's word, and when learning the mean loss's gradients by state and by weight."""
    n_words, scale = len(w["inputs"]) - 1, np.float32(learn / max(len(words), 1))
    of_class = classes_of(words, n_words)
    order = np.argsort(of_class.astype(np.uint8), kind="stable")
    of_class, words = of_class[order], words[order]
    states = np.hstack([states[order], np.ones((len(order), 1), states.dtype)])
    logs, d = _choose(states @ w["classes"], of_class, scale)
    full = slice(None)
    grads: Gradients = {}
    if learn:
        grads["classes"] = full, states.T @ d
        d_states = d @ w["classes"][:HIDDEN].T
    ends = np.searchsorted(of_class, np.arange(len(PLACES)), side="right")
    spans = [[] for _ in BANDS]
    for (band, i, _), a, b in zip(PLACES, [0, *ends], ends):
        if a < b:
            spans[band].append((i, a, b))

    def add(name: str, inputs: np.ndarray, chosen: np.ndarray, known: np.ndarray | float = 0.0) -> None:
        """One choice of all words of the band, each among those of its own class."""
        x = _by_class(inputs, w[name], own)
        x += known
        inside, d = _choose(x, chosen, scale)
        logs[start:end] += inside
        if learn:
            grad = np.zeros_like(w[name])
            for i, a, b in own:
                np.matmul(inputs[a:b].T, d[a:b], out=grad[i])
            grads[name] = full, grad
            d_states[start:end] += _by_class(d, w[name][:, :HIDDEN].transpose(0, 2, 1), own)

    for band, ((_, _, columns), found) in enumerate(zip(BANDS, spans)):
        start, end = (found[0][1], found[-1][2]) if found else (0, 0)
        own = [(i, a - start, b - start) for i, a, b in found]
        here, of_word = states[start:end], of_class[start:end]
        row, column = np.divmod(words[start:end] - FIRSTS[of_word], columns)
        add(f"rows{band}", here, row)
        if columns > 1:
            add(f"columns{band}", here[:, :HIDDEN], column, w[f"counts{band}"][of_word - BEGINS[band], row])
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return logs[back], d_states[back] if learn else states, grads


def window(w: Weights, state: np.ndarray, inputs: np.ndarray, fresh: np.ndarray, targets: np.ndarray,
           real: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray, Gradients]:
    """Run (steps, lanes) tokens on from a state: log-probabilities, the next state, and gradients when learning."""
    n, lanes = inputs.shape
    # Lanes come last in the loops, so that every part of the gates lies in one piece.
    turned = lambda x: x.transpose(0, 2, 1)
    embedded = w["inputs"].take(inputs, axis=0)
    gates = np.matmul(w["gates"].T, turned(embedded)) + w["gate_bias"][:, None]
    both_gates, new_gate = w["state"].T[:2 * HIDDEN], w["state"].T[2 * HIDDEN:]
    keep, state = (~fresh)[:, None].astype(np.float32), state.T
    before, after, z, r, new = (np.empty((n, HIDDEN, lanes), np.float32) for _ in range(5))
    for t in range(n):
        before[t] = state * keep[t]
        both = _sigmoid(gates[t, :2 * HIDDEN] + both_gates @ before[t])
        z[t], r[t] = both[:HIDDEN], both[HIDDEN:]
        new[t] = np.tanh(gates[t, 2 * HIDDEN:] + new_gate @ (r[t] * before[t]))
        after[t] = state = new[t] + z[t] * (before[t] - new[t])
    valid = np.flatnonzero(real)
    logs = np.zeros(n * lanes, np.float32)
    logs[valid], d, grads = predict(w, turned(after).reshape(-1, HIDDEN)[valid], targets.ravel()[valid], learn)
    if learn:
        d_states = np.zeros((n * lanes, HIDDEN), np.float32)
        d_states[valid] = d
        d_after = np.ascontiguousarray(turned(d_states.reshape(n, lanes, HIDDEN)))
        d_gates, later = np.empty_like(gates), np.zeros((HIDDEN, lanes), np.float32)
        for t in reversed(range(n)):
            d = d_after[t] + later
            d_new = d * (1 - z[t]) * (1 - new[t] ** 2)
            d_reset = new_gate.T @ d_new
            d_gates[t, :HIDDEN] = d * (before[t] - new[t]) * z[t] * (1 - z[t])
            d_gates[t, HIDDEN:2 * HIDDEN] = d_reset * before[t] * r[t] * (1 - r[t])
            d_gates[t, 2 * HIDDEN:] = d_new
            later = (d * z[t] + d_reset * r[t] + both_gates.T @ d_gates[t, :2 * HIDDEN]) * keep[t]
        full, d_turned = slice(None), turned(d_gates)
        grads["state"] = full, np.hstack([
            np.matmul(before, d_turned[..., :2 * HIDDEN]).sum(axis=0), np.matmul(r * before, d_turned[..., 2 * HIDDEN:]).sum(axis=0)])
        grads["gates"] = full, np.matmul(d_gates, embedded).sum(axis=0).T
        grads["gate_bias"] = full, d_gates.sum(axis=(0, 2))
        grads["inputs"] = _summed(inputs.ravel(), np.matmul(d_turned, w["gates"].T).reshape(-1, WIDTH))
    return logs.reshape(n, lanes), state.T, grads


def lanes_of(texts: list[np.ndarray], longer: int = 1):
    """Lay texts end to end in lanes of similar length, longest lane first.

    Gives windows of (active lanes, inputs, starts of texts, targets, real
    tokens, text numbers).  The end token comes before every text.  Where few
    lanes run on, windows take up to ``longer`` times as many steps.
    """
    lanes = [(0, i, []) for i in range(min(LANES, len(texts), 1 + sum(map(len, texts)) // (STEPS * WINDOWS)))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        size, lane, held = lanes[0]
        held.append(i)
        heapq.heapreplace(lanes, (size + len(texts[i]), lane, held))
    lanes.sort(key=lambda lane: -lane[0])
    sizes = np.array([size for size, _, _ in lanes], dtype=np.int64)
    texts_in_order = [i for _, _, held in lanes for i in held]
    # One end token in front, so that every token has one before it.
    laid = np.concatenate([np.zeros(1, np.int32), *(texts[i] for i in texts_in_order)])
    owner = np.repeat(np.array([-1, *texts_in_order]), [1, *(len(texts[i]) for i in texts_in_order)])
    begins = np.cumsum(sizes) - sizes + 1
    at = 0
    while active := int((sizes > at).sum()):
        steps = at + np.arange(STEPS * min(len(lanes) // active, longer))[:, None]
        at += len(steps)
        real = steps < sizes[:active]
        places = np.where(real, begins[:active] + steps, 0)
        owners = owner[places]
        fresh = owners != owner[places - real]
        yield active, np.where(fresh, 0, laid[places - real]), fresh, laid[places], real, owners


def lots(numbered: Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]) -> Iterator[tuple[list[pa.RecordBatch], list[np.ndarray]]]:
    """Batches with their texts' word numbers, put together until they hold enough tokens."""
    batches, texts, size = [], [], 0
    for batch, rows in numbered:
        batches.append(batch)
        texts += rows
        size += sum(map(len, rows))
        if size >= LOT:
            yield batches, texts
            batches, texts, size = [], [], 0
    if texts:
        yield batches, texts


def learn(w: Weights, texts: list[np.ndarray], moments: tuple[Weights, Weights], step: int) -> int:
    """One pass of truncated backpropagation with Adam, changing the weights in place.

    Embeddings change only when a window has them.
    """
    state = np.zeros((LANES, HIDDEN), np.float32)
    for active, inputs, fresh, targets, real, _ in lanes_of(texts):
        _, state, grads = window(w, state[:active], inputs, fresh, targets, real, learn=True)
        step += 1
        for name, (rows, grad) in grads.items():
            mean, square = (of[name][rows] for of in moments)
            mean = moments[0][name][rows] = mean + np.float32(0.1) * (grad - mean)
            square = moments[1][name][rows] = square + np.float32(0.01) * (grad**2 - square)
            w[name][rows] -= (RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return step


def log_likelihoods(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Each whole text's natural log-probability, where words outside the table count as one."""
    total, state = np.zeros(len(texts)), np.zeros((LANES, HIDDEN), np.float32)
    for active, inputs, fresh, targets, real, owners in lanes_of(texts, LONGER):
        logs, state, _ = window(w, state[:active], inputs, fresh, targets, real)
        total += np.bincount(owners[real], weights=logs[real], minlength=len(texts))
    return total


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the texts: word (binary) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens(text.as_py()))
                if len(found) > COUNTED:
                    yield rows()
                    found.clear()
        yield rows()

    return map_batches(texts.select(F.col("text").cast("binary")), count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent words' numbers and counts; END always has number 0."""

    def __init__(self, frequent: list[tuple[bytes, int]], n_tokens: int, n_words: int):
        frequent = sorted(frequent, key=lambda f: (f[0] != END, -f[1], f[0]))
        self.rank = {word: i for i, (word, _) in enumerate(frequent)}
        self.counts = np.array([n for _, n in frequent], dtype=np.float64)
        self.n_tokens, self.n_words = n_tokens, n_words
        # Rare words, and one more for all that never occurred.
        self.rare_total = n_tokens - self.counts.sum() + n_words - len(frequent) + 1
        self.base = np.append(np.log10((self.counts + 1) / (n_tokens + n_words + 1)), 0.0)

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's row in the tables, -1 outside of them."""
        return np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))

    def numbers(self, ranks: np.ndarray) -> np.ndarray:
        """The model's word numbers; the last one stands for all words outside the table."""
        return np.where(ranks < 0, len(self.counts), ranks).astype(np.int32)

    def start(self) -> Weights:
        """Small random weights, and biases that give every class and word its frequency."""
        rng, n = np.random.default_rng(3), len(self.counts)
        w = {name: rng.normal(0, 0.3 if name in ("inputs", "gates") else 0.1, shape).astype(np.float32)
             for name, shape in shapes(n).items()}
        w["gate_bias"][:] = 0
        counts = np.full(TABLE, NEVER)
        counts[:n] = self.counts + 1
        w["classes"][HIDDEN] = np.log(np.append(np.add.reduceat(counts, FIRSTS), self.rare_total))
        start = 0
        for band, (end, rows, columns) in enumerate(BANDS):
            words = counts[start:end].reshape(-1, rows, columns)
            w[f"rows{band}"][:, HIDDEN] = np.log(words.sum(axis=2))
            if columns > 1:
                w[f"counts{band}"][:] = np.log(words)
            start = end
        return w


def _rows(w: Weights) -> np.ndarray:
    """All weights in rows of one width, embeddings with a row each."""
    flat = np.concatenate([value.ravel() for value in w.values()])
    return np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The table of frequent words, never more than the last band's end holds."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()
    room, least = TABLE - 1, 10**9
    for r in sorted(levels, key=lambda r: -r["level"]):
        room -= r["words"]
        if room < 0:
            break
        least = r["level"]
    frequent = counts.where((level >= least) | (F.col("word") == F.lit(END))).collect()
    return Vocabulary([(bytes(r["word"]), r["n"]) for r in frequent], *totals)


def _packed(block: int, n: int, at: np.ndarray, change: np.ndarray) -> dict:
    return {"block": block, "n": n, "at": at.astype(np.int32).tobytes(), "change": change.astype(np.float16).tobytes()}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["at"], np.int32), np.frombuffer(row["change"], np.float16).astype(np.float32).reshape(-1, WIDTH)


def _averaged(pieces: pa.Table) -> pa.Table:
    """One block's changes, each row averaged by tokens over the pieces that have it."""
    total, weight = np.zeros((BLOCK, WIDTH)), np.zeros(BLOCK)
    for batch in pieces.to_batches(max_chunksize=16):
        for piece in batch.to_pylist():
            at, change = _unpacked(piece)
            total[at] += change * float(piece["n"])
            weight[at] += piece["n"]
    at = np.flatnonzero(weight)
    return pa.Table.from_pylist(
        [_packed(pieces["block"][0].as_py(), int(weight.max()), at, total[at] / weight[at, None])], schema=pieces.schema)


def _train(texts: DataFrame, vocabulary, w: Weights) -> Weights:
    """Train from the given weights in every partition, and average the changes of each row by tokens."""
    start = shared(texts.sparkSession, w)
    schema = pa.schema([("block", pa.int32()), ("n", pa.int64()), ("at", pa.binary()), ("change", pa.binary())])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: value.copy() for name, value in start.value.items()}
        moments = tuple({name: np.zeros_like(value) for name, value in own.items()} for _ in range(2))
        words, n, step = vocabulary.value, 0, 0
        numbered = ((batch, [words.numbers(words.ranks(tokens(text.as_py()))) for text in batch.column(0)]) for batch in batches)
        for _, rows in lots(numbered):
            n += sum(map(len, rows))
            step = learn(own, rows, moments, step)
        if n:
            change = _rows(own) - _rows(start.value)
            for block in range(-(-len(change) // BLOCK)):
                part = change[block * BLOCK:(block + 1) * BLOCK]
                at = np.flatnonzero(part.any(axis=1))
                if len(at):
                    yield pa.RecordBatch.from_pylist([_packed(block, n, at, part[at])], schema=schema)

    columns = "block int, n long, at binary, change binary"
    changes = map_batches(texts, train, columns).groupBy("block").applyInArrow(_averaged, columns).collect()
    start.destroy()
    rows = _rows(w)
    for r in changes:
        at, change = _unpacked(r)
        rows[r["block"] * BLOCK + at] += change
    parts = np.split(rows.ravel(), np.cumsum([value.size for value in w.values()]))
    return {name: part.reshape(value.shape) for (name, value), part in zip(w.items(), parts)}


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Whole texts' log10-probabilities, by the model and by smoothed word counts.

    The model and the counts learn from the rows that are not held out.  Null
    texts count as empty and have the end token alone.  Repeated rows each
    keep a row.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    learned = rows.where("not held_out")
    counts = written(count_words(learned), "word-counts")
    table = _vocabulary(counts)
    vocabulary, weights = shared(spark, table), table.start()
    for turn in range(ROUNDS):
        part = F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(ROUNDS)) == turn
        weights = _train(learned.where(part).select("text"), vocabulary, weights)
    model = shared(spark, weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value

        def numbered():
            row = TaskContext.get().partitionId() << 33
            for batch in batches:
                numbers, found = [], []
                # One text's words at a time, as they take far more memory than their numbers.
                for text in batch.column(2):
                    words = tokens(text.as_py())
                    ranks = known.ranks(words)
                    numbers.append(known.numbers(ranks))
                    found.append((len(words), int((ranks >= 0).sum()), float(known.base[ranks].sum()),
                                  [words[i] for i in np.flatnonzero(ranks < 0)]))
                n_tokens, n_known, base, rare = zip(*found) if found else ([],) * 4
                # The ids are copied, or they would hold on to the batch's texts.
                every = pa.array(np.arange(len(numbers)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(numbers))), *(column.take(every) for column in batch.columns[:2]),
                    pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(rare, pa.list_(pa.binary())),
                ], names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "rare"]), numbers
                row += len(numbers)

        for ready, texts in lots(numbered()):
            logs, at = log_likelihoods(model.value, texts) / np.log(10), 0
            for batch in ready:
                yield batch.append_column("model", pa.array(logs[at:at + len(batch)]))
                at += len(batch)

    scored = written(map_batches(rows, judge, "row long, doc_id long, held_out boolean, n_tokens long, known long, "
                                 "base double, rare array<binary>, model double"), "scored")
    c = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum((c > 0).cast("long")).alias("rare_known"),
        F.sum(F.log10((c + 1) / F.lit(float(table.n_tokens + table.n_words + 1)))).alias("rare_base"),
        F.sum(F.log10((c + 1) / F.lit(float(table.rare_total)))).alias("rare_inside"))
    plus = lambda one, other: F.col(one) + F.coalesce(other, F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "rare_known").alias("n_known"),
        F.lit(table.n_tokens).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"),
        plus("model", "rare_inside").alias("score"))
