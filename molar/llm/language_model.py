"""Log-probability of documents under a gated recurrent language model trained in NumPy.

A word's probability is that of its class times that of the word in its class.  The most frequent words have classes
of ``WIDTH`` words with a softmax of their own; less frequent ones share classes by rank, where they
count by frequency; all others, with words never seen, form the last class.  The recurrent state runs
on through a whole document, window after window, and starts anew with each document.  A few documents give a first
network to start from.  Then all documents, dealt into groups, train it further side by side, and the mean of the groups'
weights is the model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import keep, map_text
from molar.llm.words import words

#: Frequent words with a softmax, words in a class, classes of less frequent words, and words known to every task.
FREQUENT, WIDTH, BANDS, TABLE = 1024, 32, 8, 100_000
#: Units, steps of a training window, passes over the first sample, and documents in it.
UNITS, STEPS, PASSES, SAMPLE = 24, 20, 3, 1200
#: Fewest and most lanes of a training window; between them, a pass has about this many windows.
LANES, WIDEST, WINDOWS = 32, 256, 900
#: Tokens, repeated ones included, that the first network should at least read.
ENOUGH = 400_000
#: Tokens in a group of documents that trains the network further, and the rate of that.
GROUP, RATE = 4_000_000, 0.002
#: Texts scored side by side, and tokens gathered for it.
SIDE, GATHER = 256, 3_000_000
#: Stands for a document's end.
END = np.uint64(0)


class Table(NamedTuple):
    """The most frequent tokens by hash: count, code (frequent word, band or rest) and natural logarithm of the word's
    share in its band; and the training tokens' number, distinct number and number of those seen once and twice."""

    hashes: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    shares: np.ndarray
    total: int
    distinct: int
    once: int
    twice: int


class Network(NamedTuple):
    """Input rows by code, recurrent matrix, and the classes' and frequent words' output weights and biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


def tokens(text: str | None) -> np.ndarray:
    return np.append(words((text or "").encode()).hashes, END)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, n`` over all texts; each task sums its own tokens before the shuffle."""

    def each(rows):
        held, size = [], 0
        for (text,) in rows:
            held.append(tokens(text))
            size += len(held[-1])
            if size >= GATHER:
                yield from _tally(held)
                held, size = [], 0
        yield from _tally(held)

    return map_text(docs.select("text"), each, "token long, n long", rows=1 << 16).groupBy("token").agg(F.sum("n").alias("n"))


def _tally(held: list[np.ndarray]):
    if held:
        found = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        yield from zip(found[first].view(np.int64).tolist(), np.diff(np.append(first, len(found))).tolist())


def build_table(counts: DataFrame) -> Table:
    total, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                                              F.count_if(F.col("n") == 2)).first()
    # Words seen once stand for those never seen: both belong to the last class.
    top = counts.where("n > 1").orderBy(F.desc("n"), "token").limit(TABLE).collect()
    number = np.array([row.n for row in top], dtype=np.int64)
    codes = np.arange(len(top))
    band = np.minimum(np.log2(np.maximum(codes, FREQUENT) / FREQUENT) * BANDS / np.log2(TABLE / FREQUENT), BANDS - 1)
    codes = np.where(codes < FREQUENT, codes, FREQUENT + band.astype(np.int64))
    sums = np.bincount(codes, number, FREQUENT + BANDS + 1)
    order = np.argsort(np.array([row.token for row in top], dtype=np.int64).view(np.uint64))
    hashes = np.array([row.token for row in top], dtype=np.int64).view(np.uint64)[order]
    return Table(hashes, number[order], codes[order].astype(np.int32), np.log(number / sums[codes])[order], total, distinct, once,
                 twice)


def look_up(found: np.ndarray, table: Table) -> np.ndarray:
    """Place of each token in the table, -1 for others."""
    if not len(table.hashes):
        return np.full(len(found), -1)
    place = np.minimum(np.searchsorted(table.hashes, found), len(table.hashes) - 1)
    return np.where(table.hashes[place] == found, place, -1)


def codes_of(found: np.ndarray, table: Table) -> np.ndarray:
    place = look_up(found, table)
    return np.where(place >= 0, table.codes[place] if len(table.codes) else 0, FREQUENT + BANDS).astype(np.int32)


def _class_of(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < FREQUENT, codes // WIDTH, codes - FREQUENT + FREQUENT // WIDTH)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(net: Network, code: np.ndarray, state: np.ndarray):
    """One step of the gated unit: the new state, and what the backward pass needs."""
    own, past = net.inputs[code], state @ net.recurrent
    gates = _sigmoid(own[:, :2 * UNITS] + past[:, :2 * UNITS])
    keeps, resets = gates[:, :UNITS], gates[:, UNITS:]
    fresh = 2 * _sigmoid(2 * (own[:, 2 * UNITS:] + resets * past[:, 2 * UNITS:])) - 1
    return fresh + keeps * (state - fresh), (state, keeps, resets, fresh, past[:, 2 * UNITS:])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _outputs(net: Network, states: np.ndarray, codes: np.ndarray, gradient: bool = False):
    """Natural log-probability of each code after each state; with ``gradient`` also the loss's gradients."""
    group, rows = _class_of(codes), np.arange(len(codes))
    logs = _log_softmax(states @ net.classes + net.class_bias)
    out = logs[rows, group]
    if gradient:
        error = np.exp(logs)
        error[rows, group] -= 1
        back = error @ net.classes.T
        grads = [states.T @ error, error.sum(0), np.zeros_like(net.words), np.zeros_like(net.word_bias)]
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(FREQUENT // WIDTH + 1))
    for c in np.flatnonzero(np.diff(ends)):
        some, own = order[ends[c]:ends[c + 1]], slice(c * WIDTH, (c + 1) * WIDTH)
        logs = _log_softmax(states[some] @ net.words[:, own] + net.word_bias[own])
        place = np.arange(len(some)), codes[some] - c * WIDTH
        out[some] += logs[place]
        if gradient:
            error = np.exp(logs)
            error[place] -= 1
            back[some] += error @ net.words[:, own].T
            grads[2][:, own], grads[3][own] = states[some].T @ error, error.sum(0)
    return (out, back, grads) if gradient else out


def begin(texts: list[np.ndarray], seed: int = 0) -> Network:
    """An untrained network that gives every code its frequency in the coded texts."""
    rng, size = np.random.default_rng(seed), FREQUENT + BANDS + 1
    seen = np.bincount(np.concatenate([np.arange(size), *texts]), minlength=size).astype(np.float32)
    groups = np.bincount(_class_of(np.arange(size)), seen)
    normal = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
    return Network(normal(size, 3 * UNITS), normal(UNITS, 3 * UNITS), normal(UNITS, len(groups)) / 4,
                   np.log(groups / groups.sum()).astype(np.float32), normal(UNITS, FREQUENT) / 4, np.log(seen[:FREQUENT]))


def train(start: Network, texts: list[np.ndarray], passes: int = PASSES, fastest: float = 0.006, seed: int = 0) -> Network:
    """Fit further on coded texts by truncated backpropagation through windows of ``STEPS`` tokens."""
    rng, net = np.random.default_rng(seed), Network(*(p.copy() for p in start))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    turn = 0
    for step in range(passes if texts else 0):
        stream = np.concatenate([texts[i] for i in rng.permutation(len(texts))])
        starts = np.ones(len(stream), dtype=bool)
        starts[1:] = stream[:-1] == texts[0][-1]  # every text ends with the same token
        count = int(np.clip(len(stream) // (STEPS * WINDOWS), LANES, WIDEST))
        width = len(stream) // count
        if width < 2:
            break
        lanes, fresh = (np.ascontiguousarray(x[:width * count].reshape(count, width).T) for x in (stream, starts))
        state = np.zeros((count, UNITS), dtype=np.float32)
        for low in range(0, width, STEPS):
            turn += 1
            rate = fastest * (1 - step / passes) + 0.0005
            state = _update(net, moments, lanes[low:low + STEPS], fresh[low:low + STEPS], state, turn, rate)
    return net


def _update(net, moments, codes, fresh, state, turn, rate) -> np.ndarray:
    """One training window; returns the state after it."""
    before, notes = [], []
    for code, new in zip(codes, fresh):
        state = np.where(new[:, None], np.float32(0), state)
        before.append(state)
        state, note = _step(net, code, state)
        notes.append(note)
    _, back, outputs = _outputs(net, np.concatenate(before), codes.ravel(), gradient=True)
    back = back.reshape(*codes.shape, UNITS)
    recurrent = np.zeros_like(net.recurrent)
    flow, own = np.zeros_like(state), np.empty((*codes.shape, 3 * UNITS), dtype=np.float32)
    for t in range(len(codes) - 1, -1, -1):
        past, keeps, resets, new, reach = notes[t]
        d_keeps = flow * (past - new) * keeps * (1 - keeps)
        d_new = flow * (1 - keeps) * (1 - new * new)
        d_resets = d_new * reach * resets * (1 - resets)
        np.concatenate([d_keeps, d_resets, d_new], axis=1, out=own[t])
        d_past = np.hstack([d_keeps, d_resets, d_new * resets])
        recurrent += past.T @ d_past
        flow = (flow * keeps + d_past @ net.recurrent.T + back[t]) * ~fresh[t][:, None]
    order = np.argsort(codes, axis=None, kind="stable")
    found, first = np.unique(codes.ravel()[order], return_index=True)
    inputs = np.zeros_like(net.inputs)
    inputs[found] = np.add.reduceat(own.reshape(-1, 3 * UNITS)[order], first)
    for p, g, (mean, square) in zip(net, [inputs, recurrent, *outputs], moments):  # Adam
        g = g / codes.size * min(1.0, 5.0 / (np.sqrt((g * g).sum()) / codes.size + 1e-9))
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        p -= (rate * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)).astype(np.float32)
    return state


def train_on_all(net: Network, training: DataFrame, table: Table) -> Network:
    """The mean of networks that each train ``net`` further on a group of documents; every document is in one group.

    Only the documents' codes, two bytes a token, are dealt into groups.  Spark averages the weights, and only their
    mean comes back.
    """
    spark = training.sparkSession
    groups = table.total // GROUP + 1
    shared = spark.sparkContext.broadcast((net, table))

    def code(rows):
        table = shared.value[1]
        for number, text in rows:
            yield number, codes_of(tokens(text), table).astype("<u2").tobytes()

    def group(rows: pa.Table) -> pa.Table:
        texts = [np.frombuffer(codes, dtype="<u2").astype(np.int32) for codes in rows["codes"].to_pylist()]
        weights = np.concatenate([p.ravel() for p in train(shared.value[0], texts, 1, RATE)]).astype(np.float64)
        return pa.table({"place": np.arange(len(weights), dtype=np.int32), "weight": weights})

    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
    coded = map_text(training.select(number.alias("number"), "text"), code, "number long, codes binary")
    found = (coded.groupBy("number").applyInArrow(group, "place int, weight double")
             .groupBy("place").agg(F.avg("weight").alias("weight")).toArrow())
    if not found.num_rows:
        return net
    mean = np.empty(found.num_rows, dtype=np.float32)
    mean[found["place"].to_numpy()] = found["weight"].to_numpy()
    parts = np.split(mean, np.cumsum([p.size for p in net])[:-1])
    return Network(*(part.reshape(p.shape) for part, p in zip(parts, net)))


def score(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole coded text.  Lanes take text after text, the longest first."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    loads, lanes = np.zeros(min(SIDE, len(texts)), dtype=np.int64), [[] for _ in range(min(SIDE, len(texts)))]
    for i in order:
        lane = int(loads.argmin())
        lanes[lane].append(i)
        loads[lane] += len(texts[i])
    turns = np.argsort(-loads, kind="stable")
    steps = int(loads.max(initial=0))
    codes = np.zeros((steps, len(lanes)), dtype=np.int32)
    owner = np.full((steps, len(lanes)), -1, dtype=np.int32)
    fresh = np.zeros((steps, len(lanes)), dtype=bool)
    for column, lane in enumerate(turns):
        at = 0
        for i in lanes[lane]:
            codes[at:at + len(texts[i]), column], owner[at:at + len(texts[i]), column], fresh[at, column] = texts[i], i, True
            at += len(texts[i])
    live = (owner >= 0).sum(1)
    state, out = np.zeros((len(lanes), UNITS), dtype=np.float32), np.zeros(len(texts))
    for low in range(0, steps, 64):
        before = []
        for t in range(low, min(low + 64, steps)):
            state = state[:live[t]]
            if fresh[t].any():
                state = np.where(fresh[t, :live[t], None], np.float32(0), state)
            before.append(state)
            state, _ = _step(net, codes[t, :live[t]], state)
        some = owner[low:low + 64] >= 0
        logs = _outputs(net, np.concatenate(before), codes[low:low + 64][some])
        out += np.bincount(owner[low:low + 64][some], logs, len(texts))
    return out


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10-probability of every whole text of ``docs`` under a model of ``training``'s texts.

    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are words between white space, A-Z
    lower-cased, and one end; null texts have only the end.  ``base_score`` uses the words' frequencies alone.
    Counts and the network come from all of ``training``; ``SAMPLE`` of its documents only give the network its start.
    """
    spark = docs.sparkSession
    counts = keep(count_tokens(training), "counts")
    table = build_table(counts)
    # By id and text, so that a large group of copies does not fill the sample.
    sample = training.orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE).select("text").collect()
    coded = [codes_of(tokens(row.text), table) for row in sample]
    # A small sample is read more often, up to ten times as many passes.
    passes = int(np.clip(ENOUGH // max(1, sum(map(len, coded))), PASSES, 10 * PASSES))
    net = train_on_all(train(begin(coded), coded, passes), training, table)
    shared = spark.sparkContext.broadcast((table, net))
    # In the last class unseen words get the share of words seen once, these that of words seen twice (Good and Turing's
    # estimate), and others count by frequency.
    again = 2 * table.twice + 1
    rest = table.total - int(table.counts.sum()) + again + 1
    floor = table.total + 0.5 * (table.distinct + 1)

    def each(rows):
        table, net = shared.value
        held, size = [], 0
        for row in rows:
            held.append((*row[:-1], tokens(row[-1])))
            size += len(held[-1][-1])
            if size >= GATHER:
                yield from _scored(held, table, net, floor)
                held, size = [], 0
        if held:
            yield from _scored(held, table, net, floor)

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    parts = keep(map_text(numbered, each, f"doc_id {kind}, row long, n_tokens long, n_known long, base double, "
                          "model double, others array<long>"), "scores")
    n = F.coalesce("n", F.lit(0))
    inside = F.log10(F.when(n > 1, n).when(n == 1, again / max(table.once, 1)).otherwise(table.once + 1) / rest)
    others = (parts.select("row", F.explode("others").alias("token")).join(counts, "token", "left").groupBy("row")
              .agg(F.count("n").alias("more_known"), F.sum(F.log10((n + 0.5) / floor)).alias("more_base"),
                   F.sum(inside).alias("more_model")))
    zero = F.lit(0.0)
    return parts.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(table.total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", zero)).alias("score"))


def _scored(held: list[tuple], table: Table, net: Network, floor: float):
    coded, found = [], []
    base = np.log10((table.counts + 0.5) / floor)
    for doc_id, row, text in held:
        place = look_up(text, table)
        known = place[place >= 0]
        coded.append(codes_of(text, table))
        found.append((doc_id, row, len(text), len(known), float(base[known].sum()), float(table.shares[known][
            table.codes[known] >= FREQUENT].sum()), text[place < 0].view(np.int64)))
    for log, (*some, shares, others) in zip(score(net, coded).tolist(), found):
        yield *some, (log + shares) / np.log(10), others
