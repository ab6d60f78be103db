"""Log-likelihood of whole documents under a gated recurrent language model.

Common words are units of the model.  All other words fall into groups by their
last letters; the model predicts the group, and the smoothed word counts of the
corpus say how likely the word is within it.  So every text has a probability.
The softmax is factored: first a class of units, then a unit of that class.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text
from tidemark.session import ensure_checkpoint_dir

CLASSES = MEMBERS = 32
UNITS = CLASSES * MEMBERS
GROUPS = 96
HIDDEN = 32
#: Words with at least this share of all tokens are broadcast, so there are at most 2**21 of them.
FREQUENT_SHARE = 2.0**-21
#: A text's end, as if it were a word.
END = np.int64(-1)
LANES, WINDOW, TRAINING_LANES, TRAINING_WINDOW = 256, 16, 256, 16
#: A training step rests on at least this many tokens.
STEP_TOKENS = TRAINING_LANES * TRAINING_WINDOW // 2
#: Documents that a task scores or learns from at a time.
ROWS = 4096
ROUNDS = 2


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all rows with an END after each row, their groups, and each row's first one (with a last bound)."""
    hashes, groups, counts = [], [], []
    for _, offsets, data in text.blocks(column):
        starts, ends, first_word = text.words(offsets, data)
        low = data | (((data >= 65) & (data <= 90)) * np.uint8(32))
        last = low[ends - 1].astype(np.int64) if len(ends) else np.zeros(0, np.int64)
        before = np.where(ends - starts > 1, low[ends - 2] if len(ends) else 0, 0)
        hashes.append(np.insert(text.hash_spans(data, starts, ends).view(np.int64), first_word[1:], END))
        groups.append(np.insert((last * 7 + before * 13) % GROUPS, first_word[1:], 0))
        counts.append(np.diff(first_word) + 1)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(hashes), join(groups), np.concatenate([[0], np.cumsum(join(counts))])


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(hash, word_group, count) of every word in all rows, text ends included."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, groups, _ = tokens(batch["text"])
            found, at, number = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch({"hash": found, "word_group": groups[at].astype(np.int32), "count": number})

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(counts, "hash bigint, word_group int, count bigint")
    return parts.groupBy("hash").agg(F.min("word_group").alias("word_group"), F.sum("count").alias("count"))


def lay_out(firsts: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each lane is at each step, as token numbers, and how many lanes are still busy.

    A document stays in one lane from its start to its end, one after the other.
    Lanes are ordered by load, so that the busy ones come first.  Within a lane the
    documents keep their order, so long and short ones mix.
    """
    sizes = np.diff(firsts)
    heap: list[tuple[int, int]] = [(0, lane) for lane in range(min(lanes, max(len(sizes), 1)))]
    held: list[list[int]] = [[] for _ in heap]
    for row in np.argsort(-sizes, kind="stable").tolist():
        load, lane = heap[0]
        held[lane].append(row)
        heapq.heapreplace(heap, (load + int(sizes[row]), lane))
    heap.sort(reverse=True)
    at = np.zeros((heap[0][0], len(heap)), np.int64)
    for place, (load, lane) in enumerate(heap):
        if load:
            at[:load, place] = np.concatenate([np.arange(firsts[row], firsts[row + 1]) for row in sorted(held[lane])])
    loads = np.array([load for load, _ in heap])
    return at, np.searchsorted(-loads, -np.arange(len(at)), "left")


def _sigmoid(x: np.ndarray) -> None:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


def _softmax(values: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each row's values, in place, and the log share of its target.

    Values beyond 60 count as 60, so that no sum overflows or is zero.
    """
    np.clip(values, -60, 60, out=values)
    found = values[np.arange(len(targets)), targets]
    np.exp(values, out=values)
    totals = values @ np.ones(values.shape[1], np.float32)
    values *= (1 / totals)[:, None]
    return values, found - np.log(totals)


class Network:
    """A recurrent unit with a class-factored softmax; all weights are views of one vector.

    One gate says how much of the state stays.  A second one, for how much of it goes
    into the new value, would take a quarter more time and make held-out texts only
    0.3 % likelier (in logarithms).
    """

    #: The last row of the softmax weights is for an input that is always 1.
    SHAPES = {"inputs": (UNITS, 2 * HIDDEN), "state": (HIDDEN, 2 * HIDDEN), "classes": (HIDDEN + 1, CLASSES), "members": (CLASSES, HIDDEN + 1, MEMBERS)}

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, at = weights, 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, weights[at : at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Small random weights, and biases that give each unit its share of the counts."""
        random = np.random.default_rng(1)
        out = cls(random.normal(0, 0.1, sum(int(np.prod(x)) for x in cls.SHAPES.values())).astype(np.float32))
        shares = np.maximum(counts, 0.5).reshape(CLASSES, MEMBERS)
        out.classes[-1], out.members[:, -1] = np.log(shares.sum(1)) - np.log(shares.sum()), np.log(shares / shares.sum(1, keepdims=True))
        return out

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from the inputs of the units read, and what led to it: how much of the old one stays, and the new value."""
        both = state @ self.state
        both += given
        keep, new = both[:, :HIDDEN], both[:, HIDDEN:]
        _sigmoid(keep)
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, both

    def losses(self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with a gradient, also adds to it and returns that of the states."""
        order = np.argsort((targets // MEMBERS).astype(np.uint8), kind="stable")
        group, member = np.divmod(targets[order], MEMBERS)
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        own = [(k, slice(cuts[k], cuts[k + 1])) for k in range(CLASSES) if cuts[k] < cuts[k + 1]]
        given = np.ones((len(targets), HIDDEN + 1), np.float32)
        given[:, :HIDDEN] = states[order]

        shares, found = _softmax(given @ self.classes, group)
        within = np.empty((len(targets), MEMBERS), np.float32)
        for k, part in own:
            np.matmul(given[part], self.members[k], out=within[part])
        within, also = _softmax(within, member)
        likely = np.empty_like(found)
        likely[order] = found + also
        if gradient is None:
            return likely, None

        rows = np.arange(len(targets))
        shares[rows, group] -= 1
        within[rows, member] -= 1
        gradient.classes += given.T @ shares
        pulls = shares @ self.classes[:HIDDEN].T
        for k, part in own:
            gradient.members[k] += given[part].T @ within[part]
            pulls[part] += within[part] @ self.members[k, :HIDDEN].T
        back = np.empty_like(pulls)
        back[order] = pulls
        return likely, back

    def log_likelihood(self, units: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Natural log probability of every token, each document read from its start to its end."""
        out = np.zeros(len(units), np.float32)
        at, busy = lay_out(firsts, LANES)
        fresh = np.zeros(len(units) + 1, bool)
        fresh[firsts] = True
        state = np.zeros((at.shape[1], HIDDEN), np.float32)
        for low in range(0, len(at), WINDOW):
            states, places = [], []
            for step in range(low, min(low + WINDOW, len(at))):
                place = at[step, : busy[step]]
                begins = fresh[place]
                state = state[: len(place)] * ~begins[:, None]
                state = self.step(self.inputs[np.where(begins, 0, units[place - 1])], state)[0]
                states.append(state)
                places.append(place)
            place = np.concatenate(places)
            out[place], _ = self.losses(np.concatenate(states), units[place])
        return out

    def train(self, units: np.ndarray, firsts: np.ndarray, descent: Descent) -> None:
        """One pass with back-propagation through windows of steps; the state goes on from window to window, to the text's end."""
        at, busy = lay_out(firsts, TRAINING_LANES)
        fresh = np.zeros(len(units) + 1, bool)
        fresh[firsts] = True
        gradient, state = descent.gradient, np.zeros((at.shape[1], HIDDEN), np.float32)
        for low in range(0, len(at), TRAINING_WINDOW):
            high = min(low + TRAINING_WINDOW, len(at))
            place = np.concatenate([at[step, : busy[step]] for step in range(low, high)])
            ends = np.cumsum(busy[low:high])
            parts = [slice(end - size, end) for end, size in zip(ends, busy[low:high], strict=True)]
            begins = fresh[place]
            read, goes_on = np.where(begins, 0, units[place - 1]), (~begins[:, None]).astype(np.float32)
            given, steps = self.inputs[read], []
            for part in parts:
                before = state[: part.stop - part.start] * goes_on[part]
                state, *inner = self.step(given[part], before)
                steps.append((before, state, *inner))
            before, states, both = (np.concatenate(x) for x in zip(*steps, strict=True))
            _, back = self.losses(states, units[place], gradient)
            keep, new = both[:, :HIDDEN], both[:, HIDDEN:]
            # How the gradient of a state becomes that of the sums under its gate and its new value.
            sides = np.empty((len(place), 2, HIDDEN), np.float32)
            np.multiply(1 - keep, keep * (before - new), out=sides[:, 0])
            np.multiply(1 - keep, 1 - new * new, out=sides[:, 1])
            pulls, later = np.empty((len(place), 2 * HIDDEN), np.float32), np.zeros((0, HIDDEN), np.float32)
            for part in reversed(parts):
                grad, pull = back[part], pulls[part]
                grad[: len(later)] += later
                np.multiply(grad[:, None], sides[part], out=pull.reshape(-1, 2, HIDDEN))
                later = pull @ self.state.T
                later += grad * keep[part]
                later *= goes_on[part]
            gradient.state += before.T @ pulls
            order = np.argsort(read)
            some, cuts = np.unique(read[order], return_index=True)
            gradient.inputs[some] += np.add.reduceat(pulls[order], cuts)
            descent.add(len(back))


class Descent:
    """Changes a network's weights by the Adam method, over all that one task reads.

    A step waits until enough tokens have added to the gradient, so that the few
    last texts of a part weigh no more than others.
    """

    def __init__(self, network: Network, rate: float) -> None:
        self.weights, self.rate, self.number, self.tokens = network.weights, rate, 0, 0
        self.gradient = Network(np.zeros_like(network.weights))
        self.moment, self.square, self.change = (np.zeros_like(network.weights) for _ in range(3))

    def add(self, tokens: int) -> None:
        """Count tokens whose gradient has been added, and take a step if they are enough."""
        self.tokens += tokens
        if self.tokens >= STEP_TOKENS:
            self.step()

    def step(self) -> None:
        """One step, in place: new arrays of this size would cost more than the sums."""
        if not self.tokens:
            return
        slope, moment, square, change = self.gradient.weights, self.moment, self.square, self.change
        self.number += 1
        slope /= max(self.tokens, STEP_TOKENS)
        moment *= 0.9
        np.multiply(slope, 0.1, out=change)
        moment += change
        slope *= slope
        slope *= 0.01
        square *= 0.99
        square += slope
        np.sqrt(square, out=change)
        change += 1e-7
        np.divide(moment, change, out=change)
        change *= self.rate * (1 - 0.99**self.number) ** 0.5 / (1 - 0.9**self.number)
        self.weights -= change
        slope[:], self.tokens = 0, 0


@dataclass(frozen=True)
class LanguageModel:
    """Weights, the frequent words with their counts and units, and what the corpus says about the rest."""

    weights: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    group_mass: np.ndarray
    total: int
    distinct: int

    def look_up(self, hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the frequent words (-1: not there) and its unit."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        place = np.where(self.hashes[place] == hashes, place, -1) if len(self.hashes) else np.full(len(hashes), -1)
        own = np.where(place >= 0, self.units[place], -1) if len(self.hashes) else place
        return place, np.where(own >= 0, own, UNITS - GROUPS + groups)


def fit(training: DataFrame, counts: DataFrame, text_column: str = "text") -> LanguageModel:
    """Train on all rows.

    `counts` are their `word_counts`.  Each round, every task trains a copy of the
    network on its part of the rows, and the mean of the weights is the next start.
    """
    total = counts.agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).first()
    mass = {x["word_group"]: x["mass"] for x in counts.where(F.col("hash") != int(END)).groupBy("word_group").agg(F.sum(F.col("count") + 0.5).alias("mass")).collect()}
    frequent = counts.where(F.col("count") >= (total["total"] or 0) * FREQUENT_SHARE).toPandas().sort_values(["count", "hash"], ascending=[False, True])
    is_end = frequent["hash"].to_numpy() == END
    units = np.full(len(frequent), -1, np.int64)
    words = np.flatnonzero(~is_end)[: UNITS - GROUPS - 1]
    units[is_end], units[words] = 0, np.arange(1, len(words) + 1)
    group_mass = np.array([mass.get(group, 0.0) for group in range(GROUPS)]) + 0.5
    np.subtract.at(group_mass, frequent["word_group"].to_numpy()[words], frequent["count"].to_numpy()[words] + 0.5)
    group_mass = np.maximum(group_mass, 0.5)
    unit_counts = np.concatenate([np.zeros(UNITS - GROUPS), group_mass])
    unit_counts[units[units >= 0]] = frequent["count"].to_numpy()[units >= 0]
    order = np.argsort(frequent["hash"].to_numpy())
    model = LanguageModel(Network.start(unit_counts).weights, *(x[order] for x in (frequent["hash"].to_numpy(), frequent["count"].to_numpy(), units)), group_mass, int(total["total"] or 0), int(total["distinct"]))

    texts = training.select(F.col(text_column).alias("text"))
    for number in range(ROUNDS if is_end.any() else 0):
        known = training.sparkSession.sparkContext.broadcast(model)
        parts = texts.mapInArrow(_train(known, 0.01 / (1 + number)), "rows double, weights binary").rdd
        rows, weights = parts.map(lambda x: (x["rows"], np.frombuffer(x["weights"], np.float64))).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        model = LanguageModel((weights / rows).astype(np.float32), model.hashes, model.counts, model.units, model.group_mass, model.total, model.distinct)
    return model


def _train(known, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows, network = known.value, 0, Network(known.value.weights.copy())
        descent = Descent(network, rate)
        for batch in (whole.slice(first, ROWS) for whole in batches for first in range(0, len(whole), ROWS)):
            hashes, groups, firsts = tokens(batch["text"])
            network.train(model.look_up(hashes, groups)[1], firsts, descent)
            rows += len(batch)
        descent.step()
        if rows:
            yield pa.record_batch({"rows": pa.array([float(rows)]), "weights": pa.array([(network.weights.astype(np.float64) * rows).tobytes()], pa.binary())})

    return train


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of docs with n_tokens, n_known, base_score and score.

    Both scores are log10 probabilities of the whole text and its end: score by the
    network, base_score by smoothed word counts alone.  n_known counts the tokens that
    `counts` has.  A null text is empty and has only its end.  Columns of docs called
    like a new one are replaced.

    Rare words join the counts by their hash; frequent ones are looked up in the
    broadcast part, so no hash is hot in the join.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = spark.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_column)
    plain = docs.toDF(*names)
    kept = [i for i in range(len(names)) if i != at]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        network, logs = Network(model.weights), np.log10(np.append(model.counts, 0) + 0.5)
        # Parts of a batch, since each token takes far more memory here than in the text.
        for batch in (whole.slice(first, ROWS) for whole in batches for first in range(0, len(whole), ROWS)):
            hashes, groups, firsts = tokens(batch.column(at))
            place, units = model.look_up(hashes, groups)
            words = np.where(place >= 0, logs[place], 0.0)
            grouped = units >= UNITS - GROUPS
            likely = network.log_likelihood(units, firsts) / np.log(10.0)
            likely = likely + np.where(grouped, words - np.log10(model.group_mass)[np.maximum(units - (UNITS - GROUPS), 0)], 0.0)
            rare = np.flatnonzero(place < 0)
            cuts = np.searchsorted(rare, firsts).astype(np.int32)
            columns = [batch.column(i) for i in kept] + [
                pa.array(np.diff(firsts)), pa.array(np.add.reduceat((place >= 0).astype(np.int64), firsts[:-1])),
                pa.array(np.add.reduceat(words, firsts[:-1])), pa.array(np.add.reduceat(likely.astype(np.float64), firsts[:-1])),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare])),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*(names[i] for i in kept), "n_tokens", "n_known", "base", "score", "rare"])

    schema = ", ".join(f"{name} {kind}" for i, (name, kind) in enumerate(plain.dtypes) if i != at)
    found = plain.mapInArrow(scores, f"{schema}{', ' * bool(schema)}n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>").checkpoint()
    found = found.withColumn("_row", F.monotonically_increasing_id())  # the rows are fixed by now
    known_words = counts.select("hash", "count")
    rare = found.select("_row", F.explode("rare").alias("hash")).join(known_words, "hash", "left")
    rare = rare.groupBy("_row").agg(F.count("count").alias("_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("_words"))
    zero: Column = F.lit(0)
    base = F.col("base") + F.coalesce("_words", zero) - F.col("n_tokens") * float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    out = found.join(rare, "_row", "left").withColumns({"n_known": F.col("n_known") + F.coalesce("_known", zero), "base_score": base, "score": F.col("score") + F.coalesce("_words", zero)})
    new = ["n_tokens", "n_known", "base_score", "score"]
    old = [F.col(names[i]).alias(docs.columns[i]) for i in kept if docs.columns[i] not in new]
    return out.select(*old, *new)
