"""Score texts with a gated recurrent language model and a class-factored output.

The chance of a word is that of its class, given all words before it, times that of the word in its class.  The
network gives the first; the second, and the unigram baseline, come from word counts over all training documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import table
from tablekit.llm.mixing import uniform
from tablekit.session import materialize

#: The most frequent words are classes of their own; all others are grouped by their last letters.
OWN_CLASSES, ENDINGS, ENDING_LETTERS = 160, 80, 2
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000
#: Frequent words whose chances every task knows; rarer ones are looked up by a join.
KNOWN_WORDS = 50_000
SMOOTHING = 0.1
HIDDEN = 24
#: Words over which errors are propagated back, and over which a task scores texts before it goes on.
WINDOW = 24
LANES, EPOCHS = 256, 3
#: Training words (on average) of each copy of the network, and how often an epoch averages the copies.
COPY_WORDS, AVERAGED = 2_000_000, 4
#: Texts that are scored side by side.
SIDE_BY_SIDE = 1024
END = "\n"  # stands for the end of a text: no word holds white space


def _reuse_memory() -> None:
    """Have the C library keep freed arrays for the next ones: fetching new memory for each takes a third of the training time."""
    np.empty(30 << 20, np.uint8)


def _choose(weight: np.ndarray, bias: np.ndarray, states: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Softmax after each state (a row): weights (choices x states), their sums, flat places of those chosen, and log chances."""
    scores = weight.T @ states.T
    scores += bias[:, None]
    scores -= scores.max(axis=0)
    places = chosen * len(chosen) + np.arange(len(chosen))
    own = scores.reshape(-1)[places]
    total = np.exp(scores, out=scores).sum(axis=0)
    return scores, total, places, own - np.log(total)


class RecurrentNetwork:
    """A gated recurrent layer over word classes, with a softmax over groups of classes and one within each group.

    The chance of a class is that of its group times its own in the group, so a word costs two short softmaxes.
    """

    def __init__(self, classes: int, seed: int = 6):
        rng = np.random.default_rng(seed)
        self.group_size = math.isqrt(classes - 1) + 1
        groups = -(-classes // self.group_size)
        shapes = {"inputs": (classes, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "candidate": (HIDDEN, HIDDEN),
                  "out": (HIDDEN, classes), "out_bias": (classes,), "group": (HIDDEN, groups), "group_bias": (groups,)}
        self.weights = {k: (np.zeros(s) if k.endswith("bias") else rng.normal(0, 0.2, s)).astype(np.float32)
                        for k, s in shapes.items()}

    def step(self, word_class: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The next state (units x lanes), and the update gate, reset gate and candidate that led to it."""
        w = self.weights
        x = np.ascontiguousarray(w["inputs"].take(word_class, axis=0).T)
        gates = w["gates"].T @ state
        gates += x[:2 * HIDDEN]
        # The logistic function, by way of the faster tanh.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        candidate = w["candidate"].T @ (reset * state)
        candidate += x[2 * HIDDEN:]
        np.tanh(candidate, out=candidate)
        return state + update * (candidate - state), update, reset, candidate

    def by_group(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """The order that sorts classes by group; in that order, groups and numbers in them; places and classes of each group."""
        size = self.group_size
        groups = classes // size
        order = np.argsort(groups.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(groups)).tolist()
        groups = groups.take(order)
        return order, groups, classes.take(order) - groups * size, [
            (slice(a, b), slice(g * size, (g + 1) * size)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]

    def log_chances(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each lane's target class after its state (units x lanes)."""
        w = self.weights
        order, groups, members, parts = self.by_group(targets)
        states = states.T.take(order, axis=0)
        chances = _choose(w["group"], w["group_bias"], states, groups)[-1]
        for at, own in parts:
            chances[at] += _choose(w["out"][:, own], w["out_bias"][own], states[at], members[at])[-1]
        found = np.empty_like(chances)
        found[order] = chances
        return found

    def output_gradients(self, states: np.ndarray, targets: np.ndarray, grads: dict[str, np.ndarray]) -> np.ndarray:
        """Fill in the gradients of both softmaxes for the mean loss over all states (rows); returns those of the states."""
        w, share = self.weights, 1 / len(targets)

        def learn(kind: str, own: slice, states: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            weight = w[kind][:, own]
            error, total, places, _ = _choose(weight, w[f"{kind}_bias"][own], states, chosen)
            error *= share / total
            error.reshape(-1)[places] -= share
            grads[kind][:, own] = (error @ states).T
            grads[f"{kind}_bias"][own] = error.sum(axis=1)
            return error.T @ weight.T

        order, groups, members, parts = self.by_group(targets)
        states = states.take(order, axis=0)
        back = learn("group", slice(None), states, groups)
        for at, own in parts:
            back[at] += learn("out", own, states[at], members[at])
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return back.take(places, axis=0)

    def gradients(self, classes: np.ndarray, state: np.ndarray, end: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients over a window (steps + 1 x lanes), and the state to go on from; errors stop at its start."""
        w = self.weights
        steps, lanes = classes.shape[0] - 1, classes.shape[1]
        goes_on = (classes[:-1] != end).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        states = np.empty((steps, lanes, HIDDEN), state.dtype)
        trail = []
        for t in range(steps):
            before = state * goes_on[t]
            state, *parts = self.step(classes[t], before)
            trail.append((before, *parts))
            states[t] = state.T
        outer = self.output_gradients(states.reshape(-1, HIDDEN), classes[1:].ravel(), grads).reshape(states.shape)
        back = np.zeros_like(state)
        to_inputs = np.empty((steps, lanes, 3 * HIDDEN), np.float32)
        errors = np.empty((3 * HIDDEN, lanes), state.dtype)
        to_gates, to_candidate = errors[:2 * HIDDEN], errors[2 * HIDDEN:]
        for t in reversed(range(steps)):
            before, update, reset, candidate = trail[t]
            back += outer[t].T
            to_update = back * update
            back -= to_update
            np.multiply(to_update, 1 - candidate * candidate, out=to_candidate)
            through = w["candidate"] @ to_candidate
            through *= reset
            back += through
            kept = reset * before
            grads["candidate"] += kept @ to_candidate.T
            # The slope of a gate g is g * (1 - g).
            to_update *= candidate - before
            np.multiply(to_update, 1 - update, out=to_gates[:HIDDEN])
            through *= before - kept
            to_gates[HIDDEN:] = through
            grads["gates"] += before @ to_gates.T
            to_inputs[t] = errors.T
            back += w["gates"] @ to_gates
            back *= goes_on[t]
        order, _, members, parts = self.by_group(classes[:-1].ravel())
        to_inputs = to_inputs.reshape(-1, 3 * HIDDEN).take(order, axis=0)
        is_member = (np.arange(self.group_size)[:, None] == members).astype(np.float32)
        for at, own in parts:
            grads["inputs"][own] = (is_member[:, at] @ to_inputs[at])[:len(grads["inputs"][own])]
        return grads, state

    def train(self, words: np.ndarray, end: int, done: float, share: float, rate: float = 0.01) -> None:
        """Truncated backpropagation with Adam, once over a long row of classes, in which ``end`` closes each text.

        ``done`` is the part of all training that came before, and ``share`` the part that this call is.
        """
        _reuse_memory()
        lanes = max(1, min(LANES, len(words) // (2 * WINDOW)))
        stream = np.ascontiguousarray(np.append(words, np.full(-len(words) % lanes, end, words.dtype)).reshape(lanes, -1).T, int)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        state = np.zeros((HIDDEN, lanes), np.float32)
        for step, start in enumerate(range(0, len(stream) - 1, WINDOW), 1):
            grads, state = self.gradients(stream[start:start + WINDOW + 1], state, end)
            left = 1.05 - done - share * start / len(stream)
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                scale = rate * left / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= (scale * first[k] / (1 - 0.9**step)).astype(np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {k: part.reshape(w.shape).astype(np.float32)
                        for (k, w), part in zip(self.weights.items(), np.split(values, ends))}

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Log10 chance of each row of classes (closed by ``end``), windows of all texts side by side."""
        _reuse_memory()
        order = np.argsort([-len(t) for t in texts], kind="stable")
        out = np.zeros(len(texts))
        for some in (order[i:i + SIDE_BY_SIDE] for i in range(0, len(order), SIDE_BY_SIDE)):
            sizes = np.array([len(texts[i]) for i in some])
            state, last = np.zeros((HIDDEN, len(some)), np.float32), np.full(len(some), end)
            for start in range(0, int(sizes[0]), WINDOW):
                active = int((sizes > start).sum())
                targets = np.full((WINDOW, active), end)
                for lane, i in enumerate(some[:active]):
                    piece = texts[i][start:start + WINDOW]
                    targets[:len(piece), lane] = piece
                after, insides = [], []
                for t in range(min(WINDOW, int(sizes[0]) - start)):
                    inside = int((sizes > start + t).sum())
                    state = self.step(last[:inside], state[:, :inside])[0]
                    last = targets[t, :inside]
                    after.append(state.T)
                    insides.append(inside)
                lanes = np.concatenate([np.arange(n) for n in insides])
                chances = self.log_chances(np.concatenate(after).T, np.concatenate([t[:n] for t, n in zip(targets, insides)]))
                out[some[:active]] += np.bincount(lanes, chances, active)
        return out / np.log(10)


class Classes:
    """The class of each word: its own for the most frequent ones, else that of its ending."""

    def __init__(self, words: list[str], endings: list[str]):
        self.words = {w.encode(): i for i, w in enumerate(words)}
        self.endings = {e: len(words) + i for i, e in enumerate(endings)}
        self.end = self.words.setdefault(END.encode(), len(words) + len(endings) + 1)
        self.other = len(words) + len(endings)
        self.count = self.other + 2

    def of(self, word: bytes) -> int:
        found = self.words.get(word)
        return self.endings.get(word.decode("utf-8", "replace")[-ENDING_LETTERS:], self.other) if found is None else found

    def column(self, word: Column) -> Column:
        """The same as an expression, for tables with one row per distinct word."""
        own = F.create_map(*[F.lit(x) for w, i in self.words.items() for x in (w.decode(), i)])
        ending = F.create_map(*[F.lit(x) for x in ("", self.other)], *[F.lit(x) for e, i in self.endings.items() if e for x in (e, i)])
        return F.coalesce(F.try_element_at(own, word), F.try_element_at(ending, F.right(word, F.lit(ENDING_LETTERS))), F.lit(self.other))


def word_chances(docs: DataFrame) -> tuple[DataFrame, Classes, int]:
    """Every word of (text, learned) rows with its chances, the classes, and the number of training words.

    Chances are log10, with 0.1 added to each count: ``base`` among all words, ``inside`` in the word's class.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts of words, added up as far as a task can hold them; words that are not learned count as 0."""
        learned, others = Counter(), set()
        for batch in batches:
            for text, learns in zip(batch["text"], batch["learned"]):
                (learned if learns else others).update(text.lower().split() + [END.encode()])
                if len(learned) + len(others) > HELD_WORDS:
                    yield pd.DataFrame({"word": [*learned, *others], "n": [*learned.values(), *[0] * len(others)]})
                    learned, others = Counter(), set()
        yield pd.DataFrame({"word": [*learned, *others], "n": [*learned.values(), *[0] * len(others)]})

    words = docs.select(F.col("text").cast("binary").alias("text"), "learned").mapInPandas(counted, "word binary, n long")
    counts = materialize(words.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))
    top = [r["word"] for r in counts.where("n > 0").orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()]
    ending = F.right("word", F.lit(ENDING_LETTERS))
    endings = [r["ending"] for r in counts.where((F.col("n") > 0) & ~F.col("word").isin(top)).groupBy(ending.alias("ending"))
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()]
    classes = Classes(top, endings)
    placed = materialize(counts.withColumn("class", classes.column(F.col("word"))))
    sizes = {r["class"]: (r["n"], r["kinds"]) for r in placed.groupBy("class").agg(
        F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("kinds")).collect()}
    total, kinds = sum(n for n, _ in sizes.values()), sum(k for _, k in sizes.values())
    mass = F.array(*[F.lit(float(n + SMOOTHING * (k + 1))) for n, k in (sizes.get(i, (0, 0)) for i in range(classes.count))])
    count = F.col("n") + SMOOTHING
    return placed.select("word", "n", F.log10(count / (total + SMOOTHING * (kinds + 1))).alias("base"),
                         F.log10(count / F.get(mass, F.col("class"))).alias("inside")), classes, total


def _learner(now: Broadcast, classes: Broadcast) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Trains a copy of the network on its part of the texts; returns its weights times its words."""
    def learned(part: pd.DataFrame) -> pd.DataFrame:
        network, done, share = now.value
        words = np.frombuffer(b"".join(part.sort_values("doc_id")["words"]), np.int16)
        own = RecurrentNetwork(classes.value.count)
        own.set_flat(network.flat())
        own.train(words, classes.value.end, done, share)
        weights = own.flat().astype(float)
        return pd.DataFrame({"place": np.arange(len(weights)), "weight": weights * len(words), "words": len(words)})

    return learned


def encode_texts(docs: DataFrame, chances: DataFrame, classes: Classes) -> DataFrame:
    """(doc_id, text, learned) rows with the classes of their words, and the summed chances of those among the known.

    All other words follow a space each in ``rare``.  The rows are written once, for training and for scoring.
    """
    known = [(r["word"].encode(), r["base"], r["inside"]) for r in
             chances.where("n > 0").orderBy(F.col("word") != END, F.desc("n"), "word").limit(KNOWN_WORDS).toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast((known, classes))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, classes = shared.value
        places = {word: i for i, (word, _, _) in enumerate(known)}
        # The last row stands for all other words, whose place is -1.
        own = np.array([*(classes.of(word) for word, _, _ in known), 0], np.int16)
        chance = np.array([*((base, inside) for _, base, inside in known), (0, 0)])
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = text.lower().split()
                words.append(END.encode())
                found = np.fromiter(map(places.get, words, repeat(-1)), int, len(words))
                kinds, missing = own.take(found, mode="wrap"), np.flatnonzero(found < 0)
                rare = [words[i] for i in missing.tolist()]
                kinds[missing] = [classes.of(word) for word in rare]
                rows.append((kinds.tobytes(), len(words), len(words) - len(rare),
                             *chance.take(found, axis=0, mode="wrap").sum(axis=0).tolist(), b" ".join([b"", *rare])))
            columns = pd.DataFrame(rows, columns=["words", "n_tokens", "n_known", "base", "inside", "rare"])
            yield pd.concat([batch.reset_index(drop=True), columns], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "learned", F.col("text").cast("binary").alias("text")).mapInPandas(
        encoded, f"doc_id {kind}, learned boolean, words binary, n_tokens long, n_known long, base double, inside double, rare binary"))


def fit_network(training: DataFrame, classes: Classes, total: int) -> RecurrentNetwork:
    """A network trained on the whole texts of all encoded (doc_id, words) rows, which hold ``total`` words.

    Copies of the network learn from a part of the documents each, and go on from the mean of their weights.
    """
    copies = max(1, round(total / COPY_WORDS))
    rounds = AVERAGED if copies > 1 else 1
    context = training.sparkSession.sparkContext
    network, shared = RecurrentNetwork(classes.count), context.broadcast(classes)
    dealt = F.floor(uniform(F.lit(3), F.col("doc_id")) * copies * rounds).cast("int")
    texts = training.select("doc_id", dealt.alias("part"), "words")
    for i in range(EPOCHS * rounds):
        now = context.broadcast((network, i / (EPOCHS * rounds), 1 / (EPOCHS * rounds)))

        mean = (
            # A set number of partitions: Spark would merge the copies by their few bytes, but each is minutes of work.
            texts.where(F.col("part") % rounds == i % rounds).repartition(copies, "part").groupBy("part")
            .applyInPandas(_learner(now, shared), "place int, weight double, words long")
            .groupBy("place").agg((F.sum("weight") / F.sum("words")).alias("weight")).toPandas()
        )
        if len(mean):
            network.set_flat(mean.sort_values("place")["weight"].to_numpy())
    return network


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document, by its whole text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of smoothed word frequencies.
    Tokens are words between white space, with A-Z in lower case, and one end per text.  Counts and
    network learn from the whole texts of all rows where ``learned`` holds.  Null texts count as empty and have one token.
    Rows that repeat an id are added up.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    chances, classes, total = word_chances(rows)
    texts = encode_texts(rows, chances, classes)
    shared = docs.sparkSession.sparkContext.broadcast((fit_network(texts.where("learned"), classes, total), classes.end))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, end = shared.value
        for batch in batches:
            chances = network.score([np.frombuffer(words, np.int16) for words in batch.pop("words")], end)
            yield batch.assign(inside=batch["inside"] + chances)

    kept = texts.drop("learned", "words")
    # A row for what is known of each document, and one for each word that has to be looked up.
    parts = texts.select(*kept.columns, "words").mapInPandas(scored, kept.schema).select(
        "*", F.posexplode(F.split(F.col("rare").cast("string"), " ")).alias("at", "word")).drop("rare")
    first = F.col("at") == 0
    place = F.when(first, F.concat(F.lit(END), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))).otherwise(F.col("word"))
    looked_up = chances.select(F.col("word").alias("place"), F.col("n").alias("seen"), F.col("base").alias("own_base"),
                               F.col("inside").alias("own_inside")).where(F.col("place") != END)

    def total_of(known: str, own: Column) -> Column:
        return F.sum(F.when(first, F.col(known)).otherwise(own))

    return parts.withColumn("place", place).join(looked_up, "place", "left").groupBy("doc_id").agg(
        total_of("n_tokens", F.lit(0)).alias("n_tokens"),
        total_of("n_known", (F.col("seen") > 0).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        total_of("base", F.col("own_base")).alias("base_score"), total_of("inside", F.col("own_inside")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, chosen by their id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of all documents."""
    scores = score_texts(table(spark, data_dir, "documents"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
