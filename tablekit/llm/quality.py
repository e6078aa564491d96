"""Quality scores by supervised subword embeddings: the vectors of a document's words, word pairs and character
n-grams are averaged, and a softmax over the average tells good texts from bad ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import table
from tablekit.llm.mixing import uniform

#: Rows of the vector table that all words and n-grams are hashed into, and the length of a vector.
BUCKETS, LENGTH = 1 << 17, 8
#: Lengths of the character n-grams, in bytes, and how many of them a word or a pair of words counts for in the average.
GRAMS, WORD = (3,), 8
#: Labelled documents that the model learns from (on average), and the bytes taken from each, at a random place.
TRAINING_DOCS, EXCERPT = 6000, 2048
#: Bytes of text that are hashed at once.
AT_ONCE = 1 << 18
PRIME = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of ``AT_ONCE`` bytes."""
    for at in range(0, max(len(text), 1), AT_ONCE):
        yield text[at:at + AT_ONCE]


def scatter(values: np.ndarray, kind: int) -> np.ndarray:
    """The bucket of each hash; words, pairs and n-grams of each length are hashed apart."""
    return ((values + np.uint64(kind)) * PRIME >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket, weight) of every word, word pair and character n-gram of the texts.

    Case counts.  An n-gram may reach over white space, which stands for one character of its own kind.  The
    pair of a word with itself has the same bucket whatever the word.
    """
    gap = b" " * max(GRAMS)
    data = np.frombuffer(gap + b"".join(text + gap for text in texts), np.uint8)
    ends = np.cumsum([len(text) + len(gap) for text in texts])
    starts = ends - [len(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), ends - starts)
    inside = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)]) if len(owner) else np.zeros(0, np.int64)
    space = SPACES[data]
    plain = np.where(space, 32, data).astype(np.uint64)
    owners, buckets = [], []
    grams, width = plain[inside], 1
    for n in GRAMS:
        while width < n:
            grams = grams << np.uint64(8) | plain[inside + width]
            width += 1
        owners.append(owner)
        buckets.append(scatter(grams, n))
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(first):
        powers = np.cumprod(np.full(4096, PRIME | np.uint64(1), np.uint64))
        place = np.arange(len(data)) - np.maximum.accumulate(np.where(np.r_[False, space[:-1]], np.arange(len(data)), 0))
        words = np.add.reduceat(np.where(space, np.uint64(0), plain * powers[place % 4096]), first)
        of = np.searchsorted(ends, first, "right")
        same = of[1:] == of[:-1]
        owners += [of, of[1:][same]]
        buckets += [scatter(words, 0), scatter(words[1:][same] ^ words[:-1][same], 1)]
    plain_grams = len(GRAMS) * len(inside)
    weights = np.full(sum(map(len, owners)), WORD, np.float32)
    weights[:plain_grams] = 1
    return np.concatenate(owners), np.concatenate(buckets), weights


class SubwordModel:
    """Hashed vectors, averaged over a text, and a softmax output, trained by stochastic gradient descent."""

    def __init__(self, classes: int = 2, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / LENGTH, 1 / LENGTH, (BUCKETS, LENGTH)).astype(np.float32)
        self.out = rng.normal(0, 1, (LENGTH, classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 20_000, rate: float = 0.5, seed: int = 6) -> None:
        """One text at a time, in random order; each vector's steps shrink as its gradients add up (Adagrad)."""
        if not texts:
            self.out[:] = 0
        rng = np.random.default_rng(seed)
        shares = []
        for text in texts:
            _, buckets, weights = features([text])
            found, place = np.unique(buckets, return_inverse=True)
            shares.append((found, np.bincount(place, weights / max(weights.sum(), 1), len(found)).astype(np.float32)))
        moved, out_moved, bias_moved = np.full(BUCKETS, 1e-8, np.float32), 1e-8, 1e-8
        for i in (i for _ in range(-(-steps // max(len(texts), 1))) for i in rng.permutation(len(texts))):
            found, share = shares[i]
            hidden = share @ self.vectors[found]
            error = hidden @ self.out + self.bias
            error = np.exp(error - error.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back, outer = self.out @ error, np.outer(hidden, error)
            moved[found] += share**2 * (back @ back)
            out_moved, bias_moved = out_moved + (outer**2).sum(), bias_moved + error @ error
            self.vectors[found] -= (rate * share / np.sqrt(moved[found]))[:, None] * back
            self.out -= rate * outer / np.sqrt(out_moved)
            self.bias -= rate * error / np.sqrt(bias_moved)

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the classes' outputs: the output of an average is the average of outputs."""
        return self.vectors @ self.out


def fit(labelled: DataFrame) -> SubwordModel:
    """Train on excerpts of about ``TRAINING_DOCS`` rows of (doc_id, text, label), label being 0 or 1."""
    labelled = labelled.where(F.col("label").isin(0, 1))
    size = labelled.count()
    start = F.floor(uniform(F.lit(12), F.col("doc_id")) * F.greatest(F.octet_length("text") - EXCERPT, F.lit(0))).cast("int")
    sample = (
        labelled.where(uniform(F.lit(11), F.col("doc_id")) < TRAINING_DOCS / max(size, 1))
        .select("doc_id", F.col("label").cast("int").alias("label"),
                F.substring(F.coalesce(F.col("text"), F.lit("")).cast("binary"), start + 1, F.lit(EXCERPT)).alias("text"))
        .toPandas().sort_values(["doc_id", "label"])
    )
    model = SubwordModel()
    model.train([bytes(text) for text in sample["text"]], sample["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every document: the chance of label 1, learned from ``labelled`` (doc_id, text, label).

    The whole text is read.  Null texts count as empty; an empty text gets what the softmax says of no words at
    all.  Rows whose label is neither 0 nor 1 teach nothing; with nothing to learn from all scores are 0.5.
    Training takes a bounded sample (``TRAINING_DOCS``, ``EXCERPT``).  Repeated rows are repeated.
    """
    model = fit(labelled)
    scores, bias = model.bucket_scores(), model.bias
    edge = float(bias[1] - bias[0])
    lead = (scores[:, 1] - scores[:, 0]).astype(np.float32)

    def sums(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        owner, bucket, weight = features(texts)
        return np.bincount(owner, lead[bucket] * weight, len(texts)), np.bincount(owner, weight, len(texts))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            total, count = np.zeros(len(rows)), np.zeros(len(rows))
            held: list[tuple[int, bytes]] = []

            def flush() -> None:
                at = np.array([i for i, _ in held], np.int64)
                for target, found in zip((total, count), sums([piece for _, piece in held])):
                    np.add.at(target, at, found)
                held.clear()

            size = 0
            for i, text in enumerate(rows["text"]):
                for piece in pieces(text or b""):
                    held.append((i, piece))
                    size += len(piece)
                    if size >= AT_ONCE:
                        flush()
                        size = 0
            if held:
                flush()
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + edge, -50, 50)))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": score})

    kind = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInPandas(
        each, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of all documents; those below 0.3 are predicted to be bad."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, docs.select("doc_id", "text").join(labels, "doc_id"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
