"""Language identification by a byte convolutional network, trained in numpy on labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import table
from tablekit.llm.mixing import uniform

#: Bytes that the network sees at once; a text is read as one window after the other, to its end.
WINDOW = 128
#: Training documents per language (on average) and the characters taken from each, at a random place.
PER_LANGUAGE, EXCERPT = 500, 512
#: Languages that can be learned: those with the most labelled documents.
LANGUAGES = 200
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]")
#: Filters of each width, in bytes.
WIDTHS = {2: 12, 3: 12, 4: 12}
EMBEDDING = 8
#: Windows that are scored at once.
AT_ONCE = 256


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as ½ and ② are none."""
    return any(found.group().isalpha() for found in WORD.finditer(text))


def windows_of(text: str) -> np.ndarray:
    """The UTF-8 bytes of a text, A-Z in lower case, as rows of ``WINDOW`` bytes; the last one is filled with zeros."""
    data = text.encode("utf-8", "replace").lower()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Embedded bytes, filters of several widths, the maximum of each over the window, then a softmax."""

    def __init__(self, classes: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        filters, widest = sum(WIDTHS.values()), max(WIDTHS)
        widths = np.repeat(list(WIDTHS), list(WIDTHS.values()))
        self.inside = (np.arange(widest)[:, None] < widths)[:, None, :].astype(np.float32)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.3, (widest, EMBEDDING, filters)) * self.inside,
            "bias": np.zeros(filters),
            "out": rng.normal(0, 0.1, (filters, classes)),
            "out_bias": np.zeros(classes),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to every filter as its first two bytes, and as its third and fourth."""
        one = np.einsum("be,wef->wbf", self.weights["bytes"], self.weights["filters"])
        return tuple((one[i][:, None] + one[i + 1][None]).reshape(1 << 16, -1) for i in (0, 2))

    def predict(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for rows in (windows[i:i + AT_ONCE] for i in range(0, len(windows), AT_ONCE)):
            pairs = rows[:, :-1].astype(np.intp) * 256 + rows[:, 1:]
            sums = tables[0].take(pairs[:, :-2], axis=0)
            sums += tables[1].take(pairs[:, 2:], axis=0)
            pooled = np.maximum(sums.max(axis=1) + self.weights["bias"], 0)
            out.append(softmax(pooled @ self.weights["out"] + self.weights["out_bias"]))
        return np.concatenate(out)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, widest = self.weights, max(WIDTHS)
        places = WINDOW - widest + 1
        embedded = w["bytes"][windows]
        sums = sum(embedded[:, k:k + places] @ w["filters"][k] for k in range(widest))
        best = sums.argmax(axis=1)
        pooled = np.take_along_axis(sums, best[:, None], axis=1)[:, 0] + w["bias"]
        hidden = np.maximum(pooled, 0)
        error = softmax(hidden @ w["out"] + w["out_bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ w["out"].T) * (pooled > 0)
        seen = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(widest)]
        grad_bytes = np.zeros_like(w["bytes"])
        np.add.at(grad_bytes, seen, np.einsum("nf,kef->nfke", back, w["filters"]))
        return {"bytes": grad_bytes, "filters": np.einsum("nf,nfke->kef", back, w["bytes"][seen]) * self.inside,
                "bias": back.sum(axis=0), "out": hidden.T @ error, "out_bias": error.sum(axis=0)}

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.005,
              seed: int = 4) -> None:
        """Minimise the cross entropy with Adam."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
                step += 1
                for k, g in self.gradients(windows[rows], labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    scale = rate / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8) / (1 - 0.9**step)
                    self.weights[k] -= (scale * first[k]).astype(np.float32)


def fit(labelled: DataFrame) -> tuple[ByteNetwork, list[str]]:
    """Train on excerpts of about ``PER_LANGUAGE`` documents for each label of (doc_id, text, lang)."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()}
    languages = sorted(counts)
    network = ByteNetwork(len(languages))
    if not languages:
        return network, languages
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, PER_LANGUAGE / n)])
    start = F.floor(uniform(F.lit(2), F.col("doc_id")) * F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    sample = (
        labelled.where(F.col("lang").isin(languages))
        .where(uniform(F.lit(1), F.col("doc_id")) < F.try_element_at(share, F.col("lang")))
        .select("doc_id", "lang", F.substring("text", start, F.lit(EXCERPT)).alias("text")).toPandas().sort_values("doc_id")
    )
    if len(sample):
        windows = [windows_of(text) for text in sample["text"]]
        labels = np.repeat(np.searchsorted(languages, sample["lang"].to_numpy(str)), [len(w) for w in windows])
        network.train(np.concatenate(windows), labels)
    return network, languages


def identify_languages(docs: DataFrame, trainable: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """(doc_id, lang_pred, score) for every document, learned from the labelled rows where ``trainable`` holds.

    The whole text is cut into windows and the mean of their class probabilities decides; ``score`` is the mean
    of the winner.  Null texts and texts without a letter are ``und`` with score 0, as is everything if there is
    nothing to learn from.  Training takes a bounded sample (``PER_LANGUAGE``, ``EXCERPT``).  Repeated rows are
    repeated.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")]
    network, languages = fit(docs.where(trainable).select(*columns, F.col(lang_col).alias("lang")))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = network.pair_tables()
        for rows in batches:
            names, scores = [], []
            for text in rows["text"]:
                if not text or not languages or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = network.predict(windows_of(text), tables).mean(axis=0)
                names.append(languages[int(chances.argmax())])
                scores.append(min(1.0, float(chances.max())))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": names, "score": scores})

    kind = docs.select(columns[0]).schema["doc_id"].dataType.simpleString()
    return docs.select(*columns).mapInPandas(each, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents."""
    found = identify_languages(table(spark, data_dir, "documents"), ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
