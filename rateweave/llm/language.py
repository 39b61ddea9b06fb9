"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide
over the bytes of a window, each filter's strongest response is kept, and a
softmax layer turns these into language probabilities.  A text's probabilities
are the mean over all its windows, so the whole text counts.  The network is
trained in numpy on a bounded sample of the texts of every labelled language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.llm.common import materialize

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16

# Training sample: at most about so many texts of each language, and so many
# windows from random places of each.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 3

STEPS = 2400
BATCH = 64
LEARNING_RATE = 0.005

UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Filters per width (offset, byte, filter), their biases, and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        size = FILTERS * len(WIDTHS)

        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        return cls(
            languages,
            [random(width, 256, FILTERS) for width in WIDTHS],
            np.zeros(size, np.float32),
            random(size, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.weights, self.offset]

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, every filter's response at every place of each window."""
        for table in self.filters:
            places = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :places]]
            for at in range(1, len(table)):
                total += table[at][windows[:, at : at + places]]
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        rows, peaks, pooled = np.arange(len(windows))[:, None], [], []
        for response in self.responses(windows):
            peaks.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
        active = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        error = _softmax(active @ self.weights + self.offset)
        error[np.arange(len(answers)), answers] -= 1
        error /= len(answers)
        back = (error @ self.weights.T) * (active > 0)
        found = []
        for i, (table, peak) in enumerate(zip(self.filters, peaks)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            gradient = np.zeros_like(table)
            for at in range(len(table)):
                cell = windows[rows, peak + at].astype(np.int64) * FILTERS + np.arange(FILTERS)
                sums = np.bincount(cell.ravel(), part.ravel(), 256 * FILTERS)
                gradient[at] = sums.reshape(256, FILTERS)
            found.append(gradient)
        return [*found, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def to_windows(text: bytes) -> np.ndarray:
    """A text's bytes in rows of WINDOW_BYTES, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW_BYTES))
    return np.frombuffer(text.ljust(rows * WINDOW_BYTES, b"\0"), np.uint8).reshape(rows, -1)


def train(texts: list[bytes], answers: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network to windows of labelled texts with the Adam rule."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(answers))
    network = ByteNetwork.fresh(languages, rng)
    if len(languages) < 2:
        return network
    windows = np.concatenate([to_windows(t[:WINDOW_BYTES]) for t in texts])
    numbers = np.searchsorted(languages, answers)
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    order = rng.permutation(len(windows))
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(windows))])
        batch, order = order[:BATCH], order[BATCH:]
        found = network.gradients(windows[batch], numbers[batch])
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for p, g, m, s in zip(network.parameters(), found, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def training_windows(labelled: DataFrame, text: str, language: str, seed: int) -> DataFrame:
    """Windows (window, lang) from random places of a bounded sample of texts.

    Each language keeps the share of its texts that gives about
    TEXTS_PER_LANGUAGE, chosen by hash; a text that occurs often can count
    for at most one.
    """
    known = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("hash")
    )
    distinct = materialize(known.select("hash", "lang").distinct())
    counts = distinct.groupBy("lang").agg(F.count("*").alias("n"))
    shares = counts.select(
        F.col("lang").alias("kept_lang"), (F.lit(float(TEXTS_PER_LANGUAGE)) / F.col("n")).alias("share")
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "hash"), 11).cast("double") / float(1 << 53)
    places = F.array(
        *[
            F.pmod(F.xxhash64(F.lit(i), "hash"), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1)
            for i in range(WINDOWS_PER_TEXT)
        ]
    )
    return (
        known.join(F.broadcast(shares), F.col("lang") == F.col("kept_lang"))
        .where(draw < F.col("share"))
        .dropDuplicates(["hash", "lang"])
        .select("lang", "text", "hash", F.explode(places).alias("place"))
        .select(
            F.substring("text", F.col("place").cast("int") + 1, F.lit(WINDOW_BYTES)).cast("binary").alias("window"),
            "lang",
            "hash",
            "place",
        )
        .distinct()
    )


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", seed: int = 0) -> ByteNetwork:
    """Train on a bounded sample of ``labelled``; null languages are left out."""
    sample = training_windows(labelled, text, language, seed).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("hash", "ascending"), ("place", "ascending")])
    return train(sample["window"].to_pylist(), sample["lang"].to_pylist(), seed)


PREDICTION = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())
WINDOWS_AT_ONCE = 64


def predict(network: ByteNetwork, text: Column) -> Column:
    """The most probable language of a text and its probability (lang, score).

    Texts without a letter, and null, are ``und`` with score zero.
    """

    def scores(windows: np.ndarray) -> np.ndarray:
        parts = range(0, len(windows), WINDOWS_AT_ONCE)
        return np.concatenate(
            [network.probabilities(windows[at : at + WINDOWS_AT_ONCE]) for at in parts]
        )

    def of_texts(texts: list[bytes]) -> Iterator[tuple[str, float]]:
        windows = [to_windows(t) for t in texts]
        found, at = scores(np.concatenate(windows)), 0
        for text, own in zip(texts, windows):
            sizes = np.full(len(own), WINDOW_BYTES, np.float64)
            sizes[-1] = len(text) - (len(own) - 1) * WINDOW_BYTES
            mean = sizes @ found[at : at + len(own)] / len(text)
            at += len(own)
            yield network.languages[int(mean.argmax())], float(min(mean.max(), 1.0))

    @F.arrow_udf(PREDICTION)
    def of_batch(texts: pa.Array) -> pa.Array:
        answers: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        waiting: list[tuple[int, bytes]] = []
        size = 0

        def settle() -> None:
            if waiting:
                for (i, _), answer in zip(waiting, of_texts([t for _, t in waiting])):
                    answers[i] = answer
                waiting.clear()

        for i, value in enumerate(texts):
            text = value.as_py()
            if text and network.languages and any(c.isalpha() for c in text):
                waiting.append((i, text.encode()))
                size += len(waiting[-1][1])
            if size > WINDOW_BYTES * WINDOWS_AT_ONCE * 16:
                settle()
                size = 0
        settle()
        langs, scores = zip(*answers) if answers else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return of_batch(text)


def identify_languages(
    docs: DataFrame, network: ByteNetwork, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, lang_pred and score of every document, one row per input row.

    Only ``text`` is an input of the prediction.
    """
    return docs.select(
        F.col(doc_id).alias("doc_id"), predict(network, F.col(text)).alias("p")
    ).select("doc_id", F.col("p.lang").alias("lang_pred"), "p.score")


def keep_identified(
    docs: DataFrame, network: ByteNetwork, text: str = "text", min_score: float = 0.3
) -> DataFrame:
    """``docs`` whose language is recognised with at least ``min_score``.

    A network that was trained without any labelled text recognises nothing;
    then all documents with a letter are kept.
    """
    if not network.languages:
        return docs.where(F.regexp_like(text, F.lit(r"\p{L}")))
    guess = "__language"
    return (
        docs.withColumn(guess, predict(network, F.col(text)))
        .where((F.col(guess)["lang"] != UNDETERMINED) & (F.col(guess)["score"] >= min_score))
        .drop(guess)
    )
