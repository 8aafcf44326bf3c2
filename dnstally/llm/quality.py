"""Score the quality of documents from word vectors and a small network.

Every word has a sparse random index vector, drawn from its hash. A word's own vector adds up the
index vectors of the words around it, over all texts, so words in like company get like vectors. A
document's vector is the mean of its words' vectors, with the mean likeness of neighbouring words,
which shows text that repeats itself. A network with one hidden layer learns labels from such
vectors, and a temperature, fitted on labelled rows set aside, turns its output into a probability.

Words are runs of characters of one class (lower case, upper case, digits, marks), known by their
class and last three bytes, so that rare and new words have the vector of words of their form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.partials import PARTIAL_SCHEMA, added_up, partial_table
from dnstally.llm.text import blocks, mixed, split_words
from dnstally.llm.training import labelled_sample

WORD_ROWS = 1 << 14
WIDTH = 64
REACH = 2
POOLED = WIDTH + 1
HIDDEN = 32

# Words whose vectors are looked up at once.
POOLED_WORDS = 1 << 14
EPOCHS = 30

# Most labelled documents that the network is trained on.
TRAINING_ROWS = 20_000

# Character classes by byte: lower case and letters beyond ASCII, upper case, digits, line ends, marks.
CLASS = np.full(256, 5, dtype=np.uint8)
CLASS[ord("a") : ord("z") + 1] = 1
CLASS[128:] = 1
CLASS[ord("A") : ord("Z") + 1] = 2
CLASS[ord("0") : ord("9") + 1] = 3
CLASS[ord("\n")] = 4
CLASS[[9, 11, 12, 13, 32]] = 0


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word in the vector table, and where each text's words begin and end."""
    words = split_words(texts, CLASS > 0, lower=False, change=CLASS)
    form = CLASS[words.data[words.ends - 1]].astype(np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        form = form * np.uint64(257) + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
    return (mixed(form * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64), words.first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word row, the two places of its index vector that are not zero, and their signs."""
    draws = mixed(np.arange(1, WORD_ROWS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    places = np.stack([(draws >> np.uint64(s)) % np.uint64(WIDTH) for s in (8, 24)]).astype(np.int64)
    signs = np.stack([(draws >> np.uint64(s)) & np.uint64(1) for s in (40, 41)]).astype(np.float64) * 2 - 1
    return places, signs


def _gather_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total, seen = np.zeros(WORD_ROWS * WIDTH), np.zeros(WORD_ROWS)
    for batch in batches:
        for block in blocks(batch.column(0)):
            rows, first = word_rows(block)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            seen += np.bincount(rows, minlength=WORD_ROWS)
            for step in range(1, REACH + 1):
                near = text[step:] == text[:-step]
                one, two = rows[:-step][near], rows[step:][near]
                for place, sign in zip(places, signs):
                    total += np.bincount(one * WIDTH + place[two], sign[two], len(total))
                    total += np.bincount(two * WIDTH + place[one], sign[one], len(total))
    yield from partial_table(total.reshape(WORD_ROWS, WIDTH), seen)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of length one for all word rows, from a one-column table of texts.

    What all words have in common, the company of the most frequent words, is taken out.
    """
    vectors, seen = added_up(texts.mapInArrow(_gather_company, PARTIAL_SCHEMA), WORD_ROWS, WIDTH)
    common = vectors.sum(axis=0) / max(seen.sum(), 1)
    vectors = (vectors / np.maximum(seen, 1)[:, None] - common * (seen > 0)[:, None]).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean of each text's word vectors and the mean likeness of neighbours; zero without words.

    Vectors are looked up for POOLED_WORDS words at a time, so a long text takes no more memory.
    """
    result = [np.zeros((0, POOLED), np.float32)]
    for block in blocks(texts):
        rows, first = word_rows(block)
        text = np.repeat(np.arange(len(block)), np.diff(first))
        sums = np.zeros((len(block), POOLED))
        before = np.zeros((1, WIDTH), np.float32)
        for low in range(0, len(rows), POOLED_WORDS):
            own, owner = vectors[rows[low : low + POOLED_WORDS]], text[low : low + POOLED_WORDS]
            likeness = np.einsum("ij,ij->i", own, np.concatenate([before, own[:-1]]))
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            likeness[begins[first[owner[begins]] == low + begins]] = 0
            sums[owner[begins], :WIDTH] += np.add.reduceat(own, begins, axis=0)
            sums[owner[begins], WIDTH] += np.add.reduceat(likeness, begins)
            before = own[-1:]
        result.append((sums / np.maximum(np.diff(first), 1)[:, None]).astype(np.float32))
    return np.concatenate(result)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((inputs - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -40, 40)))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest.

    Without rows every score is one half.
    """
    random = np.random.default_rng(7)
    layers = [random.normal(0, POOLED**-0.5, (POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(POOLED), np.ones(POOLED), layers)
    network = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-4, layers)
    aside = np.arange(len(labels)) % 5 == 4
    x, y = (inputs[~aside] - network.centre) / network.spread, labels[~aside]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for low in range(0, len(y), 256):
            rows = order[low : low + 256]
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -40, 40))) - y[rows]) / len(rows)
            inner = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [x[rows].T @ inner, inner.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for p, slope, m, v in zip(layers, slopes, first, second):
                slope = slope + 1e-4 * p
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    temperature = 1.0
    if aside.any():
        logits = network.logits(inputs[aside])
        temperature = min(np.geomspace(0.5, 8, 60), key=lambda t: _log_loss(logits / t, labels[aside]))
    return Network(network.centre, network.spread, layers, float(temperature))


def quality_scorer(documents: DataFrame, labels: DataFrame, held_out: Column):
    """Learn from labelled documents, and return a function from a text column's name to its score.

    Word vectors come from all texts of `documents`; labels (doc_id, quality) are read only where
    `held_out`, an expression over doc_id, is not true. The score is the probability, from 0 to 1,
    that a text is good. Null and empty texts are scored alike, as texts without words.
    """
    vectors = word_vectors(documents.select("text"))

    def vector(text: str) -> Column:
        def pool(texts: pa.Array) -> pa.Array:
            return pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))

        return F.arrow_udf(pool, "array<float>")(text)

    sample = labelled_sample(documents, labels, "quality", held_out, TRAINING_ROWS)
    rows = sample.select("doc_id", "label", vector("text").alias("vector")).orderBy(F.xxhash64("doc_id")).toArrow()
    inputs = np.array(rows.column("vector").to_pylist(), dtype=np.float64).reshape(-1, POOLED)
    network = fit_network(inputs, rows.column("label").to_numpy().astype(np.float64))

    def score(text: str) -> Column:
        return F.arrow_udf(lambda texts: pa.array(network.probabilities(pooled(texts, vectors)), pa.float64()), "double")(text)

    return score


def one_third_held_out() -> Column:
    """True for the third of ids whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, in their own columns."""
    score = quality_scorer(documents, labels, one_third_held_out())
    return documents.where(score("text") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document of a folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    score = quality_scorer(documents, spark.read.parquet(f"{folder}/labels.parquet"), one_third_held_out())
    scored = documents.select("doc_id", one_third_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
